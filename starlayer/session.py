"""Session helpers: a local session for tests and tools, and run folders.

Jobs that write tables or stream checkpoints need a shared folder.  They take
it from the session's ``spark.checkpoint.dir`` (the folder the cluster names
for reliable checkpoints), so a job never falls back to a machine-local path.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("starlayer")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Set roll-ups use collect_set, an object aggregate that by default turns
        # to sorting after 128 keys per task; a larger hash map is cheaper.
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "100000")
        # A local file system lists folders faster on the driver than through a
        # Spark job per directory level (keep the default on object stores).
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000000")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, the shared place for work files.

    Raises if the session names none: on a cluster the folder must be shared
    storage, so it is never guessed.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        # getCheckpointDir() points at a per-application sub-folder.
        return folder.rsplit("/", 1)[0]
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for tables and checkpoints"
        )
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return it."""
    root = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/starlayer/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_tag(folder: str) -> str:
    """A catalog-safe tag derived from a run folder, used to namespace databases."""
    tail = folder.rstrip("/").rsplit("/", 1)[-1]
    return "".join(ch if ch.isalnum() else "_" for ch in tail).lower()
