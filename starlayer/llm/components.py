"""Connected components of a link table, for groups of similar documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (a, b), the smallest id of its component.

    Each round points every id at the smallest id that it or a neighbour knows
    and then at what that one points to, so long chains shrink by half and more.
    The state is one row per linked id, checkpointed each round.  Links to
    oneself and repeated links do no harm; rows with a null end are ignored.
    """
    links = links.where("a is not null and b is not null and a != b").select("a", "b")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("label")).select("a", F.least("a", "label").alias("label")).checkpoint()
    while True:
        heard = both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("heard"))
        told = labels.groupBy("label").count().select("label")  # ids that others point to
        jump = told.join(labels.select(F.col("a").alias("label"), F.col("label").alias("next")), "label")
        new = (
            labels.join(heard, "a")
            .join(jump, "label", "left")
            .select("a", F.least("label", "heard", "next").alias("new"), "label")
            .checkpoint()
        )
        changed = new.where("new != label").limit(1).count()
        labels = new.select("a", F.col("new").alias("label"))
        if not changed:
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component"))
