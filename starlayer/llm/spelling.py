"""Group the spellings of a word: variants one letter apart, led by the most frequent one.

Pairs of near words are found without comparing all of them.  Every word has pairs of
neighbouring letters (bigrams), ranked from rare to common.  Its *prefix* is the three
rarest, and its *pivots* are the two of these that don't overlap and are rarest
together.  One inserted, deleted or replaced letter damages at most one pivot.  So of
two near words, the one whose prefix ends with the rarer bigram has a pivot that lies in
the other's prefix.  The letter that differs is on one side of that bigram, and on the
other side both words are equal: pivots are looked up by the bigram with all that lies
before it, or with all that follows it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.session import ensure_checkpoint_dir

#: Letters of words: ASCII and Latin-1.  A bigram is one of their 90 * 90 pairs at most.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Shortest word and fewest occurrences that are looked at.
MIN_LENGTH, MIN_COUNT = 6, 5
#: How many times more frequent a word must be to count as another's right form.
LEAD = 5


def word_counts(documents: DataFrame, *, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n): runs of letters, A-Z in lower case, that are long and frequent enough."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    runs = documents.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def rarest_apart(places: list[int], costs: list[int], count: int = 2) -> list[int]:
    """``count`` of the bigrams at ``places`` (ascending) that share no letter, with the lowest sum of costs."""
    # best[k]: cheapest choice of k bigrams among those that end before the current one starts
    best: list[tuple[int, list[int]] | None] = [(0, []), *[None] * count]
    later: list[tuple[int, int, tuple[int, list[int]]]] = []  # choices by their last place, not yet usable
    for place, cost in zip(places, costs):
        for last, k, choice in [entry for entry in later if entry[0] <= place - 2]:
            best[k] = min(filter(None, (best[k], choice)))
            later.remove((last, k, choice))
        later += [(place, k + 1, (best[k][0] + cost, [*best[k][1], place])) for k in range(count) if best[k]]
    return min(choice for _, k, choice in [*later, *((0, k, c) for k, c in enumerate(best) if c)] if k == count)[1]


def _signatures(words: DataFrame) -> DataFrame:
    """Rows (word, n, size, last, key, pivot): what each word is looked up by and found under."""
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    counted = words.select(F.explode(bigrams).alias("bigram")).groupBy("bigram").count().collect()  # at most 90 * 90 rows
    order = {row.bigram: rank for rank, row in enumerate(sorted(counted, key=lambda row: (row["count"], row.bigram)))}
    shared = words.sparkSession.sparkContext.broadcast((order, {row.bigram: row["count"] for row in counted}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, counts = shared.value
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                found = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
                last = sorted(found)[2]
                prefix = [i for i, rank in enumerate(found) if rank <= last]
                pivots = rarest_apart(prefix, [counts[word[i : i + 2]] for i in prefix])
                for i in prefix:
                    rows.append((word, n, last, f"{word[: i + 2]}>", i in pivots))
                    rows.append((word, n, last, f"<{word[i:]}", i in pivots))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.int32(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n", "last", "key", "pivot"])

    return words.mapInArrow(run, "word string, n long, last int, key string, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near, near_n), both ways round, of ``words`` (word, n) that differ by exactly one letter.

    Words have at least four letters.
    """
    found = _signatures(words).checkpoint()
    ours = found.where("pivot").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("last").alias("last_a"))
    theirs = found.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("last").alias("last_b"))
    met = ours.join(theirs, "key").where("last_a <= last_b and a != b and abs(length(a) - length(b)) <= 1")
    pairs = met.where(F.levenshtein("a", "b", 1) == 1)
    ways = [F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"n_{y}").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*ways))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root): the end of each chain of ``forms`` (word, form).

    Every round doubles the steps taken.  Forms are several times as frequent as
    their words, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, *, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, lead: int = LEAD) -> DataFrame:
    """Per frequent word: its right form, the root it belongs to, and how many words are near.

    Two words are near if one inserted, deleted or replaced letter turns one into the
    other.  A word's ``form`` is its most frequent near word (of equals the first in
    code point order) if that is at least ``lead`` times as frequent; otherwise null.
    ``root`` follows forms to the last one.

    Returns word, form, root, ``n`` occurrences, ``n_near`` near words and ``form_n``,
    the form's occurrences.  Null and empty texts have no words; repeated rows count
    each time; an empty table has no words.  Words have any length.
    """
    if min_length < 4:
        raise ValueError("words need at least four letters to have two bigrams apart")
    ensure_checkpoint_dir(documents.sparkSession)
    words = word_counts(documents, text=text, min_length=min_length, min_count=min_count).checkpoint()
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("top"))
    known = words.join(nearest, "word", "left").withColumn("leads", -F.col("top.order") >= lead * F.col("n"))
    known = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("leads"), F.col("top.near")).alias("form"), F.when(F.col("leads"), -F.col("top.order")).alias("form_n")
    ).checkpoint()
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
