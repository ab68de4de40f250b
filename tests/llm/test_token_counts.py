"""Signed changes to token totals."""

from starlayer.llm import token_counts as t

#: A vocabulary of single bytes and one pair, made up for the test.
RANKS = {bytes([b]): b for b in range(256)} | {b"ab": 256}


def test_totals_follow_inserts_revisions_and_deletes_once_per_batch(spark, tmp_path):
    rows = [("web", "en", "abab"), ("web", "en", "xyz"), ("web", None, None), ("book", "fr", "é")]
    documents = spark.createDataFrame([(*r, 9) for r in rows], "source string, lang string, text string, tokens int")
    counts, guesses = t.count_tokens(documents, RANKS, "v1"), t.estimate_tokens(documents, "v1")
    totals = t.TokenTotals(spark, str(tmp_path))
    read = lambda: {tuple(r) for r in totals.read().collect()}
    assert read() == set()
    assert totals.commit("a", t.inserts(guesses))
    assert totals.commit("b", t.revisions(guesses, counts))
    expected = {("web", "en", "v1", 2, 5), ("web", None, "v1", 1, 0), ("book", "fr", "v1", 1, 2)}
    assert read() == expected
    assert not totals.commit("b", t.inserts(counts)) and read() == expected
    # An attempt that wrote its changes but never its mark doesn't count.
    lost = t.inserts(counts).selectExpr("*", "'c' as batch", "'lost' as attempt")
    lost.selectExpr("source", "lang", "tokenizer", "bigint(documents) documents", "tokens", "batch", "attempt").write.mode("append").parquet(f"{tmp_path}/changes")
    assert read() == expected
    assert totals.commit("c", t.deletes(counts.where("source = 'book'"))) and read() == expected - {("book", "fr", "v1", 1, 2)}
    assert t.TokenTotals(spark, str(tmp_path)).read().count() == 2
