"""Line splitting, tokenizing, term hashing, line counts and TF-IDF on small hand-built rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featureworks.functions.text import as_document, element_counts, hash_bucket, java_string_hash, split_lines, tokenize
from featureworks.operators.text import count_matching, filter_contains, fit_idf, hashing_tf, tfidf
from featureworks.plans import corpus
from featureworks.sources import text
from featureworks.sources.text import distinct_lines, read_text_lines


def java_hash(s: str) -> int:
    """Brute force: h = 31*h + u over UTF-16 code units, wrapping at 32 bits."""
    b = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def one_col(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_split_lines_breaks_and_blank_lines(spark):
    texts = ["a\r\nb\rc\n\nd\n", "", "\n", "a\n\r", "x\r\n", "  \t ", None]
    got = [r[0] for r in one_col(spark, texts).select(split_lines("t")).collect()]
    assert got == [["a", "b", "c", "", "d"], [""], [""], ["a", ""], ["x"], ["  \t "], None]


def test_tokenize_matches_java_split(spark):
    lines = ["a  b", " a", "a b  ", "", "   ", "a\tb", "É​x y"]
    got = [r[0] for r in one_col(spark, lines).select(tokenize("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["a\tb"], ["É​x", "y"]]


def test_document_reads_breaks_as_spaces(spark):
    got = one_col(spark, ["a\r\nb\rc\nd"]).select(tokenize(as_document("t"))).first()[0]
    assert got == ["a", "b", "c", "d"]


def test_java_string_hash_and_bucket(spark):
    # Made-up tokens covering ASCII, accents (both forms), CJK, emoji and the empty token.
    words = ["a", "", "Étude", "Étude", "日本", "\U0001F600x", "hello world", "polygenelubricants"]
    rows = one_col(spark, words).select("t", java_string_hash("t").alias("h"), hash_bucket("t").alias("b")).collect()
    for r in rows:
        assert r["h"] == java_hash(r["t"])
        assert r["b"] == r["h"] % (1 << 20)
        assert 0 <= r["b"] < (1 << 20)


def test_count_matching_counts_rows_not_occurrences(spark):
    df = one_col(spark, ["aa", "ab", "A", ""], "text")
    got = {r["needle"]: (r["n_matching"], r["n_rows"]) for r in count_matching(df, ["a", "b"]).collect()}
    assert got == {"a": (2, 4), "b": (1, 4)}


def test_filter_contains_is_literal_and_case_sensitive(spark):
    df = one_col(spark, ["a.b", "axb", "A.B", None], "text")
    assert [r[0] for r in filter_contains(df, ".").collect()] == ["a.b", "A.B"]
    with pytest.raises(ValueError):
        filter_contains(df, "")


def test_read_text_lines_splits_lf_cr_crlf(spark, tmp_path):
    p = tmp_path / "t.txt"
    p.write_bytes(b"a\r\nb\rc\n\nd\n")
    got = [r[0] for r in read_text_lines(spark, str(p)).collect()]
    assert got == ["a", "b", "c", "", "d"]


def test_tf_idf_small_corpus(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["a", "c"]), (3, ["a"])], "id int, tokens array<string>")
    tf = hashing_tf(docs, ["id"])
    idf = {r["bucket"]: r["idf"] for r in fit_idf(tf, 3, ["id"]).collect()}
    ba = java_hash("a") % (1 << 20)
    bb = java_hash("b") % (1 << 20)
    assert idf[ba] == 0.0
    assert math.isclose(idf[bb], math.log(2.0), rel_tol=1e-12)
    rows = {(r["id"], r["bucket"]): (r["tf"], r["tfidf"]) for r in tfidf(tf, fit_idf(tf, 3, ["id"])).collect()}
    assert rows[(1, ba)] == (2.0, 0.0)
    assert math.isclose(rows[(1, bb)][1], math.log(2.0))


def test_term_counts_sum_to_token_count(spark):
    docs = spark.createDataFrame([(1, ["x", "y", "x", ""]), (2, [])], "id int, tokens array<string>")
    tf = hashing_tf(docs, ["id"])
    totals = {r["id"]: r["s"] for r in tf.groupBy("id").agg(F.sum("tf").alias("s")).collect()}
    assert totals == {1: 4.0}


def shuffle_keys(df) -> list[str]:
    """The keys of every shuffle in the physical plan."""
    return re.findall(r"hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture
def lines(spark, tmp_path):
    """Location of a small corpus: line 1 comes twice, line 3 has no text."""
    rows = [(1, "a b a\nc"), (1, "a b a\nc"), (2, "a  b"), (3, None), (4, "c c d")]
    path = str(tmp_path / "lines.parquet")
    spark.createDataFrame(rows, "line_id long, text string").coalesce(1).write.parquet(path)
    return {"corpus_lines": path}


def test_terms_are_counted_without_a_shuffle(spark):
    texts = [["b", "a", "b"], [], ["", "Aa", "BB", ""], None, ["x"] * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, tokens array<string>")
    tf = hashing_tf(docs, ["id"])
    assert shuffle_keys(tf) == []
    expected = {(i, java_hash(t) % (1 << 20)): 0.0 for i, tokens in enumerate(texts) for t in tokens or []}
    for i, tokens in enumerate(texts):
        for t in tokens or []:
            expected[i, java_hash(t) % (1 << 20)] += 1.0
    assert {(r["id"], r["bucket"]): r["tf"] for r in tf.collect()} == expected
    counted = [Counter(dict(r[0] or [])) for r in docs.orderBy("id").select(element_counts("tokens")).collect()]
    assert counted == [Counter(tokens or []) for tokens in texts]


def test_token_document_frequency_shuffles_no_document_tokens(spark, lines):
    found = corpus.token_document_frequency(spark, lines)
    assert not [k for k in shuffle_keys(found) if "line_id" in k and "token" in k]
    assert {tuple(r) for r in found.collect()} == {("a", 2, 3), ("b", 2, 2), ("c", 2, 3), ("d", 1, 1)}


def test_tfidf_lines_shuffles_no_terms_of_lines(spark, lines):
    found = corpus.tfidf_lines(spark, lines)
    assert not [k for k in shuffle_keys(found) if "line_index" in k]
    rows = {(r["line_id"], r["line_index"], r["bucket"]): (r["tf"], r["tfidf"]) for r in found.collect()}
    assert len(rows) == 8
    assert rows[4, 0, ord("c")] == (2.0, pytest.approx(2 * math.log(5 / 3)))


def test_top_terms_are_the_same_for_small_and_large_vocabularies(spark, lines, monkeypatch):
    small = {tuple(r) for r in corpus.top_tfidf_terms(spark, lines, k=1).collect()}
    assert {r[:3] for r in small} == {(1, 1, "a"), (2, 1, "a"), (4, 1, "d")}
    monkeypatch.setattr(corpus, "BROADCAST_TOKENS", 1)
    monkeypatch.setattr(corpus, "RANKED_ENTRIES", 2)
    assert {tuple(r) for r in corpus.top_tfidf_terms(spark, lines, k=1).collect()} == small


def test_tfidf_documents_shuffles_no_terms_of_documents(spark, lines):
    found = corpus.tfidf_documents(spark, lines)
    assert not [k for k in shuffle_keys(found) if "line_id" in k and "bucket" in k]
    rows = {(r["line_id"], r["bucket"]): (r["tf"], r["tfidf"]) for r in found.collect()}
    assert rows[2, 0] == (1.0, pytest.approx(math.log(2)))
    assert rows[4, ord("c")] == (2.0, pytest.approx(2 * math.log(4 / 3)))


def test_only_repeated_line_ids_are_compared_by_text(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "other"), (3, "c"), (None, "d"), (None, "d"), (4, None)]
    found = distinct_lines(spark.createDataFrame(rows, "line_id long, text string"), ["line_id", "text"])
    assert sorted(found.collect(), key=str) == sorted(set(rows), key=str)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    by_text = [part for part in plan.split("\n") if "Aggregate" in part and "text" in part]
    assert len(by_text) == 1 and "Join" in plan.split(by_text[0])[1]


def test_a_task_holds_few_line_ids_however_many_there_are(spark, lines, monkeypatch):
    jobs = [corpus.tfidf_documents, corpus.tfidf_lines, corpus.line_match_counts]
    expected = [sorted(map(tuple, job(spark, lines).collect())) for job in jobs]
    monkeypatch.setattr(text, "IDS_PER_TASK", 2)
    assert [sorted(map(tuple, job(spark, lines).collect())) for job in jobs] == expected
    counted = corpus.line_match_counts(spark, lines)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(line_id#\d+L, (\d+)\)", plan) == ["3"]


def test_labels_join_lines_without_sorting_them(spark, tmp_path):
    lines = [(i, "f", i, f"text {i}") for i in range(9)]
    spark.createDataFrame(lines, "line_id long, file_path string, line_no long, text string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    labels = [(1, "x", 2.0), (1, "y", 1.0), (1, "z", 1.0), (2, "x", 3.0), (2, "y", 0.0), (99, "x", 1.0)]
    spark.createDataFrame(labels, "line_id long, annotator string, label double").write.parquet(f"{tmp_path}/line_labels.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        voted = corpus.consolidate_line_labels(spark, str(tmp_path))
        assert "SortMergeJoin" not in voted._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, voted.collect())) == [(1, 1.0, 3, 2), (2, 0.0, 2, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
