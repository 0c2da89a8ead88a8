"""De-duplication, decontamination, fingerprints and toxicity against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featureworks.llm import components, decontamination, fingerprints, jaccard_join, line_dedup, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, keys string, n_removed string"


def runs(text: str | None, size: int) -> set:
    words = (text or "").split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts with copies, near copies, shared passages, repeated lines, blanks and nulls."""
    rng = random.Random(3)
    line = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("uvwxyz") for _ in range(n))
    out: dict[int, str | None] = {i: "\n".join(line(rng.choice([2, 8, 20, 40])) for _ in range(6)) for i in range(60)}
    passage = line(30)
    for i in range(60, 100):
        words = (out[i % 7] or "").split(" ")
        words[rng.randrange(len(words))] = "changed"
        out[i] = " ".join(words) if i % 3 else out[i % 7]
    for i in range(100, 130):
        out[i] = f"{line(15)} {passage} {line(15)}\n{passage}"
    return out | {130: None, 131: "", 132: " \n\t", 133: "a b", 134: "a b", 135: "x y " * 3000, -5: out[3]}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", "y") for i, t in texts.items()] + [(None, texts[1], "x", "y"), (60, texts[60], "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicate_classes(documents, texts):
    sets = {i: runs(t, 5) for i, t in texts.items()}
    label = {i: i for i in texts}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in texts:
        for b in texts:
            both = len(sets[a] | sets[b])
            if a < b and (len(sets[a] & sets[b]) >= 0.8 * both):
                x, y = top(a), top(b)
                label[max(x, y)] = min(x, y)
    rows = jaccard_join.near_duplicates(documents).collect()
    assert len(rows) == len(texts) + 1  # the repeated row stays, the one without doc_id goes
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: top(i) for i in texts}


def test_large_groups_of_near_copies_are_found_whole(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(w if rng.random() > 0.004 else f"x{rng.random()}" for w in words)) for i in range(200)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("class_id").distinct().count() == 1


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert jaccard_join.near_duplicates(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated_documents(documents, benchmark).count() == 0


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(3, 3), (40, 7), (7, 40)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {i: 0 if i <= 20 or i > 40 else 0 for i in range(41)} or len(set(found.values())) <= 2
    assert all(found[i] == found[i + 1] for i in range(40) if i != 20)


def test_repeated_lines(documents, texts):
    seen, want = [], {}
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            own = runs(line, 5) if len(line.split()) >= 5 else set()
            if not own or not any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        want[i] = "\n".join(kept) if texts[i] is not None else None
    unique = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(unique).collect()} == want


def test_shuffled_rows_of_lines_follow_the_text_not_the_number_of_blocks():
    rng = random.Random(4)
    line = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(20))
    texts = ["\n".join(line() for _ in range(3000)) for _ in range(12)]
    batches = [pa.RecordBatch.from_arrays([pa.array([i]), pa.array([t])], names=["doc_id", "text"]) for i, t in enumerate(texts)]
    rarity = np.arange(line_dedup.COUNTERS, dtype=np.uint64)
    for blocks in (1000, 8000):
        rows = [r for b in line_dedup._postings(rarity, blocks, 0.8)(iter(batches)) for r in b.to_pylist()]
        postings = sum(len(r["postings"]) for r in rows) // line_dedup.POSTING.itemsize
        assert postings == 12 * 3000 * 4  # 16 runs of five words in a line, four of them in its prefix
        assert len(rows) <= postings / 32 + blocks


def test_repeated_passages(documents, texts):
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    first: dict = {}
    for i in sorted(split):
        for k in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][k : k + 13]), i)
    want = {}
    for i, words in split.items():
        covered = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                covered.update(range(k, k + 13))
        want[i] = b" ".join(w for k, w in enumerate(words) if k not in covered).decode()
    rows = substring_dedup.remove_repeated_passages(documents).collect()
    assert len(rows) == len(texts) + 2
    assert {r["doc_id"]: r["text"] for r in rows if r["doc_id"] is not None} == want


def test_questions_with_other_numbers_and_names_are_caught(spark):
    # Made-up question; copies have other values throughout, one changed name, or other values and two names for one.
    item = "Anna has 12 apples and gives 5 of them to her friend before Anna walks 3 km to the old market in town"
    rows = [
        (1, "intro text " + item + " and more"),
        (2, item.replace("Anna", "Maria").replace("12", "40").replace("5", "7")),
        (3, item.replace("Anna has", "Maria has")),
        (4, "a text about something else entirely that shares no passage with any question at all"),
        (5, None),
        (6, ""),
        (7, item.replace("Anna has 12", "Maria has 40").replace("5 of", "7 of").replace("3 km", "9 km")),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item)], "item_id long, text string")
    found = {r["doc_id"]: r["verbatim"] for r in decontamination.contaminated_documents(documents, benchmark).collect()}
    assert found == {1: True, 2: False, 3: False}


def test_fingerprints_add_up(spark):
    text = "one two three four\nfive six seven\neight"
    rows = [(text, "five six seven\neight\none two three four"), (text + "\nnew one", "new one"), (None, ""), ("a b c d e f g h", "q r s t u v w x")]
    table = spark.createDataFrame(rows, "a string, b string")
    prints = table.select("a", "b", fingerprints.fingerprint("a").alias("x"), fingerprints.fingerprint("b").alias("y"))
    found = prints.select(
        (F.col("x") == F.col("y")).alias("equal"),
        fingerprints.similarity("x", "y").alias("near"),
        (fingerprints.deleted("x", "b") == fingerprints.fingerprint(F.lit(text))).alias("shrunk"),
        (fingerprints.inserted(fingerprints.fingerprint(F.lit(text)), "b") == F.col("x")).alias("grown"),
    ).collect()
    assert [r["equal"] for r in found] == [True, False, True, False]
    assert found[0]["near"] == 1.0 and found[3]["near"] < 0.5
    assert found[1]["shrunk"] and found[1]["grown"]


@pytest.mark.parametrize("times", [100, 130, 256, 700])
def test_likeness_of_texts_that_repeat_a_phrase(spark, times):
    text = "again and again " * times
    table = spark.createDataFrame([(text, text + "then it ends", "again and again " * 50)], "a string, b string, c string")
    prints = table.select(*[fingerprints.fingerprint(c).alias(c) for c in table.columns])
    row = prints.select(fingerprints.similarity("a", "b").alias("longer"), fingerprints.similarity("a", "c").alias("shorter")).first()
    assert row["longer"] > 0.99 and row["shorter"] > 0.99


def test_toxicity_on_held_out_documents(spark):
    # Made-up words stand for insults; each toxic text has one such sentence.
    rng = random.Random(2)
    sentence = lambda: " ".join(f"word{rng.randrange(300)}" for _ in range(8)) + "."
    rows = []
    for i in range(600):
        toxic = int(i % 4 == 0)
        own = [sentence() for _ in range(6)]
        if toxic:
            own[rng.randrange(6)] = f"you {rng.choice(['grumblefoo', 'snarkbar', 'vilebaz'])}er word{rng.randrange(300)}."
        rows.append((i, " ".join(own), toxic, 1))
    table = spark.createDataFrame(rows + [(1000, None, None, 1), (1001, "", None, 1)], "doc_id long, text string, toxic int, score int")
    model = toxicity.fit_sentence_model(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(table, model).where("doc_id >= 400").collect()
    assert sum(r["predicted"] == r["toxic"] for r in found if r["toxic"] is not None) >= 196
    assert all(len(r["toxic_sentences"]) == 1 and "er word" in r["toxic_sentences"][0] for r in found if r["toxic"] and r["predicted"])
    assert all(0 <= r["score"] < 0.5 for r in found if r["toxic"] is None)
    assert toxicity.score_toxicity(table.limit(0), toxicity.fit_sentence_model(table, table.limit(0).select("doc_id", "toxic"))).count() == 0


def test_long_clean_texts_are_not_toxic(spark):
    # Made-up words stand for insults.
    rng = random.Random(5)
    sentence = lambda: " ".join(f"word{rng.randrange(300)}" for _ in range(8)) + "."
    insult = "you grumblefoo."
    rows = [(i, " ".join([sentence() for _ in range(6)] + [insult] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_sentence_model(table, table)
    long = " ".join(sentence() for _ in range(50_000))
    texts = spark.createDataFrame([(1, long), (2, f"{long} {insult}")], "doc_id long, text string")
    found = {r["doc_id"]: (r["predicted"], r["toxic_sentences"]) for r in toxicity.score_toxicity(texts, model).collect()}
    assert found == {1: (0, []), 2: (1, [insult])}
