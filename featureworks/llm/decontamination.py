"""Benchmark decontamination by template matching, in built-in column functions.

Numbers, capitalised names and units become typed placeholders, so a question
with other numbers or names still has the template of the original.  Windows of
eight words are joined by hash with those of the benchmark.  Windows that match
at one alignment of document and item must fill the same slots consistently:
each value of the item always stands for the same value in the document.  That
tells a re-parameterised question from text that merely has the same form.
A long run of the item's very words needs no such check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.joins import broadcast_if_small
from featureworks.session import materialize

WINDOW = 8  # words
LITERAL = 5  # words of a window that are no placeholders, at least
COPIED = 13  # equal words in a row that make a copy, whatever the slots elsewhere hold

NUMBER, NAME, UNIT = "#n", "#p", "#u"
UNITS = (
    "mm|cm|m|km|inch|inches|feet|foot|miles?|mg|g|kg|tons?|pounds?|ml|l|litres?|liters?|"
    "seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|%|dollars?|euros?|cents?|[$€£]"
)


def plain_words(text: Column) -> Column:
    """The words of a text, without punctuation except inside numbers."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<!\p{N})[.,]|[.,](?!\p{N})|[^\p{L}\p{M}\p{N}\s.,%$€£]", " ")
    return F.trim(F.regexp_replace(bare, r"\s+", " "))


def template(words: Column) -> Column:
    """``plain_words`` with a placeholder for each number, for a unit after a number, and for each capitalised name."""
    numbers = F.regexp_replace(words, r"(?<=^| )[$€£]?\p{N}[^ ]*", NUMBER)
    units = F.regexp_replace(numbers, rf"(?<={NUMBER} )(?:{UNITS})(?= |$)", UNIT)
    return F.lower(F.regexp_replace(units, r"(?<=^| )\p{Lu}[\p{Ll}\p{M}]+(?= |$)", NAME))


def _windows(texts: DataFrame, key: str, size: int) -> DataFrame:
    """Each window of a text: ``key``, its place and the hash of its template."""
    split = texts.select(key, F.split(template(plain_words(F.col("text"))), " ").alias("words"))
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, F.lit(size))))
    return split.select(key, F.posexplode(hashes).alias("place", "window"))


def _slots(texts: DataFrame, key: str) -> DataFrame:
    """The words of a text beside their template."""
    words = plain_words(F.col("text"))
    return texts.select(key, F.split(words, " ").alias("words"), F.split(template(words), " ").alias("form"))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, literal: int = LITERAL) -> DataFrame:
    """Documents that hold a passage of a benchmark item, possibly with other numbers, names or units.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  Returns a
    row for each document and item: doc_id, item_id, n_windows (matching
    windows of ``size`` words) and verbatim (no slot was changed).  Windows with
    fewer than ``literal`` words outside placeholders say too little and are not
    used; nor are items shorter than a window.  A document that has COPIED words
    in a row from the item counts even if its slots are inconsistent.  Null and empty texts match
    nothing; rows with a null id are ignored; repeated rows count once.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    forms = _slots(items, "item_id").withColumnsRenamed({"words": "item_words"})
    placed = _windows(items, "item_id", size).join(forms, "item_id")
    fixed = F.size(F.filter(F.slice("form", F.col("place") + 1, F.lit(size)), lambda w: ~w.startswith("#")))
    asked = materialize(placed.where(fixed >= literal).select("item_id", F.col("place").alias("item_place"), "window"))
    known = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")

    windows = _windows(known, "doc_id", size).join(broadcast_if_small(asked), "window")
    hits = windows.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.countDistinct("item_place").alias("n_windows"), F.min("item_place").alias("low"), F.max("item_place").alias("high")
    )
    hits = materialize(hits)

    # What fills the slots is read only for documents with matching windows.
    found = known.join(broadcast_if_small(hits.select("doc_id").distinct()), "doc_id", "left_semi").distinct()
    filled = hits.join(_slots(found, "doc_id"), "doc_id").join(broadcast_if_small(forms.select("item_id", "item_words")), "item_id")
    length = F.col("high") - F.col("low") + size
    slots = F.arrays_zip(
        F.slice("form", F.col("low") + F.col("shift") + 1, length).alias("form"),
        F.slice("words", F.col("low") + F.col("shift") + 1, length).alias("own"),
        F.slice("item_words", F.col("low") + 1, length).alias("asked"),
    )
    equal = F.transform(slots, lambda s: F.when(s["own"].eqNullSafe(s["asked"]), "=").otherwise(" "))
    copied = F.contains(F.array_join(equal, ""), F.lit("=" * COPIED))
    slots = F.array_distinct(F.filter(slots, lambda s: s["form"].startswith("#")))
    checked = filled.select("doc_id", "item_id", "n_windows", copied.alias("copied"), slots.alias("slots"))
    consistent = F.col("copied") | (F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: F.struct(s["form"], s["asked"])))))
    verbatim = F.forall("slots", lambda s: s["own"].eqNullSafe(s["asked"]))
    return (
        checked.where(consistent)
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_windows").alias("n_windows"), F.max(verbatim).alias("verbatim"))
    )
