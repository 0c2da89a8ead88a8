"""The byte network: held-out accuracy on made-up languages, and odd texts."""

from __future__ import annotations

import numpy as np
import pytest

from featureworks.llm.byte_language import fit_byte_network, identify_language

# Made up for the test: three languages, each with syllables of its own beside shared ones.
SYLLABLES = {"aa": "ka ri to ne mu", "bb": "sch ung ei ka ne", "cc": "да не то ру ne"}


def _text(lang: str, words: int, chance) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(chance.choice(parts, 3)) for _ in range(words))


@pytest.fixture(scope="module")
def network(spark):
    chance = np.random.default_rng(0)
    rows = [(lang, _text(lang, int(chance.integers(3, 200)), chance)) for lang in SYLLABLES for _ in range(150)]
    rows += [(None, "no language"), ("aa", None), ("aa", "12 34"), ("aa", "")]
    return fit_byte_network(spark.createDataFrame(rows, "lang string, text string"))


def test_new_texts_get_their_language(spark, network):
    chance = np.random.default_rng(1)
    rows = [(lang, _text(lang, words, chance)) for lang in SYLLABLES for words in (4, 20, 3000) for _ in range(20)]
    out = identify_language(spark.createDataFrame(rows, "lang string, text string"), network).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in out) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in out)


def test_the_whole_text_counts(spark, network):
    chance = np.random.default_rng(2)
    text = _text("aa", 30, chance) + " " + _text("cc", 3000, chance)
    frame = spark.createDataFrame([(text, "old")], "text string, score string")
    assert [(r["lang_pred"], r["score"] > 0.9) for r in identify_language(frame, network).collect()] == [("cc", True)]


def test_texts_without_letters_are_undetermined(spark, network):
    frame = spark.createDataFrame([(None,), ("",), ("12 % \n",), ("é",)], "text string")
    assert [r["lang_pred"] == "und" for r in identify_language(frame, network).collect()] == [True, True, True, False]
    assert identify_language(frame.limit(0), network).count() == 0


def test_without_labels_no_language_is_known(spark):
    frame = spark.createDataFrame([(None, "text")], "lang string, text string")
    out = identify_language(frame, fit_byte_network(frame)).collect()
    assert [(r["lang_pred"], r["score"]) for r in out] == [("und", 0.0)]
