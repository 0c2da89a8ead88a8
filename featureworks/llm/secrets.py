"""Secret scanning with fixed patterns and a character Markov model, in built-in column functions.

Patterns find the usual forms: an assignment to a name like ``password``, an
access key id, a long hexadecimal string.  A Markov model adds strings that
merely look random: each long token is scored by the log-likelihood ratio of
its character pairs under random strings and under ordinary identifiers.  The
random strings are those of the usual alphabets as well as the values that the
patterns find, which are too much alike to stand for all secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern (the value in group 1 where there is a group), fewest characters of the match or value.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"  # what the model scores
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_FIRST = 48
_CODES = "".join(chr(_FIRST + i) for i in range(len(ALPHABET)))
RANDOM_ALPHABETS = (ALPHABET[:62], ALPHABET[:64], ALPHABET[26:62], "0123456789abcdef")  # base62, base64, base36 and hexadecimal
RANDOM_PAIRS = 100_000.0  # pairs that strings of each of these alphabets count for, at least
BACKOFF = 5.0  # weight, in samples, of a character's overall frequency in each transition
LEAST_RATIO = 10.0  # log-likelihood ratio from which a token counts as random

_SPANS = "array<struct<start:int,end:int,text:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches: structs of start, end (characters, end exclusive) and text."""
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"))
    pairs = F.filter(pairs, lambda p: p["text"].isNotNull())
    sizes = F.transform(pairs, lambda p: F.struct((F.length(p["gap"]) + F.length(p["text"])).alias("end"), p["text"].alias("text")))

    def add(sums: Column, step: Column) -> Column:
        before = lambda i: F.coalesce(F.get(sums, i - step)["end"], F.lit(0))
        more = F.transform(sums, lambda x, i: F.struct((x["end"] + before(i)).alias("end"), x["text"].alias("text")))
        return F.when(step < F.size(sums), more).otherwise(sums)

    # Ends are running sums: each entry takes up the one 1 place before it, then the one 2, 4, 8 ... places before.
    # That takes n log n steps; appending matches one by one would copy the array each time.
    found = F.aggregate(F.array(*[F.lit(1 << i) for i in range(31)]), sizes, add)
    spans = F.transform(found, lambda x: F.struct((x["end"] - F.length(x["text"])).alias("start"), x["end"].alias("end"), x["text"].alias("text")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def pattern_spans(documents: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and the spans found by each pattern: assign, access and hex."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    assign = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["text"], ASSIGN, 1)) >= ASSIGN_VALUE)
    return texts.select("doc_id", "text", assign.alias("assign"), matches(text, ACCESS).alias("access"), matches(text, HEX).alias("hex"))


def _apart(found: Column, known: Column) -> Column:
    """The spans of ``found`` that touch none of ``known``."""
    return F.filter(found, lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """Training samples for ``fit_ratios``: token and whether it is random.

    Values that the patterns find are random strings; long tokens that touch no
    pattern match are ordinary identifiers.
    """
    spans = pattern_spans(documents)
    values = F.concat(
        F.transform("assign", lambda m: F.regexp_extract(m["text"], ASSIGN, 1)), F.col("access.text"), F.col("hex.text")
    )
    random = spans.where(F.size(values) > 0).select(F.explode(values).alias("token"), F.lit(True).alias("random"))
    plain = _apart(matches(F.col("text"), TOKEN), F.concat("assign", "access", "hex"))["text"]
    return random.union(spans.select(F.explode(plain).alias("token"), F.lit(False).alias("random")))


def _pairs(token: Column) -> Column:
    """Each pair of neighbouring characters as one number; characters outside the alphabet are left out."""
    kept = F.translate(F.regexp_replace(token, "[^A-Za-z0-9+/_=-]", ""), ALPHABET, _CODES)
    codes = F.transform(F.split(kept, ""), lambda c: F.ascii(c) - _FIRST)
    return F.zip_with(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: a * len(ALPHABET) + b)


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair: random strings against ordinary identifiers.

    ``samples`` has token and random (boolean).  Two first-order Markov models
    give the ratio of P(second | first).  Strings of each of RANDOM_ALPHABETS
    count for as many pairs as all random samples together, so samples of one
    form, however many, do not hide the others.  Without ordinary samples all
    ratios are 0 and no token counts as random.
    """
    size = len(ALPHABET)
    distinct = samples.where(F.col("token").isNotNull() & F.col("random").isNotNull()).distinct()
    counted = distinct.select("random", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("random", "pair").count()
    counts = {kind: [0.0] * size * size for kind in (True, False)}
    for row in counted.collect():  # at most two rows a pair
        counts[row["random"]][row["pair"]] += row["count"]
    if not any(counts[False]):
        return [0.0] * size * size
    share = max(sum(counts[True]), RANDOM_PAIRS)
    for letters in RANDOM_ALPHABETS:
        codes = [ALPHABET.index(c) for c in letters]
        for first in codes:
            for second in codes:
                counts[True][first * size + second] += share / len(codes) ** 2

    def model(pairs: list[float]) -> list[float]:
        """P(second | first), drawn towards how frequent the second character is overall."""
        after = [sum(pairs[second::size]) for second in range(size)]
        overall = [(n + 0.5) / (sum(after) + 0.5 * size) for n in after]
        before = [sum(pairs[i * size : (i + 1) * size]) for i in range(size)]
        return [(n + BACKOFF * overall[p % size]) / (before[p // size] + BACKOFF) for p, n in enumerate(pairs)]

    strange, plain = model(counts[True]), model(counts[False])
    return [round(math.log(a / b), 3) for a, b in zip(strange, plain)]


def find_secrets(documents: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """All secrets in each text: doc_id and an array of kind, start, end and text for each kind in KINDS.

    Pattern matches always stay.  The model adds long tokens whose ratio is at
    least ``least_ratio`` and that touch no pattern match (kind ``random``).
    Null and empty texts have none.
    """
    table = F.from_json(F.lit(str(ratios)), "array<double>")  # folded into a constant
    spans = pattern_spans(documents)

    def ratio(token: Column) -> Column:
        return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.element_at(table, pair + 1))

    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    suspicious = F.exists(tokens, lambda t: ratio(t) >= least_ratio)
    random = F.filter(matches(F.col("text"), TOKEN), lambda m: ratio(m["text"]) >= least_ratio)
    found = spans.withColumn("random", F.when(suspicious, random).otherwise(F.array().cast(_SPANS)))
    known = F.concat("assign", "access", "hex")
    return found.select("doc_id", "assign", "access", "hex", _apart(F.col("random"), known).alias("random"))


def _joined(kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans by start, then kind."""

    def tagged(rank: int, kind: str) -> Column:
        return F.transform(
            kind,
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(rank).alias("rank"),
                F.concat_ws(":", F.lit(kind), m["start"].cast("string"), m["end"].cast("string")).alias("text"),
            ),
        )

    return F.array_join(F.sort_array(F.concat(*[tagged(i, k) for i, k in enumerate(kinds)]))["text"], ",")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the pattern spans, and all spans as text, for each row of ``find_secrets``."""
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_joined(KINDS[:3]).cast("binary"), 256).alias("base_sha256"),
        _joined(KINDS).alias("spans"),
    )
