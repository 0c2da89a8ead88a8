"""Column expressions for text: line splitting, tokenizing and term hashing.

All of these run inside the JVM as built-in expressions, so they pipeline
with the Parquet scan and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break is CRLF, LF or CR; CRLF counts as one break.
LINE_BREAK = r"\r\n|\r|\n"
_FINAL_BREAK = r"(?:\r\n|\r|\n)\z"

# Number of hash buckets the text-feature jobs use by default (2^20).
DEFAULT_NUM_FEATURES = 1 << 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text: Column | str) -> Column:
    """Array of the lines of ``text``.

    Splits at every CRLF, LF or CR.  A break at the very end closes the last
    line without starting another, blank lines are kept, and an empty text is
    one empty line.  Null text gives null.
    """
    return F.split(F.regexp_replace(_col(text), _FINAL_BREAK, ""), LINE_BREAK, -1)


def as_document(text: Column | str) -> Column:
    """The text with every CRLF, LF or CR replaced by one space (a whole-text document)."""
    return F.regexp_replace(_col(text), LINE_BREAK, " ")


def tokenize(line: Column | str) -> Column:
    """Split at single spaces the way Java's ``String.split(" ")`` does.

    Trailing spaces are dropped first; leading and inner empty tokens stay
    (``"a  b"`` gives ``a, "", b``), an empty line gives one empty token and a
    line of only spaces gives none.  Tabs and other white space are part of
    tokens; case and Unicode are unchanged.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return F.when((F.length(c) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def non_empty(tokens: Column | str) -> Column:
    """The tokens that are not the empty string."""
    return F.filter(_col(tokens), lambda t: t != F.lit(""))


def element_counts(elements: Column | str) -> Column:
    """Array of (element, n): each distinct element of an array without nulls, and how often it occurs.

    The sorted elements are cut where the value changes.  Each one-element
    ``transform`` names an array that is then looked up by position, so that it
    is made once and not for every lookup.
    """

    def runs(ordered: Column) -> Column:
        changes = F.transform(ordered, lambda x, i: F.when(~F.get(ordered, i - 1).eqNullSafe(x), i))
        return F.transform(F.array(F.array_compact(changes)), lambda starts: counts(ordered, starts))[0]

    def counts(ordered: Column, starts: Column) -> Column:
        end = F.size(ordered)
        return F.transform(
            starts, lambda s, k: F.struct(F.get(ordered, s).alias("element"), (F.coalesce(F.get(starts, k + 1), end) - s).alias("n"))
        )

    return F.transform(F.array(F.sort_array(_col(elements))), runs)[0]


def java_string_hash(token: Column | str) -> Column:
    """32-bit string hash h = 31*h + u over UTF-16 code units, starting at 0.

    This is the hash the term-hashing jobs bucket by.  It is computed by the
    JVM's own ``Objects.hashCode`` through the built-in ``reflect`` function,
    so it stays on the executors.
    """
    return F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), _col(token)).cast("int")


def hash_bucket(token: Column | str, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """Non-negative ``java_string_hash(token) mod num_features``."""
    return F.pmod(java_string_hash(token), F.lit(num_features)).cast("int")


def utf16_sort_key(token: Column | str) -> Column:
    """Binary key whose byte order equals the order of UTF-16 code units."""
    return F.encode(_col(token), "UTF-16BE")
