"""Locating and reading the named input tables.

A job names the tables it reads (``corpus_lines``, ``examples`` ...).  The
caller passes where they live: either a folder holding ``<name>.parquet`` for
each table, or a mapping from table name to any path Spark can read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Location = str | Mapping[str, str]


def table_path(location: Location, name: str) -> str:
    """Path of table ``name`` inside ``location``."""
    if isinstance(location, Mapping):
        return location[name]
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read one named Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(location, name))
