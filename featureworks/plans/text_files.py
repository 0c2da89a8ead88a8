"""Jobs that load folders of plain text files into typed tables.

Each takes the folder's location as its table (``text_files``,
``libsvm_files``) and writes the loaded table under the session's shared
checkpoint folder, or to ``output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.session import materialize, work_dir
from featureworks.sources.libsvm import LIBSVM_COLUMNS, file_lines, parse_libsvm_lines, with_inferred_size
from featureworks.sources.tables import Location, table_path
from featureworks.sources.text import read_numbered_lines


def _written(table: DataFrame, output: str) -> DataFrame:
    table.write.mode("error").parquet(output)
    return table.sparkSession.read.parquet(output)


def load_text_files(spark: SparkSession, location: Location, output: str | None = None) -> DataFrame:
    """(file_path, line_no, text): a folder of text files as a table of numbered lines.

    The files lie in partition folders ``file_path=<path>/``, named for the path each file stands for.
    """
    lines = read_numbered_lines(spark, table_path(location, "text_files"), "file_path")
    return _written(lines, output or work_dir(spark, "text_lines"))


def load_libsvm_files(spark: SparkSession, location: Location, output: str | None = None) -> DataFrame:
    """(dataset, label, size, indices, feature_values): folders of LIBSVM files, each dataset as wide as its largest index.

    The files of a dataset lie in the partition folder ``dataset=<name>/``.  Lines are parsed once; invalid ones are left out.
    """
    parsed = materialize(parse_libsvm_lines(file_lines(spark, table_path(location, "libsvm_files"), "dataset"), None))
    return _written(with_inferred_size(parsed).select(*LIBSVM_COLUMNS[1:]), output or work_dir(spark, "libsvm_file_examples"))


JOBS = ["load_text_files", "load_libsvm_files"]
