"""Loading plain text files: line numbers however a file is split, and widths found in the files."""

from __future__ import annotations

import re

import pytest

from featureworks.plans.text_files import load_libsvm_files, load_text_files
from featureworks.sources.text import read_numbered_lines


@pytest.fixture(params=[40, 1000, 1 << 27])
def split_bytes(spark, request):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield request.param
    spark.conf.set(key, before)


BODIES = {
    "a/long.txt": "".join(f"line {i}" + ["\n", "\r\n", "\r", "\n\n", "  \n"][i % 5] for i in range(400)),
    "b.txt": "no break at the end\n\n é​\t x ",
    "break.txt": "\n",
    "empty.txt": "",
}


def test_lines_are_numbered_across_splits(spark, tmp_path, split_bytes):
    for name, body in BODIES.items():
        folder = tmp_path / f"file_path={name.replace('/', '%2F')}"
        folder.mkdir()
        (folder / "part.txt").write_bytes(body.encode())
    expected = set()
    for name, body in BODIES.items():
        lines = re.split("\r\n|\r|\n", re.sub("(\r\n|\r|\n)\\Z", "", body)) if body else []
        expected |= {(name, number, line) for number, line in enumerate(lines, 1)}
    found = [tuple(r) for r in load_text_files(spark, {"text_files": str(tmp_path)}).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_files_are_named_by_their_location(spark, tmp_path):
    (tmp_path / "x.txt").write_text("one\ntwo")
    rows = read_numbered_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["file_path"].rsplit("/", 1)[1], r["line_no"], r["text"]) for r in rows] == [("x.txt", 1, "one"), ("x.txt", 2, "two")]
