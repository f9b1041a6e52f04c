"""CSV files cut into blocks at any byte give the records that were written."""

from __future__ import annotations

import csv
import random

import pytest

from visitlens.sources import csv_records

SPLIT = "spark.sql.files.maxPartitionBytes"
OPEN_COST = "spark.sql.files.openCostInBytes"


@pytest.fixture
def block_size(spark):
    before = {name: spark.conf.get(name) for name in (SPLIT, OPEN_COST)}

    def set_to(size):
        spark.conf.set(SPLIT, str(size))
        spark.conf.set(OPEN_COST, "1")

    yield set_to
    for name, value in before.items():
        spark.conf.set(name, value)


def write(path, rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=end, quoting=quoting).writerows([["n", "a b", "c.d", "e`f"], *rows])


def read(spark, path):
    rows = csv_records.read_records(spark, str(path)).fillna("").orderBy("_file", "_block", "_line")
    return [list(r)[:4] for r in rows.collect()]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("size", [170, 4000, 10_000_000])
def test_blocks_give_the_written_records(spark, tmp_path, block_size, end, size):
    # Made-up texts that put quotes and line breaks next to each other.
    rng = random.Random(size)
    pieces = ["a", '"', "\n", "\r\n", ",", "é", " ", "\\", '""', "\n\n", "long " * 40]
    rows = [[str(n)] + ["".join(rng.choices(pieces, k=rng.choice([0, 1, 5]))) for _ in range(3)] for n in range(400)]
    write(tmp_path / "part-1.csv", rows[:250], end)
    write(tmp_path / "part-2.csv", rows[250:], end, csv.QUOTE_ALL)
    block_size(size)
    assert read(spark, tmp_path) == rows


def test_a_record_longer_than_blocks(spark, tmp_path, block_size):
    rows = [["1", "x", "", ""], ["2", 'line "quoted"\n' * 300, "y", ""], ["3", "", "", "z"]]
    write(tmp_path / "one.csv", rows)
    block_size(500)
    assert read(spark, tmp_path) == rows


def test_header_alone_and_short_records(spark, tmp_path):
    write(tmp_path / "empty.csv", [])
    assert read(spark, tmp_path / "empty.csv") == []
    write(tmp_path / "short.csv", [["1", "2"]])
    with pytest.raises(Exception, match="(?i)malformed"):
        read(spark, tmp_path / "short.csv")
