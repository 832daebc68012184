"""Tests for selective table overwrites and lossless CSV round trips."""

import csv
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelftrace.model import RUN_KEY
from shelftrace.operators.joins import KeySet
from shelftrace.runtime import create_small_df
from shelftrace.sinks.csv import CsvTable, FileSortSpec, write_new_csv, write_sorted_csv
from shelftrace.sinks.tables import RUN_PARTITION_COLUMNS, ParquetTable
from tests.support.tables import to_multiset, list_data_files, date_at

SCHEMA = "site string, report_date date, material string, units long"
MATERIAL_SORT_SPEC = FileSortSpec(["material"])
INITIAL_ROWS = [
    ("007", date_at(0), "A", 1),
    ("007", date_at(0), "B", 2),
    ("", date_at(0), "A", 3),
    ("007", date_at(1), "A", 4),
    ("x", date_at(2), "A", 5),
]


@pytest.fixture(params=["parquet", "csv"])
def open_table(request, spark, tmp_path):
    def open_table(partition_by):
        table_args = (spark, str(tmp_path / "table"), SCHEMA, partition_by)
        return (
            ParquetTable(*table_args)
            if request.param == "parquet"
            else CsvTable(*table_args, MATERIAL_SORT_SPEC)
        )

    return open_table


@pytest.mark.parametrize("partition_by", [RUN_PARTITION_COLUMNS, ["report_date"]])
def test_replacing_runs_inserts_updates_and_deletes(
    spark, tmp_path, open_table, partition_by
):
    table = open_table(partition_by)
    assert table.read().count() == 0
    table.overwrite(create_small_df(spark, INITIAL_ROWS, SCHEMA))
    untouched_files = list_data_files(tmp_path / "table" / f"report_date={date_at(2)}")

    new_rows = [("007", date_at(0), "A", 10), ("y", date_at(3), "C", 11)]
    run_keys = KeySet.of(
        create_small_df(spark, [*new_rows, INITIAL_ROWS[3]], SCHEMA), RUN_KEY
    )
    for _ in range(2):
        table.replace(create_small_df(spark, new_rows, SCHEMA), run_keys)
        assert to_multiset(table.read()) == to_multiset(
            [*new_rows, INITIAL_ROWS[2], INITIAL_ROWS[4]]
        )
    assert untouched_files and untouched_files <= list_data_files(tmp_path)
    assert to_multiset(table.read([date_at(2), date_at(9)])) == to_multiset(
        [INITIAL_ROWS[4]]
    )


def test_cleared_partitions_are_empty_in_spark_and_pyarrow(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, RUN_PARTITION_COLUMNS)
    table.overwrite(create_small_df(spark, INITIAL_ROWS, SCHEMA))
    table.replace_where(create_small_df(spark, [], SCHEMA), F.col("site") != "x")
    assert (
        spark.read.parquet(table.path).count()
        == pq.read_table(table.path).num_rows
        == 1
    )


def make_shuffled_materials(spark, **counts):
    rows = [
        (site, date_at(0), f"M{number:03}", 1)
        for site, count in counts.items()
        for number in range(count)
    ]
    return create_small_df(spark, random.Random(1).sample(rows, len(rows)), SCHEMA)


def assert_sorted_files(directory, row_counts):
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(list_data_files(directory))
    ]
    assert [(lines[0], len(lines) - 1) for lines in files] == [
        (["material", "units"], count) for count in row_counts
    ]
    assert [line[0] for lines in files for line in lines[1:]] == [
        f"M{number:03}" for number in range(sum(row_counts))
    ]


@pytest.mark.parametrize(
    "others",
    [{}, {f"other{number}": 40 for number in range(20)}],
    ids=["alone", "among many"],
)
def test_report_file_layout_is_independent_of_other_reports(
    spark, tmp_path, monkeypatch, others
):
    monkeypatch.setattr("shelftrace.sinks.csv.FILE_ROWS", 50)
    write_sorted_csv(
        make_shuffled_materials(spark, small=50, large=220, **others),
        str(tmp_path / "out"),
        RUN_KEY,
        MATERIAL_SORT_SPEC,
    )
    assert_sorted_files(tmp_path / "out" / "site=large", [50, 50, 50, 50, 20])
    for site, count in ({"small": 50} | others).items():
        assert_sorted_files(tmp_path / "out" / f"site={site}", [count])


def test_overwrite_with_fewer_rows_removes_stale_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelftrace.sinks.csv.FILE_ROWS", 50)
    table = CsvTable(
        spark, str(tmp_path / "table"), SCHEMA, RUN_KEY, MATERIAL_SORT_SPEC
    )
    for row_counts in ([50, 50, 50, 50], [50, 1], [3], [0]):
        table.overwrite(
            make_shuffled_materials(spark, W1=sum(row_counts)),
            folders=make_shuffled_materials(spark, W1=1),
        )
        assert_sorted_files(tmp_path, row_counts)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "",
        " ",
        "007",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "é",
        "📚",
        "null",
        "'",
        chr(0xFEFF),
    ]

    def make_random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(4)))
        )

    rows = [
        (make_random_text(), make_random_text(), make_random_text())
        for _ in range(3000)
    ]
    rows += [(None, None, None), ("a", chr(0xFFFF), "c"), ("x" * 100_000, "", "")]
    stored_df = write_new_csv(
        create_small_df(spark, rows, "a string, b string, c string"),
        str(tmp_path / "out"),
    )
    assert to_multiset(stored_df) == to_multiset(rows)

    numbered_rows = [(number % 2, number, *row) for number, row in enumerate(rows)]
    schema = "half int, number int, a string, b string, c string"
    table = CsvTable(
        spark,
        str(tmp_path / "table"),
        schema,
        ["half"],
        FileSortSpec(["number"], "number"),
    )
    table.overwrite(create_small_df(spark, numbered_rows, schema))
    assert to_multiset(table.read()) == to_multiset(numbered_rows)


def test_partition_values_support_arbitrary_strings(spark, open_table):
    sites = ("", " ", "..", "a/b", "%41", "k=v", "*?[{:#", "é📚", "_x", "1.0", "null")
    rows = [(site, date_at(0), "A", 1) for site in sites]
    table = open_table(RUN_PARTITION_COLUMNS)
    table.overwrite(create_small_df(spark, rows, SCHEMA))
    assert to_multiset(table.read()) == to_multiset(rows)
    table.replace_where(create_small_df(spark, rows[:1], SCHEMA), F.lit(True))
    assert to_multiset(table.read()) == to_multiset(rows[:1])
