"""Check that tables with many run partitions match Spark's native writer output. Edge-case strings are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pytest

from shelftrace.model import RUN_KEY
from shelftrace.operators.joins import KeySet
from shelftrace.runtime import create_small_df
from shelftrace.sinks.csv import CsvTable, FileSortSpec, decode_csv, decode_csv_files
from shelftrace.sinks.run_folders import RUN_PARTITION_COLUMNS, MANY_RUNS_THRESHOLD
from shelftrace.sinks.tables import ParquetTable
from tests.support.tables import to_multiset, list_data_files, date_at

SCHEMA = "site string, report_date date, material string, units long"
EDGE_CASE_SITES = [
    "",
    " ",
    "..",
    "a/b",
    "%41",
    "k=v",
    "*?[{:#}]^'\"\\+",
    "é📚",
    "_x",
    "1.0",
    "null",
]
REGULAR_ROWS = [
    (f"{number:03}", date_at(1), "A", number)
    for number in range(MANY_RUNS_THRESHOLD + 1)
]


def open_table(spark, file_format, path):
    table_args = (spark, str(path), SCHEMA, RUN_PARTITION_COLUMNS)
    return (
        ParquetTable(*table_args)
        if file_format == "parquet"
        else CsvTable(*table_args, FileSortSpec(["units"]))
    )


def overwrite_partitions(table, rows, emptied=()):
    run_keys = KeySet.of(
        create_small_df(table.spark, [*rows, *emptied], SCHEMA), RUN_KEY
    )
    table.replace(create_small_df(table.spark, rows, SCHEMA), run_keys)


def make_edge_case_rows():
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
        "NA",
        chr(0xFEFF),
    ]
    texts = [
        None,
        "x" * 100_000,
        *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(2000)),
    ]
    return [
        (rng.choice(EDGE_CASE_SITES), date_at(0), text, number)
        for number, text in enumerate(texts)
    ]


def test_task_writer_output_matches_spark_writer(spark, tmp_path):
    few_runs_table, many_runs_table = (
        open_table(spark, "csv", tmp_path / name) for name in ("few", "many")
    )
    overwrite_partitions(few_runs_table, make_edge_case_rows())
    overwrite_partitions(many_runs_table, make_edge_case_rows() + REGULAR_ROWS)

    def read_partition_bytes(table):
        return {
            path.parent.name: path.read_bytes()
            for path in list_data_files(f"{table.path}/report_date={date_at(0)}")
        }

    assert read_partition_bytes(many_runs_table) == read_partition_bytes(
        few_runs_table
    ) and len(read_partition_bytes(few_runs_table)) == len(EDGE_CASE_SITES)


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_overwrites_small_large_and_emptied_partitions_with_many_runs(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr("shelftrace.sinks.csv.FILE_ROWS", 500)
    monkeypatch.setattr("shelftrace.sinks.tables.SMALL_FOLDER_ROWS", 500)
    table = open_table(spark, kind, tmp_path / "table")
    large_run_rows = [("large", date_at(0), "A", number) for number in range(1200)]
    overwrite_partitions(table, make_edge_case_rows())
    overwrite_partitions(table, REGULAR_ROWS + large_run_rows)
    stored_df = table.read()
    assert not stored_df.inputFiles() and to_multiset(stored_df) == to_multiset(
        make_edge_case_rows() + REGULAR_ROWS + large_run_rows
    )

    untouched_files = {
        path
        for path in list_data_files(f"{table.path}/report_date={date_at(1)}")
        if path.parent.name != "site=000"
    }
    new_rows = [(site, date_at(0), "B", 1) for site in (*EDGE_CASE_SITES, "large")]
    overwrite_partitions(table, new_rows, emptied=REGULAR_ROWS[:1])
    assert to_multiset(table.read()) == to_multiset(new_rows + REGULAR_ROWS[1:])
    assert to_multiset(
        table._stored([date_at(0)]).select(table.schema.names)
    ) == to_multiset(new_rows)
    assert untouched_files < list_data_files(table.path) and len(
        list_data_files(table.path)
    ) == len(new_rows + REGULAR_ROWS)
    assert all(path.suffix == ".crc" for path in Path(table.path).rglob(".*"))


@pytest.mark.parametrize("block_bytes", [1, 2, 3, 7, 20, 1000])
def test_decode_csv_splits_blocks_only_at_row_boundaries(block_bytes):
    reader = pa.BufferReader(b'a,b\n"x\n""\ny",1\n"",2\n,3\n"\n\n",4\n')
    batches = decode_csv(
        reader, pa.schema({"a": pa.string(), "b": pa.int64()}), block_bytes
    )
    assert to_multiset(pa.Table.from_batches(batches)) == to_multiset(
        [('x\n"\ny', 1), ("", 2), (None, 3), ("\n\n", 4)]
    )


def test_decode_csv_files_batches_small_files_and_tracks_source_file():
    edge_cases = [
        b"",
        b"a,b\n",
        b'a,b\n"x\n\n""\r",1\n"",\n',
        b"b,a\n2,y\n",
        b"a,b\r\nz,3\r\n",
        b"a,b\n\n,4\n",
        b"a,b\nw,5",
    ]
    contents = [
        *edge_cases,
        b"a,b\n" + b"long,6\n" * 50_000,
        *(b"a,b\nx,%d\n" % number for number in range(1000)),
        *edge_cases,
    ]
    schema = pa.schema({"a": pa.string(), "b": pa.int64()})
    batches = list(decode_csv_files(map(pa.BufferReader, contents), schema))
    actual = [
        (int(file_index), *row.values())
        for file_indices, batch in batches
        for file_index, row in zip(file_indices, batch.to_pylist())
    ]
    per_file_batches = [
        (file_index, batch)
        for file_index, content in enumerate(contents)
        for batch in decode_csv(pa.BufferReader(content), schema)
    ]
    assert to_multiset(actual) == to_multiset(
        (file_index, *row.values())
        for file_index, batch in per_file_batches
        for row in batch.to_pylist()
    )
    assert len(batches) < 20


def test_overwrite_does_not_list_unaffected_partitions(spark, tmp_path):
    table = open_table(spark, "parquet", tmp_path / "table")
    overwrite_partitions(table, REGULAR_ROWS)
    # A self-referencing symlink makes any listing of this partition directory fail.
    link = Path(f"{table.path}/report_date={date_at(1)}/site=002/link")
    link.symlink_to(link)
    new_rows = [("000", date_at(1), "B", 1)]
    overwrite_partitions(table, new_rows, emptied=REGULAR_ROWS[1:2])
    link.unlink()
    assert to_multiset(table.read()) == to_multiset(new_rows + REGULAR_ROWS[2:])
