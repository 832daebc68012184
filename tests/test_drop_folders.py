"""Tests for listing and restoring drop folders, using synthetic files that include deliberately corrupt ones."""

import pytest
from pyspark.sql import functions as F
from shelftrace.operators.joins import KeySet
from shelftrace.sources.drops import ExportArchive, DropFolders
from shelftrace.sources.layouts import DEMAND_LAYOUT
from tests.support.tables import (
    BASE_DATE,
    to_arrow_table,
    to_multiset,
    make_export_file,
)


def make_archive(spark, files, **options):
    return ExportArchive(
        spark.createDataFrame(to_arrow_table("export_files", files)), **options
    )


def test_exclusion_list_parses_only_first_field(spark, tmp_path):
    content = b'\xef\xbb\xbf900,first\r\n901,caf\xe9\n\xe9902\n\n\xef\xbb\xbf903\n "0904" ,x\n905\r906\n907'
    files = [make_export_file(1, "Data", content, file_name="exclusions.csv")]
    stores = (
        make_archive(spark, files, block_bytes=8)
        .unpack(str(tmp_path))
        .excluded_stores()
    )
    assert to_multiset(stores.select("ship_to")) == to_multiset(
        [(900,), (901,), (904,), (907,)]
    )


def test_unpack_restores_only_requested_files_but_lists_all_runs(spark, tmp_path):
    files = [
        make_export_file(1, "Demand", b"wanted"),
        make_export_file(2, "Data", b"900", file_name="exclusions.csv"),
        make_export_file(3, "Despatch", b"unwanted", site="W2"),
    ]
    drops = make_archive(spark, files).unpack(
        str(tmp_path), [DEMAND_LAYOUT], with_lists=False
    )
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"wanted"
    ]
    assert to_multiset(drops.runs.keys) == to_multiset(
        [("W1", BASE_DATE), ("W2", BASE_DATE)]
    )


def test_reports_misnamed_run_folders_and_ignores_unrecognized_folders(spark, tmp_path):
    dated_folders = [
        f"{BASE_DATE}/{folder}" for folder in ("Demand", "Data/Despatch", "Old/Demand")
    ]
    for folder in (*dated_folders, "04.03.2025/Demand", "20250303/Demand"):
        (tmp_path / "W1" / folder).mkdir(parents=True)
        (tmp_path / "W1" / folder / "export.txt").touch()
    drops = DropFolders.under(spark, str(tmp_path))
    assert to_multiset(drops.files.select("folder")) == to_multiset(
        [(None,), ("Demand",), ("Despatch",)]
    )
    assert to_multiset(drops.misnamed) == to_multiset(
        [("W1", "04.03.2025", "not_a_date"), ("W1", "20250303", "not_a_date")]
    )


def test_run_folder_creation_is_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    run_folders_by_root = {}

    def capture_run_folders(root, run_folders, *args):
        run_folders_by_root[root] = run_folders
        return DropFolders(root, run_folders, *args)

    monkeypatch.setattr("shelftrace.sources.drops.DropFolders", capture_run_folders)
    make_archive(
        spark, [make_export_file(n, "Demand", b"", site=f"W{n}") for n in range(60)]
    ).unpack(str(tmp_path))
    partition_sizes = [
        n_runs
        for _, n_runs in run_folders_by_root[str(tmp_path)]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 60 and max(partition_sizes) <= 30
