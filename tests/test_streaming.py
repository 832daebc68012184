"""Tests for streaming state across micro-batches and recovery from failures between the write and the checkpoint commit."""

from itertools import pairwise, permutations
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelftrace.queries import live
from shelftrace.sources.layouts import DEMAND_LAYOUT
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.despatch import (
    DespatchBursts,
    DistinctDespatch,
    HourlyDespatch,
    OverdueDeliveries,
)
from shelftrace.streaming.intake import DropFolderIngestionJob, ExportIntake
from shelftrace.streaming.replay import _compute_state_partitions
from shelftrace.streaming.reports import AreaReport, CurrentStock, OpenShortfall
from tests.support.export_samples import make_export_bytes
from tests.support.tables import (
    to_arrow_table,
    timestamp_at,
    to_multiset,
    list_data_files,
    date_at,
    make_export_file,
    make_stock_row,
    make_movement,
    order,
    run_sql,
    write_tables,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes input rows, runs a new job instance from its checkpoint, and returns the job."""
    warehouse = Warehouse.open(
        spark, write_tables(tmp_path / "tables", store_exclusions=[(900,)])
    )
    job_args = (warehouse, str(tmp_path / "inbox"), str(tmp_path / "out"))

    def run_job(job_class, fail_once=False, **rows_by_feed):
        for name in job_class.feeds:
            feed_dir = tmp_path / "inbox" / f"{name}.parquet"
            feed_dir.mkdir(parents=True, exist_ok=True)
            if name in rows_by_feed:
                pq.write_to_dataset(to_arrow_table(name, rows_by_feed[name]), feed_dir)

        class FailingJob(job_class):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                raise InterruptedError("stopped before the progress was saved")

        if fail_once:
            with pytest.raises(
                StreamingQueryException, match="stopped before the progress was saved"
            ):
                FailingJob(*job_args).catch_up()
        job = job_class(*job_args)
        job.catch_up()
        return job

    return run_job


def make_scan_event(reference, hours, quantity=-1, delay=0.0):
    return make_movement(
        reference,
        "A",
        quantity,
        posted_at=timestamp_at(0, hours),
        loaded_at=timestamp_at(0, hours + delay),
    )


def make_delivery_event(delivery, hours, **overrides):
    return order(
        delivery,
        "A",
        1,
        created_at=timestamp_at(0, hours),
        loaded_at=timestamp_at(0, hours),
        **overrides,
    )


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        (DistinctDespatch, live.STREAM_DISTINCT_DESPATCH_SQL),
        (HourlyDespatch, live.STREAM_HOURLY_DESPATCH_SQL),
        (DespatchBursts, live.STREAM_DESPATCH_BURSTS_SQL),
        (OverdueDeliveries, live.STREAM_OVERDUE_DELIVERIES_SQL),
    ],
    ids=["distinct", "hourly", "bursts", "overdue"],
)
def test_advancing_watermark_does_not_drop_valid_rows(
    spark, datasets, tmp_path, job_class, statement
):
    job = job_class(
        Warehouse.open(spark, datasets["odd"]), str(tmp_path), str(tmp_path / "out")
    )
    rows_by_feed = {
        name: pq.read_table(f"{datasets['odd']}/{name}.parquet").to_pylist()
        for name in job.feeds
    }
    batch_boundaries = [
        timestamp_at(-100),
        timestamp_at(1, 4),
        timestamp_at(2, 10),
        timestamp_at(3),
        timestamp_at(4, 10),
        timestamp_at(7, 10),
        timestamp_at(100),
    ]
    for start, end in pairwise(batch_boundaries):
        for name, rows in rows_by_feed.items():
            batch_rows = [row for row in rows if start <= row["loaded_at"] < end]
            pq.write_to_dataset(
                to_arrow_table(name, batch_rows), tmp_path / f"{name}.parquet"
            )
        job.catch_up()
    job.finish()
    assert to_multiset(job.read()) == to_multiset(run_sql(datasets["odd"], statement))


def test_running_job_processes_files_on_arrival(feed, tmp_path):
    job = feed(DistinctDespatch)
    query = job.start(processingTime="200 milliseconds")
    try:
        for n_movements in (1, 2):
            rows = [
                make_movement(reference, "A", -1) for reference in range(n_movements)
            ]
            pq.write_table(to_arrow_table("despatch_lines", rows), tmp_path / "upload")
            (tmp_path / "upload").rename(
                f"{job.inbox}/despatch_lines.parquet/{n_movements}.parquet"
            )
            query.processAllAvailable()
            assert job.read().count() == n_movements
    finally:
        query.stop()


def test_deduplicates_movements_and_evicts_state_for_closed_runs(spark, feed):
    future_dated_row = make_movement(9, "A", -1, on=400, loaded_at=timestamp_at(0, 12))
    feed(
        DistinctDespatch,
        despatch_lines=[
            make_movement(1, "A", -1),
            make_movement(1, "A", -1),
            future_dated_row,
        ],
    )
    rows_before_cutoff = [
        make_movement(reference, "A", -1, loaded_at=timestamp_at(0, 71.9))
        for reference in (1, 2)
    ]
    feed(
        DistinctDespatch,
        fail_once=True,
        despatch_lines=[
            *rows_before_cutoff,
            make_movement(3, "A", -1, loaded_at=timestamp_at(3)),
        ],
    )
    job = feed(
        DistinctDespatch,
        despatch_lines=[future_dated_row | {"loaded_at": timestamp_at(9)}],
    )

    assert to_multiset(job.read().select("reference")) == to_multiset(
        [(1,), (2,), (9,)]
    )
    assert to_multiset(job.too_late().select("reference")) == to_multiset([(3,)])
    assert to_multiset(
        spark.read.format("statestore").load(job.checkpoint).select("key.reference")
    ) == to_multiset([(9,)])


def test_late_scans_update_hourly_aggregates(feed):
    job = feed(
        HourlyDespatch,
        despatch_lines=[
            make_scan_event(1, 8.5, -3),
            make_scan_event(1, 9.5),
            make_scan_event(1, 32.5, 2),
        ],
    )
    assert job.read().count() == 3
    job = feed(
        HourlyDespatch,
        fail_once=True,
        despatch_lines=[
            make_scan_event(1, 8.9, -4, delay=24),
            make_scan_event(1, 8.9, delay=24.1),
        ],
    )
    assert to_multiset(job.read().drop("site")) == to_multiset(
        [
            (timestamp_at(0, 8), 2, 7, 0),
            (timestamp_at(0, 9), 1, 1, 0),
            (timestamp_at(0, 32), 1, 0, 2),
        ]
    )


def test_late_scan_merges_two_session_windows(feed):
    assert (
        feed(
            DespatchBursts,
            despatch_lines=[
                make_scan_event(1, 8),
                make_scan_event(1, 9),
                make_scan_event(1, 9.51),
            ],
        )
        .read()
        .count()
        == 0
    )
    job = feed(
        DespatchBursts,
        fail_once=True,
        despatch_lines=[make_scan_event(1, 8.5, delay=20), make_scan_event(2, 60)],
    )
    closed_sessions = [
        (1, timestamp_at(0, 8), timestamp_at(0, 9), 3, 3),
        (1, timestamp_at(0, 9.51), timestamp_at(0, 9.51), 1, 1),
    ]
    assert to_multiset(job.read().drop("site")) == to_multiset(closed_sessions)

    for _ in range(2):
        job.finish()
        assert to_multiset(job.read().drop("site")) == to_multiset(
            [*closed_sessions, (2, timestamp_at(0, 60), timestamp_at(0, 60), 1, 1)]
        )
    with pytest.raises(RuntimeError, match="finished"):
        job.catch_up()


def test_overdue_alert_is_emitted_only_after_allowed_lateness(feed):
    demand = [
        make_delivery_event(1, 5),
        make_delivery_event(2, 5),
        make_delivery_event(2, 5),
        make_delivery_event(3, 5, ship_to=900),
        make_delivery_event(4, 50),
    ]
    non_matching_scans = [
        make_scan_event(2, 4.9),
        make_scan_event(2, 11.1),
        make_scan_event(2, 6, quantity=1),
    ]
    assert (
        feed(OverdueDeliveries, demand_lines=demand, despatch_lines=non_matching_scans)
        .read()
        .count()
        == 0
    )

    later_scans = [make_scan_event(1, 11, delay=48), make_scan_event(8, 70)]
    job = feed(
        OverdueDeliveries,
        fail_once=True,
        demand_lines=[make_delivery_event(8, 70)],
        despatch_lines=later_scans,
    )
    assert to_multiset(job.read()) == to_multiset(
        [("W1", 2, timestamp_at(0, 5), timestamp_at(0, 11))]
    )
    job.finish()
    assert to_multiset(job.read().select("delivery")) == to_multiset([(2,), (4,)])


@pytest.mark.parametrize(
    ("ahead", "behind"), list(permutations(OverdueDeliveries.feeds))
)
def test_lag_between_feeds_does_not_affect_alerts(feed, ahead, behind):
    demand = [
        make_delivery_event(1, 5),
        make_delivery_event(2, 5),
        make_delivery_event(3, 101),
    ]
    rows_by_feed = {
        "demand_lines": demand,
        "despatch_lines": [make_scan_event(1, 6), make_scan_event(3, 102)],
    }
    assert feed(OverdueDeliveries, **{ahead: rows_by_feed[ahead]}).read().count() == 0
    feed(OverdueDeliveries, **{behind: rows_by_feed[behind]})
    job = feed(
        OverdueDeliveries,
        demand_lines=[make_delivery_event(4, 103)],
        despatch_lines=[make_scan_event(4, 104)],
    )
    assert to_multiset(job.read().select("delivery")) == to_multiset([(2,)])
    job.finish()
    assert to_multiset(job.read().select("delivery")) == to_multiset([(2,)])


def test_backlog_is_processed_in_size_limited_batches(feed):
    job = feed(DistinctDespatch)
    for reference in range(3):
        arrow_table = to_arrow_table(
            "despatch_lines", [make_movement(reference, "A", -1)]
        )
        pq.write_to_dataset(arrow_table, f"{job.inbox}/despatch_lines.parquet")
    DistinctDespatch(job.warehouse, job.inbox, job.output, batch_bytes=1).catch_up()
    assert sorted(pq.read_table(f"{job.output}/movements")["batch"].to_pylist()) == [
        0,
        1,
        2,
    ]


def test_update_reads_and_rewrites_only_affected_bucket(feed):
    bucket_width = OpenShortfall.neighbouring_deliveries
    job = feed(
        OpenShortfall,
        demand_lines=[
            *[order(1, "A", 1)] * 5,
            order(bucket_width, "A", 6),
            order(1, "A", 7, site="W2"),
        ],
    )
    assert pq.read_table(f"{job.output}/landed").num_rows == 3
    untouched_files = {
        path
        for path in list_data_files(f"{job.output}/report")
        if "site=W1/bucket=0" not in str(path)
    }
    # Corrupt the other bucket's files so that any attempt to read them fails.
    for path in list_data_files(
        f"{job.output}/landed/report_date={date_at(0)}/bucket=1"
    ):
        path.write_bytes(b"not Parquet")

    job = feed(
        OpenShortfall, fail_once=True, despatch_lines=[make_movement(1, "A", -2)]
    )
    assert to_multiset(job.read().select("diff")) == to_multiset([(3,), (6,), (7,)])
    assert len(untouched_files) == 2 and untouched_files < list_data_files(
        f"{job.output}/report"
    )


def test_shortfall_closes_when_fulfilled_and_reopens_after_reversal(feed):
    def ingest_and_read_open_items(**rows_by_feed):
        return to_multiset(
            feed(OpenShortfall, **rows_by_feed)
            .read()
            .select("ordered", "shipped", "diff")
        )

    assert ingest_and_read_open_items(
        despatch_lines=[make_movement(1, "A", -2)]
    ) == to_multiset([])
    assert ingest_and_read_open_items(
        demand_lines=[order(1, "A", 5)], fail_once=True
    ) == to_multiset([(5, 2, 3)])
    assert ingest_and_read_open_items(
        despatch_lines=[make_movement(1, "A", -3)]
    ) == to_multiset([])
    assert ingest_and_read_open_items(
        despatch_lines=[make_movement(1, "A", 1, loaded_at=timestamp_at(300))]
    ) == to_multiset([(5, 4, 1)])


def test_no_stock_row_is_replaced_when_snapshot_arrives(feed):
    goods_issue = make_movement(1, "A", -2)
    job = feed(
        AreaReport, demand_lines=[order(1, "A", 5)], despatch_lines=[goods_issue]
    )
    assert to_multiset(job.read().select("str_area", "net")) == to_multiset(
        [("NoStock", 3)]
    )
    job = feed(
        AreaReport,
        fail_once=True,
        despatch_lines=[goods_issue],
        stock_bins=[make_stock_row("A", "MS", "X", 9)],
    )
    assert to_multiset(job.read().select("str_area", "net")) == to_multiset(
        [("Mezz", 3)]
    )


def test_current_stock_uses_only_latest_snapshot(feed):
    def ingest_and_read_position(*rows, **kwargs):
        position_df = feed(CurrentStock, stock_bins=list(rows), **kwargs).read()
        return to_multiset(
            position_df.filter("dlv_ty = 'ZLFA'").select(
                "material", "report_date", "avail_st"
            )
        )

    assert ingest_and_read_position(
        make_stock_row("A", "MS", "X", 1), make_stock_row("B", "MS", "X", 2, on=1)
    ) == to_multiset([("B", date_at(1), 2)])
    assert ingest_and_read_position(
        make_stock_row("B", "MS", "X", 2, on=1), fail_once=True
    ) == to_multiset([("B", date_at(1), 4)])
    assert ingest_and_read_position(make_stock_row("A", "MS", "X", 7)) == to_multiset(
        [("B", date_at(1), 4)]
    )
    assert ingest_and_read_position(
        make_stock_row(None, None, None, "", on=2)
    ) == to_multiset([])


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(0, 12), (24_000_000, 12), (27_000_000, 24), (162_000_000, 84)],
)
def test_replay_state_partition_count_is_multiple_of_core_count(n_rows, expected):
    assert (
        _compute_state_partitions(
            SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12)), n_rows
        )
        == expected
    )


def test_run_is_replaced_only_by_newer_valid_file(feed):
    def make_demand_file(file_id, quantities, hours, site="W1"):
        content = make_export_bytes(
            "Demand", [(1, "ZLFA", 100, "A", quantity) for quantity in quantities]
        )
        return make_export_file(
            file_id, "Demand", content, site=site, loaded_at=timestamp_at(0, hours)
        )

    job = feed(
        ExportIntake,
        export_files=[
            make_demand_file(1, [1, 1], 8),
            make_demand_file(2, [2], 8, "W2"),
            make_demand_file(3, [3], 8, "W3"),
        ],
    )
    untouched_files = list_data_files(
        f"{job.output}/demand_lines/report_date={date_at(0)}/site=W2"
    )
    second_batch = [
        make_demand_file(4, [4], 9),
        make_demand_file(5, ["junk"], 10),
        make_demand_file(6, [6], 7, "W2"),
        make_demand_file(7, [], 9, "W3"),
    ]
    job = feed(ExportIntake, fail_once=True, export_files=second_batch)

    assert to_multiset(job.read().select("file_id", "n_rows", "units")) == to_multiset(
        [(4, 1, 4), (2, 1, 2), (7, 0, 0)]
    )
    assert to_multiset(
        job.rows(DEMAND_LAYOUT).select("site", "dlv_qty")
    ) == to_multiset([("W1", 4), ("W2", 2)])
    assert to_multiset(job.bad_files().select("file_id", "fault")) == to_multiset(
        [(5, "bad_number")]
    )
    assert untouched_files and untouched_files < list_data_files(job.output)


def test_ingests_exports_from_drop_folders(spark, tmp_path):
    job = DropFolderIngestionJob(
        Warehouse.standard(spark), str(tmp_path / "drops"), str(tmp_path / "out")
    )
    drop_dir = tmp_path / "drops" / "W 1" / str(date_at(0)) / "Data" / "Demand"
    drop_dir.mkdir(parents=True)
    for units in (5, 6):
        (drop_dir / f"export {units}.txt").write_bytes(
            make_export_bytes("Demand", [(1, "ZLFA", 100, "A", units)])
        )
        job.catch_up()
        assert to_multiset(
            job.rows(DEMAND_LAYOUT).select("site", "report_date", "dlv_qty")
        ) == to_multiset([("W 1", date_at(0), units)])
