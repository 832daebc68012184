"""Check that large exports are never fully loaded into Python memory. All test data is synthetic."""

import tracemalloc
import zlib

import pyarrow as pa

from shelftrace.queries import exports
from shelftrace.task_files import _reassemble_files, flat_map_files
from tests.support.export_samples import make_export_bytes
from tests.support.tables import to_multiset, make_export_file, write_tables


def test_flat_map_files_preserves_content_across_file_sizes(spark):
    contents = [
        (bytes(range(251)) * 40_000)[:size]
        for size in (0, 1, 8191, 8192, 8193, 16_384, 10_000_000, 5)
    ]
    files_df = spark.createDataFrame(
        pa.table({"number": range(len(contents)), "file_bytes": contents})
    )
    checksums_df = flat_map_files(
        files_df,
        ["number"],
        "crc bigint",
        lambda row: [{"crc": zlib.crc32(row["file"].read())}],
    )
    assert to_multiset(checksums_df) == to_multiset(
        enumerate(map(zlib.crc32, contents))
    )


def test_large_file_is_reassembled_with_bounded_memory():
    chunks = ({"_piece": bytes(10_000), "_has_more": i < 6000} for i in range(1, 6001))
    tracemalloc.start()
    try:
        sizes = [record["file"].size() for record in _reassemble_files(chunks)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [60_000_000] and peak_bytes < 30_000_000


def test_line_audit_processes_large_export_in_chunks(spark, tmp_path, capsys):
    content = make_export_bytes(
        "Despatch", [(1, "📚" * 100, -1), "", (1, "", -1)] * 25_000
    )
    audit_df = exports.export_line_audit(
        spark,
        write_tables(tmp_path, export_files=[make_export_file(1, "Despatch", content)]),
    )
    audit_df.explain()
    (map_in_arrow_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    )
    assert "file_bytes" not in map_in_arrow_line
    assert to_multiset(audit_df) == to_multiset(
        [(1, "Despatch", 75_007, 7, 25_000, 0, 25_000, 25_000)]
    )
