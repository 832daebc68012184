"""Ingest raw export files as they arrive."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelftrace.model import RUN_KEY
from shelftrace.operators.joins import KeySet, union_all
from shelftrace.runtime import run_in_parallel, materialize
from shelftrace.sinks.tables import RUN_PARTITION_COLUMNS, ParquetTable
from shelftrace.sources.drops import FILE_KEY_COLUMNS, ExportArchive
from shelftrace.sources.exports import Exports, parse_exports
from shelftrace.sources.layouts import LAYOUTS, ExportLayout
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.job import BatchLog, StreamJob

# Captures the site, date, export folder and file name from the end of a path.
_DROP_FILE_PATTERN = r"/([^/]+)/(\d{4}-\d\d-\d\d)/(?:Data/)?([^/]+)/([^/]+)$"


class ExportIntake(StreamJob):
    """Maintains typed demand, despatch and stock tables containing the latest valid export for each run.

    Every file is logged in the `files` table, where invalid files are quarantined with their errors. A valid
    file is never replaced by an invalid one, or by an older valid file that arrives late.
    The typed tables are partitioned by run, so ingesting a file cannot affect another run's rows.
    """

    feeds = ("export_files",)

    def transform(self, sources: Warehouse) -> DataFrame:
        """Keep only the files in the three export folders."""
        return sources["export_files"].filter(
            F.col("folder").isin([layout.folder for layout in LAYOUTS])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log the micro-batch's files and overwrite the runs for which it contains the latest valid export."""
        with parse_exports(ExportArchive(batch_df)) as exports:
            metadata_df = batch_df.select("file_id", "file_name", "loaded_at")
            status = F.when(F.col("fault").isNull(), "good").otherwise("bad")
            files_df = materialize(
                exports.files.join(metadata_df, "file_id").withColumn("verdict", status)
            )
            batch_keys = KeySet.of(files_df, ["report_date", "file_id"])
            latest_file_keys = KeySet.of(
                batch_keys.inside(
                    _get_latest_valid_exports(
                        union_all(self._files.read(batch_keys.days), files_df)
                    )
                ),
                FILE_KEY_COLUMNS,
            )
            run_in_parallel(
                self.spark,
                partial(self._files.append, files_df, batch_id),
                *(
                    partial(self._land, exports, layout, latest_file_keys)
                    for layout in LAYOUTS
                ),
            )

    def read(self) -> DataFrame:
        """Return the latest valid file for each run and folder, with its row count and total units."""
        return _get_latest_valid_exports(self._files.read())

    def bad_files(self) -> DataFrame:
        """Return the quarantined files with their validation errors."""
        invalid_df = self._files.read().filter(F.col("verdict") == "bad")
        return invalid_df.select(
            "file_id", *RUN_KEY, "folder", "file_name", "fault", "missing_columns"
        )

    def rows(self, layout: ExportLayout) -> DataFrame:
        """Return the typed rows of the latest valid files for the given export layout."""
        return self._typed_table(layout).read()

    def _land(
        self, exports: Exports, layout: ExportLayout, latest_file_keys: KeySet
    ) -> None:
        run_keys = KeySet.of(
            latest_file_keys.keys.filter(F.col("folder") == layout.folder), RUN_KEY
        )
        if run_keys.size:
            self._typed_table(layout).replace(
                exports.typed_rows(layout, latest_file_keys), run_keys
            )

    def _typed_table(self, layout: ExportLayout) -> ParquetTable:
        return self._table(layout.table, layout.typed_schema, RUN_PARTITION_COLUMNS)

    @cached_property
    def _files(self) -> BatchLog:
        schema = (
            "file_id bigint, site string, report_date date, folder string, file_name string, loaded_at timestamp, "
            "verdict string, fault string, missing_columns string, n_data bigint, units decimal(18,3)"
        )
        return self._log("files", schema, ["report_date", "verdict"])


class DropFolderIngestionJob(ExportIntake):
    """An `ExportIntake` that watches `<inbox>/<site>/<yyyy-mm-dd>/` instead of a feed of archived files.

    Spark reads each path only once and skips empty and hidden files, so a replacement file needs a new name. It also
    cannot read files larger than 2 GiB; use the `load` command for those.
    """

    def _open_feed(self, reader: DataStreamReader, feed: str) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files_df = (
            reader.format("binaryFile")
            .schema(schema)
            .option("recursiveFileLookup", True)
            .load(self.inbox)
        )
        site, date_str, folder, file_name = (
            F.regexp_extract("path", _DROP_FILE_PATTERN, group) for group in range(1, 5)
        )
        return files_df.select(
            site.alias("site"),
            date_str.try_cast("date").alias("report_date"),
            F.col("modificationTime").alias("loaded_at"),
            F.xxhash64("path").alias("file_id"),
            folder.alias("folder"),
            file_name.alias("file_name"),
            F.col("content").alias("file_bytes"),
        ).filter(F.col("report_date").isNotNull())


def _get_latest_valid_exports(files_df: DataFrame) -> DataFrame:
    latest_file = F.max(
        F.struct("loaded_at", "file_id", F.col("n_data").alias("n_rows"), "units")
    )
    latest_df = (
        files_df.filter(F.col("verdict") == "good")
        .groupBy(*RUN_KEY, "folder")
        .agg(latest_file.alias("file"))
    )
    return latest_df.select(
        *RUN_KEY, "folder", "file.file_id", "file.n_rows", "file.units"
    )
