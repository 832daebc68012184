"""Raw export sources: drop folders and an archive table of binary file contents.

Both expose the same `files` and `blocks` interface, so they share all downstream processing.
"""

import hashlib
import io
import posixpath
import shutil
from collections.abc import Collection, Iterator, Sequence
from datetime import date
from functools import cached_property, partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelftrace.model import RUN_KEY, InputError
from shelftrace.operators.joins import KeySet, union_all
from shelftrace.runtime import (
    materialize,
    qualify_path,
    scratch_folder,
    create_small_df,
    compute_num_tasks,
)
from shelftrace.sources.layouts import (
    DATA_FOLDER,
    EXCLUSIONS_FILE,
    LAYOUTS,
    ExportLayout,
)
from shelftrace.sources.utf16 import BLOCK_BYTES, BLOCK_SCHEMA, read_block
from shelftrace.task_files import (
    Record,
    escape_name,
    flat_map_rows,
    flat_map_files,
    resolve_arrow_path,
    replacing,
)

FILE_KEY_COLUMNS = ["file_id", *RUN_KEY, "folder"]

_BYTES_PER_TASK = 128 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be parsed in the same time.
_FILE_OPEN_COST_BYTES = 16 * 1024

# Encodings for names that cannot be used as path components. No other name encodes to a single percent sign.
_SPECIAL_NAMES = {"": "%", ".": "%2E", "..": "%2E%2E"}

# Matches a first field of 1 to 15 digits, optionally padded with spaces or enclosed in double quotes.
_EXCLUDED_STORE_PATTERN = r'^ *("?) *([0-9]{1,15}) *\1 *(?:,|\z)'


class DropFolders:
    """Export files stored in one folder per run, with the export folders directly under it or inside `Data`.

    Files are listed per run in executor tasks, because Spark's own listing skips empty files and names starting
    with `.` or `_`, and any second file makes a folder ambiguous. Unsafe names are percent-encoded.

    Args:
        root: the base location for relative paths. All folders must be on the same filesystem as it.
        run_folders: the `site`, `report_date` and `path` of each run. Undated folders are reported but not read.
        arrivals_df: the `loaded_at` of each file, keyed by run, `folder` and `file_name`. If omitted, file
            modification times are used.

    Attributes:
        files: one row per file, plus one row per run with a null `folder` so that empty runs are included.
        misnamed: the `site` and `run_folder` of the `n_misnamed` folders without a valid date.
        prefix: the prefix that converts a `path` on `filesystem` to a fully qualified Spark path.
    """

    def __init__(
        self,
        root: str,
        run_folders: DataFrame,
        arrivals_df: DataFrame | None = None,
        block_bytes: int = BLOCK_BYTES,
    ):
        self.spark = spark = run_folders.sparkSession
        self._block_bytes = block_bytes
        self.filesystem, base = resolve_arrow_path(spark, root)
        self.prefix = qualify_path(spark, root).removesuffix(base)

        files_df = flat_map_rows(
            run_folders.repartition(spark.sparkContext.defaultParallelism),
            RUN_KEY,
            "folder string, file_name string, path string, size bigint, loaded_at timestamp",
            partial(_list_run_files, self.filesystem, base),
        )
        if arrivals_df is not None:
            files_df = files_df.drop("loaded_at").join(
                arrivals_df, [*RUN_KEY, "folder", "file_name"], "left"
            )

        # Write the listing to a table for accurate size statistics; Spark would otherwise estimate from the small input.
        listing_path = scratch_folder(spark, "listing")
        observation = Observation()
        has_date = F.col("report_date").isNotNull()
        files_with_id_df = files_df.withColumn(
            "file_id", F.monotonically_increasing_id()
        )
        cost_bytes = F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
        n_misnamed = F.count(F.when(~has_date, 1))
        files_with_id_df.observe(
            observation, cost_bytes.alias("work"), n_misnamed.alias("n_misnamed")
        ).write.parquet(listing_path)
        listing_df = spark.read.schema(files_with_id_df.schema).parquet(listing_path)

        self.files = listing_df.filter(has_date)
        self.misnamed = listing_df.filter(~has_date).select(
            "site",
            F.substring_index("path", "/", -1).alias("run_folder"),
            F.lit("not_a_date").alias("fault"),
        )
        self.n_misnamed = observation.get["n_misnamed"]
        self._tasks = compute_num_tasks(
            spark, observation.get["work"] or 0, _BYTES_PER_TASK
        )

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        sites: Collection[str] | None = None,
        dates: Collection[date] | None = None,
    ) -> "DropFolders":
        """Discover the runs in `<root>/<site>/<yyyy-mm-dd>/`, optionally filtered by `sites` and `dates`."""
        return cls(root, _list_date_folders(spark, root, sites, dates))

    @property
    def run_folders(self) -> DataFrame:
        """The `path` of each run's folder."""
        return self.files.filter(F.col("folder").isNull()).select(*RUN_KEY, "path")

    @cached_property
    def runs(self) -> KeySet:
        """The keys of the runs that have a folder."""
        return KeySet.of(self.run_folders, RUN_KEY)

    def blocks(self, layouts: Sequence[ExportLayout]) -> DataFrame:
        """Read the exports matching `layouts` as text blocks. Blocks are read independently, so files can be any size."""
        filesystem = self.filesystem
        block_bytes = self._block_bytes
        layouts_by_folder = {layout.folder: layout for layout in layouts}

        def read_range(block: Record) -> Iterator[Record]:
            with filesystem.open_input_file(block["path"]) as file:
                source = (
                    pa.BufferReader(file.read())
                    if block["size"] <= block_bytes
                    else file
                )
                yield read_block(
                    source,
                    layouts_by_folder[block["folder"]],
                    block["start"],
                    block["start"] + block_bytes,
                )

        offsets = F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(block_bytes)
        )
        ranges_df = self.files.filter(
            F.col("folder").isin(*layouts_by_folder)
        ).withColumn("start", F.explode(offsets))
        return flat_map_rows(
            ranges_df.drop("loaded_at").repartition(self._tasks),
            FILE_KEY_COLUMNS,
            BLOCK_SCHEMA,
            read_range,
        )

    def excluded_stores(self) -> DataFrame:
        """Return the stores on each run's manually maintained exclusion list.

        Only the first field of each line is parsed, regardless of the bytes that follow. Lines without a valid store
        ID are skipped, as is the byte-order mark that spreadsheets write.
        """
        filesystem = self.filesystem
        block_bytes = self._block_bytes

        def read_text_chunks(entry: Record) -> Iterator[Record]:
            with io.TextIOWrapper(
                filesystem.open_input_file(entry["path"]), "utf-8-sig", "replace", "\n"
            ) as file:
                while lines := file.readlines(block_bytes):
                    yield {"text": "".join(lines)}

        chunks_df = flat_map_rows(
            self.files.filter(_is_exclusion_list()).repartition(self._tasks),
            RUN_KEY,
            "text string",
            read_text_chunks,
        )
        lines_df = chunks_df.select(
            *RUN_KEY, F.explode(F.split("text", "\r?\n")).alias("line")
        )
        store_id = F.regexp_extract("line", _EXCLUDED_STORE_PATTERN, 2).try_cast("long")
        return lines_df.select(*RUN_KEY, store_id.alias("ship_to")).dropna().distinct()


class ExportArchive:
    """Export files stored as rows of an `export_files` table."""

    def __init__(self, export_files: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.files = export_files
        self._block_bytes = block_bytes

    def blocks(self, layouts: Sequence[ExportLayout]) -> DataFrame:
        """Read the exports matching `layouts` as text blocks, rebalancing the blocks of large files across tasks."""
        block_bytes = self._block_bytes
        layouts_by_folder = {layout.folder: layout for layout in layouts}

        def split_into_blocks(entry: Record) -> Iterator[Record]:
            source = entry["file"]
            for start in range(0, max(source.size(), 1), block_bytes):
                yield read_block(
                    source,
                    layouts_by_folder[entry["folder"]],
                    start,
                    start + block_bytes,
                )

        exports_df = self.files.filter(F.col("folder").isin(*layouts_by_folder)).select(
            *FILE_KEY_COLUMNS, "file_bytes"
        )
        return flat_map_files(
            exports_df, FILE_KEY_COLUMNS, BLOCK_SCHEMA, split_into_blocks
        ).hint("rebalance")

    def unpack(
        self,
        root: str,
        layouts: Sequence[ExportLayout] = LAYOUTS,
        with_lists: bool = True,
        with_arrivals: bool = False,
        dated: bool = True,
    ) -> DropFolders:
        """Extract the exports matching `layouts` to one folder per run under `root`, without reading other files' bytes.

        Args:
            with_lists: whether to also extract the exclusion lists.
            with_arrivals: whether to preserve each file's `loaded_at` instead of using the current time.
            dated: whether to name folders `<site>/<date>` instead of using an opaque hash.
        """
        spark = self.files.sparkSession
        filesystem, base = resolve_arrow_path(spark, root)
        filesystem.create_dir(base)
        is_selected = F.col("folder").isin([layout.folder for layout in layouts]) | (
            _is_exclusion_list() & with_lists
        )
        selected_df = self.files.filter(is_selected)
        # Repartition explicitly: the run keys are so small that Spark would create all the folders in a single task.
        runs_df = (
            self.files.select(*RUN_KEY)
            .distinct()
            .repartition(spark.sparkContext.defaultParallelism)
        )
        entries_df = union_all(
            selected_df.select(*RUN_KEY, "folder", "file_name", "file_bytes"), runs_df
        )

        restore = partial(_restore_entry, filesystem, base, dated)
        run_folders = materialize(
            flat_map_files(entries_df, RUN_KEY, "path string", restore)
        )
        arrivals_df = (
            selected_df.select(*RUN_KEY, "folder", "file_name", "loaded_at")
            if with_arrivals
            else None
        )
        return DropFolders(root, run_folders, arrivals_df, self._block_bytes)


def _is_exclusion_list() -> Column:
    return (F.col("folder") == DATA_FOLDER) & (F.col("file_name") == EXCLUSIONS_FILE)


def _restore_entry(
    filesystem: fs.FileSystem, base: str, dated: bool, entry: Record
) -> Iterator[Record]:
    """Write an archived file, or create a run folder and yield its path. Idempotent across task retries."""
    name = f"{_encode_name(entry['site'])}/{entry['report_date']}"
    path = name if dated else hashlib.sha256(name.encode()).hexdigest()
    if entry["folder"] is None:
        filesystem.create_dir(f"{base}/{path}")
        yield {"path": path}
        return
    folder = (
        DATA_FOLDER
        if entry["folder"] == DATA_FOLDER
        else f"{DATA_FOLDER}/{entry['folder']}"
    )
    # Stage temporary files in the run folder to avoid contention between tasks on a shared directory.
    run_dir = f"{base}/{path}"
    with replacing(
        filesystem,
        f"{run_dir}/{folder}/{_encode_name(entry['file_name'])}",
        drafts=run_dir,
    ) as file:
        shutil.copyfileobj(entry["file"], file)


def _list_date_folders(
    spark: SparkSession,
    root: str,
    sites: Collection[str] | None,
    dates: Collection[date] | None,
) -> DataFrame:
    filesystem, base = resolve_arrow_path(spark, root)
    if not _is_folder(filesystem.get_file_info(base)):
        raise InputError(f"The input folder {root} does not exist")

    def list_site_runs(site: Record) -> Iterator[Record]:
        for entry in _subfolders(filesystem, site["top"]):
            report_date = _parse_iso_date(entry.base_name)
            if report_date is None or not dates or report_date in dates:
                yield {
                    "report_date": report_date,
                    "path": posixpath.relpath(entry.path, base),
                }

    site_dirs = (
        (_decode_name(entry.base_name), entry.path)
        for entry in _subfolders(filesystem, base)
    )
    selected_dirs = [
        (site, path) for site, path in site_dirs if not sites or site in sites
    ]
    site_dirs_df = create_small_df(spark, selected_dirs, "site string, top string")
    return flat_map_rows(
        site_dirs_df, ["site"], "report_date date, path string", list_site_runs
    )


def _list_run_files(
    filesystem: fs.FileSystem, base: str, run: Record
) -> Iterator[Record]:
    run_dir = posixpath.normpath(posixpath.join(base, run["path"]))
    yield {"path": run_dir}
    if run["report_date"] is None or not _is_folder(filesystem.get_file_info(run_dir)):
        return
    for entry in filesystem.get_file_info(fs.FileSelector(run_dir, recursive=True)):
        *folders, name = entry.path.removeprefix(run_dir).lstrip("/").split("/")
        if entry.is_file and folders and folders[:-1] in ([], [DATA_FOLDER]):
            metadata = {
                "path": entry.path,
                "size": entry.size,
                "loaded_at": entry.mtime,
            }
            yield {"folder": folders[-1], "file_name": _decode_name(name)} | metadata


def _is_folder(entry: fs.FileInfo) -> bool:
    return entry.type == fs.FileType.Directory


def _subfolders(filesystem: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    return filter(_is_folder, filesystem.get_file_info(fs.FileSelector(path)))


def _parse_iso_date(name: str) -> date | None:
    try:
        parsed_date = date.fromisoformat(name)
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == name else None


def _encode_name(name: str) -> str:
    return _SPECIAL_NAMES.get(name) or escape_name(name)


def _decode_name(name: str) -> str:
    return "" if name == _SPECIAL_NAMES[""] else unquote(name)
