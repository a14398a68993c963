"""Parquet tables with atomic, manifest-based commits.

A plain overwrite deletes before it writes, so a job that fails midway leaves no table, and a
table cannot be rebuilt from itself. Here each write goes to a new directory, and a small manifest
then lists the directories that make up the table::

    <warehouse>/<table>/_data/write_id=<id>/load_year=2017/part-....parquet
    <warehouse>/<table>/_manifests/00000007.json

Readers use the latest manifest; reading a table's path directly finds no files, rather than all
its versions at once. Nothing is ever deleted: a retention job can remove the paths returned by
:meth:`StoredTable.unused_folders`. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, url_decode
from pyspark.sql.types import StructType

from tantiem.storage.files import HadoopFileSystem
from tantiem.storage.scratch import scratch_folder
from tantiem.storage.views import define_view

log = logging.getLogger(__name__)

COMPRESSION = "zstd"
# Column holding the path of each row's source file.
FILE_PATH_COLUMN = "_file"

Progress = Mapping[str, int]
# Callback that executes a write to a path, for tables that need more than plain Parquet.
SaveFunction = Callable[[DataFrameWriter, str], None]

_DATA_PATH_GLOB = "{*=*,part-*}"


def save_plain(writer: DataFrameWriter, path: str) -> None:
    """Write plain Parquet files."""
    writer.parquet(path)


class MissingTableError(LookupError):
    """Raised when a required table, or some of its load years, has not been published yet."""


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: its data directories, schema and the writing jobs' progress markers."""

    schema: dict = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    # A partly compacted directory is listed as its remaining subdirectories and files instead.
    folders: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)
    # Overwritten partitions, tracked to distinguish an empty partition from one never loaded.
    replaced: Sequence[str] = ()

    @property
    def columns(self) -> dict[str, object]:
        """Mapping of column name to type."""
        return {column["name"]: column["type"] for column in self.schema["fields"]}


class Warehouse:
    """A directory of stored tables. Without ``root``, a new, empty one in scratch space is used."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else scratch_folder(spark, "warehouse")
        )
        self.files = HadoopFileSystem(spark, self.root)

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which need not exist yet."""
        return StoredTable(self, name)

    def tables(self) -> list[StoredTable]:
        """Return all published tables."""
        candidates = map(self.table, self.files.names(self.root, "*"))
        return [table for table in candidates if table.exists()]

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.name)


class StoredTable:
    """A versioned table in a warehouse.

    Every write can include ``progress`` markers, such as a streaming batch ID. They are committed
    atomically with the data, so a restarted job can tell which work is already complete.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.name = name
        self.path = f"{warehouse.root}/{name}"
        self.spark = warehouse.spark
        self.data_root = f"{self.path}/_data"
        self._views = f"{self.path}/_views"
        self._files = warehouse.files

    def version(self) -> int:
        """Return the latest version number, or 0 if the table has never been published."""
        name = self._files.last_name(f"{self.path}/_manifests", "*.json")
        return int(name.removesuffix(".json")) if name else 0

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self.version() > 0

    def progress(self) -> Progress:
        """Return the progress markers published since the last full overwrite."""
        return self._newest()[1].progress

    def partition_by(self) -> Sequence[str]:
        """Return the table's partition columns."""
        return self._newest()[1].partition_by

    def folder_counts(self) -> Counter[str]:
        """Count data directories per partition, such as "load_year=2017" ("" if unpartitioned)."""
        manifest = self._newest()[1]
        counts = Counter(dict.fromkeys(manifest.replaced, 0))
        counts.update(map(_top_level_partition, manifest.folders))
        return counts

    def require(self, years: Iterable[int]) -> None:
        """Raise :class:`MissingTableError` unless these years were loaded, even if empty."""
        loaded = self.folder_counts()
        if missing := [
            str(year) for year in years if f"load_year={year}" not in loaded
        ]:
            raise MissingTableError(
                f"{self.path} has not been loaded for {', '.join(missing)}"
            )

    def read(self, draft: Manifest | None = None) -> DataFrame:
        """Read a snapshot of the published table or a draft. Later writes do not affect it."""
        manifest = draft or self._published()
        df = self._scan(StructType.fromJson(manifest.schema), manifest.folders)
        return df.selectExpr(*(f"`{name}`" for name in manifest.columns))

    def read_partitions(self, values: Iterable[int | str]) -> DataFrame:
        """Read the given values of the first partition column without listing other directories."""
        return self.read_paths(self.paths_of(values))

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories or files, with paths relative to ``data_root``."""
        return self.read(replace(self._published(), folders=paths))

    def read_with_origin(self, paths: Sequence[str]) -> DataFrame:
        """Like :meth:`read_paths`, adding the file path and hidden partition columns as strings."""
        manifest = self._published()
        schema = StructType.fromJson(manifest.schema)
        for name in (
            name for name in manifest.partition_by if name not in manifest.columns
        ):
            schema.add(name, "string")
        columns = (f"`{name}`" for name in schema.names)
        return self._scan(schema, paths).select(
            *columns, _relative_file_path().alias(FILE_PATH_COLUMN)
        )

    def paths_of(self, values: Iterable[int | str]) -> list[str]:
        """Return the data paths for the given values of the first partition column."""
        paths = self.paths_by_partition()
        return [path for value in values for path in paths.get(str(value), ())]

    def paths_by_partition(self) -> dict[str, list[str]]:
        """Map each value of the first partition column to its data paths, from a single version."""
        paths = defaultdict(list)
        for path in self._published().folders:
            paths[_top_level_partition(path).partition("=")[2]].append(path)
        return paths

    def subfolders(self, value: int | str) -> dict[str, str]:
        """Return a partition's subpartition paths, keyed by value. Each value must be unique."""
        paths = (
            child for path in self.paths_of([value]) for child in self._inside(path)
        )
        return {path.rpartition("=")[2]: path for path in paths}

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each data file. Files are listed but not opened."""
        paths = [f"{self.data_root}/{path}" for path in self._published().folders]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return dict(
            reader.load(paths).select(_relative_file_path(), "length").collect()
        )

    def file_rows(self) -> dict[str, int]:
        """Return the row count of each non-empty data file, without decoding any column."""
        manifest = self._published()
        df = self._scan(StructType.fromJson(manifest.schema), manifest.folders)
        counts_df = df.select("_metadata.file_path").groupBy("file_path").count()
        return dict(
            counts_df.select(_relative_file_path("file_path"), "count").collect()
        )

    def draft(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        save_fn: SaveFunction = save_plain,
    ) -> Manifest:
        """Write rows without publishing them, so that they can be validated first.

        Partition columns prefixed with "_" only affect the file layout and are not read back.
        """
        write_dir = f"write_id=w{uuid4().hex}"
        path = f"{self.data_root}/{write_dir}"
        save_fn(
            df.write.partitionBy(*partition_by).option("compression", COMPRESSION), path
        )
        folders = [write_dir]
        if partition_by:
            folders = [f"{write_dir}/{name}" for name in self._files.names(path, "*=*")]
        visible_df = df.drop(*(name for name in partition_by if name.startswith("_")))
        return Manifest(visible_df.schema.jsonValue(), list(partition_by), folders)

    def publish(self, draft: Manifest, progress: Progress | None = None) -> None:
        """Commit a draft as a full overwrite of the table."""
        self._commit(self.version() + 1, replace(draft, progress=progress or {}))

    def publish_addition(
        self, draft: Manifest, progress: Progress | None = None
    ) -> None:
        """Commit a draft as an append to the table."""
        self._extend(draft, [], progress)

    def publish_partitions(
        self,
        draft: Manifest,
        values: Sequence[int | str],
        progress: Progress | None = None,
    ) -> None:
        """Commit a draft as an overwrite of the given values of the first partition column."""
        self._extend(
            draft, [f"{draft.partition_by[0]}={value}" for value in values], progress
        )

    def publish_instead_of(
        self, draft: Manifest, replaced_files: Collection[str]
    ) -> None:
        """Commit a draft as a replacement for the given data files."""
        version, current = self._newest()
        folders = [*self._apart_from(replaced_files, current.folders), *draft.folders]
        self._commit(version + 1, replace(current, folders=folders))

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the whole table."""
        self.publish(self.draft(df, partition_by), progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        values: Sequence[int],
        progress: Progress | None = None,
        save_fn: SaveFunction = save_plain,
    ) -> None:
        """Overwrite the given values of the first partition column, even those with no new rows."""
        df = df.filter(col(partition_by[0]).isin(list(values)))
        self.publish_partitions(self.draft(df, partition_by, save_fn), values, progress)

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        progress: Progress | None = None,
    ) -> None:
        """Append rows to the table."""
        self.publish_addition(self.draft(df, partition_by), progress)

    def name_in_catalog(self, view: str, hidden_columns: Sequence[str] = ()) -> None:
        """Register the table as a catalog view, ``namespace.name``, refreshed on every commit."""
        if view not in self._files.names(self._views, "*"):
            self._files.create_text(
                f"{self._views}/{view}", json.dumps(list(hidden_columns))
            )
        self.update_views()

    def update_views(self) -> None:
        """Refresh the table's views, which can be stale if a job failed right after a commit."""
        self._update_views(self._newest()[1])

    def unused_folders(self) -> list[str]:
        """List overwritten, rejected and partly written directories, and files since compacted.

        Call this only while no job is writing to the table.
        """
        write_dirs = self._files.names(self.data_root, "write_id=*")
        unused_paths = self._apart_from(self._newest()[1].folders, write_dirs)
        return [f"{self.data_root}/{path}" for path in unused_paths]

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.data_root)
        return reader.parquet(*(f"{self.data_root}/{path}" for path in paths))

    def _inside(self, directory: str) -> list[str]:
        names = self._files.names(f"{self.data_root}/{directory}", _DATA_PATH_GLOB)
        return [f"{directory}/{name}" for name in names]

    def _apart_from(
        self, excluded: Collection[str], paths: Iterable[str]
    ) -> Iterator[str]:
        """Yield the minimal set of paths covering all data under ``paths`` except ``excluded``."""
        excluded, stack = set(excluded), sorted(paths, reverse=True)
        ancestors = {
            path.rsplit("/", level + 1)[0]
            for path in excluded
            for level in range(path.count("/"))
        }
        while stack:
            if (path := stack.pop()) in ancestors:
                stack += reversed(self._inside(path))
            elif path not in excluded:
                yield path

    def _extend(
        self,
        draft: Manifest,
        dropped_partitions: Sequence[str],
        progress: Progress | None,
    ) -> None:
        version, current = self._newest()
        retained_paths = [
            path
            for path in current.folders
            if _top_level_partition(path) not in dropped_partitions
        ]
        if retained_paths and (current.columns, current.partition_by) != (
            draft.columns,
            draft.partition_by,
        ):
            raise ValueError(
                f"the new rows' columns or folders differ from those of {self.path}"
            )
        merged_progress = {**current.progress, **(progress or {})}
        folders = [*retained_paths, *draft.folders]
        replaced = sorted({*current.replaced, *dropped_partitions})
        self._commit(
            version + 1,
            replace(
                draft, folders=folders, progress=merged_progress, replaced=replaced
            ),
        )

    def _newest(self) -> tuple[int, Manifest]:
        version = self.version()
        if not version:
            return 0, Manifest()
        return version, Manifest(
            **json.loads(self._files.read_text(self._manifest_path(version)))
        )

    def _published(self) -> Manifest:
        if not (manifest := self._newest()[1]).schema:
            raise MissingTableError(f"{self.path} has not been loaded")
        return manifest

    def _commit(self, version: int, manifest: Manifest) -> None:
        self._files.create_text(
            self._manifest_path(version), json.dumps(asdict(manifest))
        )
        self._update_views(manifest)
        log.info("published version %d of %s", version, self.path)

    def _update_views(self, manifest: Manifest) -> None:
        for view in self._files.names(self._views, "*") if manifest.schema else ():
            if not view.endswith(".tmp"):
                hidden_columns = json.loads(
                    self._files.read_text(f"{self._views}/{view}")
                )
                schema = StructType.fromJson(manifest.schema)
                visible_fields = [
                    column for column in schema if column.name not in hidden_columns
                ]
                define_view(self.spark, view, visible_fields, self._patterns(manifest))

    def _patterns(self, manifest: Manifest) -> dict[str, str]:
        """Return one glob per partition, matching its leaf directories and individual files."""
        depth = len(manifest.partition_by)
        leaf_globs = defaultdict(list)
        for path in manifest.folders:
            leaf_globs[_top_level_partition(path)].append(
                path + "/*=*" * (depth - path.count("/"))
            )
        return {
            name: f"{self.data_root}/{{{','.join(globs)}}}"
            for name, globs in leaf_globs.items()
        }

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"


def _top_level_partition(path: str) -> str:
    """Return a path's top-level partition, such as "load_year=2017", or "" if it has none."""
    return next((name for name in path.split("/")[1:] if "=" in name), "")


def _relative_file_path(uri_col: str = "_metadata.file_path") -> Column:
    """Return the path of each row's source file, relative to its table's ``data_root``."""
    encoded_path = regexp_extract(uri_col, ".*/_data/(write_id=.*)", 1)
    return url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
