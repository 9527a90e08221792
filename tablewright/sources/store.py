"""A versioned table store with atomic multi-table commits.

Spark writes each table into a new subfolder. A small manifest, written last, lists the subfolders
that make up a version and any retired (logically deleted) files in them. Nothing is overwritten, so readers
see the previous version until the next is committed, and a job that fails midway has no visible
effect. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tablewright.sources import files
from tablewright.sources.buckets import BucketLayout
from tablewright.sources.copies import refresh_copies
from tablewright.sources.scratch import new_output_path, release_staged, stage

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "mode": "FAILFAST",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        # Gzip is not splittable, so spread large writes over several files that can be read in parallel.
        "maxRecordsPerFile": "1000000",
    },
}
# Spark's field metadata keys for column defaults: one for files that lack the column, one for new rows that omit it.
_READ_DEFAULT = "EXISTS_DEFAULT"
_WRITE_DEFAULT = "CURRENT_DEFAULT"
# Maximum row count for routing with an in-memory sort by destination.
SORTED_ROUTE_ROWS = 1_000_000


class UnknownTableError(LookupError):
    """Raised when a version does not contain the requested table."""


class Layout(NamedTuple):
    """A table's partition columns and sort columns. Compaction preserves both."""

    partition_by: Sequence[str] = ()
    order_by: Sequence[str] = ()

    def ordered(self, rows: DataFrame) -> DataFrame:
        """Sort rows globally by the partition and sort columns."""
        return rows.orderBy(*self.partition_by, *self.order_by) if any(self) else rows

    def sorted_within_files(self, rows: DataFrame) -> DataFrame:
        """Restore the sort order of rows read from a table with this layout, without a shuffle."""
        return (
            rows.sortWithinPartitions(*self.partition_by, *self.order_by)
            if self.order_by
            else rows
        )


class Version:
    """The tables in one store version, plus the metadata (``notes``) saved for later runs."""

    def __init__(self, store: TableStore, manifest: dict):
        self.spark = store.spark
        self._store = store
        self._tables: dict[str, dict] = manifest["tables"]
        self.notes: dict = manifest["notes"]

    @property
    def table_names(self) -> list[str]:
        """Return the table names in alphabetical order."""
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """List a table's data folders, one per write."""
        return [f"{self._store.folder}/{part}" for part in self._table(name)["parts"]]

    def locations(self, name: str) -> list[str]:
        """List the paths to read: each data folder, or just its live files if some are retired."""
        return self._locations(name, self._table(name)["parts"])

    def retired_files(self, name: str) -> list[str]:
        """List the files in a table's folders whose rows have been rewritten elsewhere."""
        return [
            f"{self._store.folder}/{path}"
            for paths in self._retired(name).values()
            for path in paths
        ]

    def layout(self, name: str) -> Layout:
        """Return the layout recorded when the table was last replaced."""
        return Layout(*map(tuple, self._tables.get(name, {}).get("layout", ())))

    def buckets(self, name: str) -> BucketLayout | None:
        """Return the bucket layout of a table written by ``Draft.replace_bucketed``."""
        bucket_spec = self._tables.get(name, {}).get("buckets")
        return bucket_spec and BucketLayout.of_dict(bucket_spec)

    def contents(self, name: str) -> dict[str, list[str]]:
        """Map a table's store-relative folders to their retired files. Equal contents imply equal rows."""
        retired = self._retired(name)
        return {part: retired.get(part, []) for part in self._table(name)["parts"]}

    def with_contents(self, name: str, contents: dict[str, list[str]]) -> Version:
        """Return a single-table version backed by ``contents``, which must use the table's current layout."""
        entries = {
            "parts": list(contents),
            "retired": {part: paths for part, paths in contents.items() if paths},
        }
        return Version(
            self._store, {"tables": {name: self._table(name) | entries}, "notes": {}}
        )

    def properties(self, name: str) -> dict:
        """Return a table's properties, such as its constraints. They persist when the data is replaced."""
        return self._tables.get(name, {}).get("properties", {})

    def defaults(self, name: str) -> dict[str, Column]:
        """Return the default value expressions for new rows, keyed by column name."""
        fields = [
            field
            for field in self._fields(name).values()
            if _WRITE_DEFAULT in field.metadata
        ]
        return {
            field.name: F.expr(field.metadata[_WRITE_DEFAULT]).cast(field.dataType)
            for field in fields
        }

    def with_defaults(self, name: str, rows: DataFrame) -> DataFrame:
        """Apply the table's defaults for columns missing from ``rows``. Explicit nulls are preserved."""
        missing = {
            column: default
            for column, default in self.defaults(name).items()
            if column not in rows.columns
        }
        return rows.withColumns(missing)

    def empty(self, schema: StructType | str) -> DataFrame:
        """Return an empty DataFrame with the given schema."""
        return self._store.reader(schema).load([])

    def read(self, name: str, file_column: str | None = None) -> DataFrame:
        """Read a table with its stored schema, optionally adding each row's source file URI as ``file_column``."""
        return self._read(name, self.locations(name), file_column)

    def read_files(self, name: str, uris: Sequence[str]) -> DataFrame:
        """Read a subset of a table's files, identified by URIs from the ``file_column`` of ``read``."""
        paths = [
            path
            for part_paths in self._by_part(name, uris).values()
            for path in part_paths
        ]
        return self._read(name, [f"{self._store.folder}/{path}" for path in paths])

    def read_with_quarantine(self, name: str) -> DataFrame:
        """Return the union of a table's accepted and quarantined rows."""
        if quarantine_table_name(name) not in self._tables:
            return self.read(name)
        return self.read(name).unionByName(
            self.read(quarantine_table_name(name)), allowMissingColumns=True
        )

    def _read(
        self, name: str, paths: Sequence[str], file_column: str | None = None
    ) -> DataFrame:
        schema = self._schema(name)
        metadata_cols = (
            [F.col("_metadata.file_path").alias(file_column)] if file_column else []
        )
        if not (paths and self.layout(name).partition_by):
            df = self._store.reader(schema).load(paths)
            return df.select("*", *metadata_cols) if metadata_cols else df
        # Partition discovery is relative to a single basePath, so each write's folder is scanned separately.
        paths_by_base = {
            base: [path for path in paths if path.startswith(base)]
            for base in self.folders(name)
        }
        scans = [
            self._store.reader(schema).load(group, basePath=base)
            for base, group in paths_by_base.items()
            if group
        ]
        return reduce(
            DataFrame.unionByName, [df.select("*", *metadata_cols) for df in scans]
        )

    def _locations(self, name: str, parts: Sequence[str]) -> list[str]:
        retired = self._retired(name)
        paths = [
            self._live_files(name, part, retired[part]) if part in retired else [part]
            for part in parts
        ]
        return [
            f"{self._store.folder}/{path}"
            for part_paths in paths
            for path in part_paths
        ]

    def _live_files(self, name: str, part: str, retired: Sequence[str]) -> list[str]:
        input_files = (
            self._store.reader(self._schema(name))
            .load(f"{self._store.folder}/{part}")
            .inputFiles()
        )
        return sorted(
            set(self._by_part(name, input_files).get(part, ())) - set(retired)
        )

    def _by_part(self, name: str, uris: Sequence[str]) -> dict[str, list[str]]:
        """Convert Spark file URIs to store-relative paths, grouped by table part."""
        paths = sorted(map(unquote, uris))
        paths_by_part = {}
        for part in self._table(name)["parts"]:
            if part_paths := [
                path[path.rindex(f"/{part}/") + 1 :]
                for path in paths
                if f"/{part}/" in path
            ]:
                paths_by_part[part] = part_paths
        return paths_by_part

    def _retired(self, name: str) -> dict[str, list[str]]:
        table = self._table(name)
        return {
            part: paths
            for part, paths in table.get("retired", {}).items()
            if part in table["parts"]
        }

    def _fields(self, name: str) -> dict[str, StructField]:
        return (
            {field.name: field for field in self._schema(name)}
            if name in self._tables
            else {}
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def _table(self, name: str) -> dict:
        if name not in self._tables:
            raise UnknownTableError(
                f"No table {name} has been published in {self._store.folder}"
            )
        return self._tables[name]


class Draft(Version):
    """An uncommitted version, initialized with the previous version's tables and notes."""

    def replace(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Replace a table with ``df``, which must already be sorted for ``layout``, and return the written rows."""
        return self._record(
            name, df.schema, [self._write(name, df, layout.partition_by)], False, layout
        )

    def replace_bucketed(
        self, name: str, df: DataFrame, buckets: BucketLayout
    ) -> DataFrame:
        """Replace a table with ``df`` in hash buckets and return the written rows. Appends keep the bucketing."""
        schema = df.drop("is_hot").withColumn("is_hot", F.lit(False)).schema
        written_df = self._record(
            name,
            schema,
            [self._write_buckets(name, df, buckets)],
            False,
            Layout(["is_hot"]),
        )
        self._update(name, buckets=buckets.as_dict())
        return written_df

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing files, and return the written rows.

        Missing columns get their default, or null if they have none. New columns are null in existing rows.
        """
        df = self.with_defaults(name, df)
        return self._record(
            name, df.schema, [self._write_further(name, df)], True, self.layout(name)
        )

    def replace_files(self, name: str, uris: Sequence[str], df: DataFrame) -> DataFrame:
        """Replace the files at ``uris`` (see ``read_files``) with ``df``, and return the written rows."""
        written_df = self.append(name, df)
        retired = self._retired(name)
        parts = self._table(name)["parts"]
        for part, paths in self._by_part(name, uris).items():
            retired[part] = sorted({*retired.get(part, ()), *paths})
            if not self._live_files(name, part, retired[part]):
                parts = [other for other in parts if other != part]
                del retired[part]
        self._update(name, parts=parts, retired=retired)
        return written_df

    def route(
        self,
        name: str,
        df: DataFrame,
        reason: str,
        *detail_cols: str,
        append: bool = False,
        partition_by: Sequence[str] = (),
        row_count: int = 0,
    ) -> DataFrame:
        """In one pass, write rows with a null ``reason`` to a table and the rest to its quarantine table.

        Only the quarantine table keeps the ``reason`` and ``detail_cols`` columns. Returns the accepted rows as
        written. A single-pass write makes each task sort its rows, so a large ``row_count`` uses staging instead.
        """
        if append and self.buckets(name):
            # Only accepted rows are bucketed, so stage the input and write the two outputs separately.
            return _route_staged_rows(
                self.append,
                name,
                self.with_defaults(name, df.drop("is_hot")),
                reason,
                detail_cols,
            )
        if row_count > SORTED_ROUTE_ROWS and not (append or partition_by):
            return _route_staged_rows(self.replace, name, df, reason, detail_cols)
        if append and name in self._tables:
            df = self.with_defaults(name, df)
            partition_by = self.layout(name).partition_by
        routed_df = df.withColumn(
            "routed_to", F.when(F.isnull(reason), "table").otherwise("quarantine")
        )
        part = self._write(name, routed_df, ["routed_to", *partition_by])

        def get_parts(destination: str) -> list[str]:
            folder = f"{part}/routed_to={destination}"
            return (
                [folder]
                if files.exists(self._store.spark, f"{self._store.folder}/{folder}")
                else []
            )

        self._record(
            quarantine_table_name(name),
            df.schema,
            get_parts("quarantine"),
            append,
            Layout(partition_by),
        )
        return self._record(
            name,
            df.drop(reason, *detail_cols).schema,
            get_parts("table"),
            append,
            Layout(partition_by),
        )

    def move_rows(self, source: str, target: str) -> None:
        """Append all rows of ``source`` to ``target`` and truncate ``source``, as a metadata-only operation."""
        if self.buckets(target) != self.buckets(source):
            raise ValueError(f"Tables {source} and {target} are not bucketed alike")
        self._record(
            target, self._schema(source), self._table(source)["parts"], append=True
        )
        self._update(target, retired=self._retired(target) | self._retired(source))
        self._update(source, parts=[], retired={})

    def merge_latest(self, name: str, write_count: int, file_count: int) -> None:
        """Compact the folders from a table's last ``write_count`` writes into one."""
        parts = self._table(name)["parts"]
        df = self._read(name, self._locations(name, parts[-write_count:])).coalesce(
            file_count
        )
        self._update(name, parts=[*parts[:-write_count], self._write_further(name, df)])

    def add_column(
        self, name: str, column: str, data_type: DataType, default_sql: str
    ) -> None:
        """Add a column to a Parquet table if it does not exist, without rewriting any files.

        The default applies to existing rows and to new rows that omit the column.
        """
        schema = self._schema(name)
        if column not in schema.fieldNames():
            field = StructField(
                column,
                data_type,
                metadata=dict.fromkeys([_READ_DEFAULT, _WRITE_DEFAULT], default_sql),
            )
            self._update(name, schema=schema.add(field).jsonValue())

    def declare(self, name: str, **properties: object) -> None:
        """Merge ``properties`` into a table's existing properties."""
        self._update(name, properties=self.properties(name) | properties)

    def drop(self, name: str) -> None:
        """Drop a table from this version. Its files are retained for earlier versions."""
        self._tables.pop(name, None)

    def manifest(self) -> str:
        """Serialize the version's manifest to JSON."""
        return json.dumps({"tables": self._tables, "notes": self.notes})

    def _update(self, name: str, **entries: object) -> None:
        self._tables[name] = self._table(name) | entries

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        part, store = _new_part_path(name), self._store
        writer = df.write.format(store.file_format).options(
            **_FORMAT_OPTIONS[store.file_format]
        )
        (writer.partitionBy(*partition_by) if partition_by else writer).save(
            f"{store.folder}/{part}"
        )
        return part

    def _write_buckets(self, name: str, df: DataFrame, buckets: BucketLayout) -> str:
        part = _new_part_path(name)
        buckets.write(df, f"{self._store.folder}/{part}")
        return part

    def _write_further(self, name: str, df: DataFrame) -> str:
        if buckets := self.buckets(name):
            return self._write_buckets(name, df, buckets)
        return self._write(name, df, self.layout(name).partition_by)

    def _record(
        self,
        name: str,
        schema: StructType,
        parts: list[str],
        append: bool,
        layout: Layout = Layout(),
    ) -> DataFrame:
        existing = self._fields(name)
        if append and existing:
            for field in schema:
                if (
                    existing.get(field.name, field).dataType.simpleString()
                    != field.dataType.simpleString()
                ):
                    raise ValueError(
                        f"The rows to append do not have the columns and types of {name}"
                    )
            merged_schema = StructType(
                [
                    *existing.values(),
                    *(field for field in schema if field.name not in existing),
                ]
            )
            self._update(
                name,
                schema=merged_schema.jsonValue(),
                parts=self._table(name)["parts"] + parts,
            )
        else:
            schema_json = StructType(
                [
                    _inherit_column_default(existing.get(field.name), field)
                    for field in schema
                ]
            ).jsonValue()
            table = {
                "schema": schema_json,
                "parts": parts,
                "layout": layout,
                "properties": self.properties(name),
            }
            self._tables[name] = table
        return self._store.reader(schema).load(
            [f"{self._store.folder}/{part}" for part in parts]
        )


class TableStore:
    """A versioned table store rooted at ``folder``, which defaults to a new path in the cluster's shared folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = folder or new_output_path(spark, "tables")
        self.file_format = file_format
        self._last_seen = 0

    def reader(self, schema: StructType | str) -> DataFrameReader:
        """Return a reader for the store's file format."""
        return (
            self.spark.read.format(self.file_format)
            .options(**_FORMAT_OPTIONS[self.file_format])
            .schema(schema)
        )

    def latest_number(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        if not self._last_seen:
            names = files.list_names(self.spark, f"{self.folder}/_versions")
            manifests = [name for name in names if name.endswith(".json")]
            self._last_seen = max(
                (int(name.removesuffix(".json")) for name in manifests), default=0
            )
        # A long-running stream publishes thousands of versions, so list them once and then probe for newer ones.
        while files.exists(self.spark, self._manifest_path(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def version(self, number: int | None = None) -> Version:
        """Load a published version, defaulting to the latest."""
        return Version(
            self, self._load(self.latest_number() if number is None else number)
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the current version."""
        return name in self.version().table_names

    def read(self, name: str) -> DataFrame:
        """Read a table from the current version."""
        return self.version().read(name)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft of the next version, then refresh its table copies and commit it unless an error occurs."""
        number = self.latest_number()
        draft = Draft(self, self._load(number))
        yield draft
        refresh_copies(draft)
        files.create_text(self.spark, self._manifest_path(number + 1), draft.manifest())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the next version of one table, and return the written rows."""
        with self.publish() as draft:
            return draft.replace(name, df)

    def create_if_absent(self, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, creating it from ``rows()`` if it does not exist."""
        return self.read(name) if self.has(name) else self.replace(name, rows())

    def unused_folders(self) -> list[str]:
        """List the data folders that the current version does not reference, plus its retired files.

        Deleting them reclaims storage. This is left to the store's owner, since running jobs may still need them.
        """
        current = self.version()
        used = {
            folder.split("/routed_to=")[0]
            for name in current.table_names
            for folder in current.folders(name)
        }
        table_folders = [f"{self.folder}/{name}" for name in current.table_names]
        existing = {
            f"{folder}/{part}"
            for folder in table_folders
            for part in files.list_names(self.spark, folder)
        }
        return sorted(
            (existing - used).union(*map(current.retired_files, current.table_names))
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:08d}.json"

    def _load(self, number: int) -> dict:
        if number == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(files.read_text(self.spark, self._manifest_path(number)))


def _new_part_path(name: str) -> str:
    return f"{name}/{uuid4().hex}"


def _route_staged_rows(
    write: Callable[[str, DataFrame], DataFrame],
    name: str,
    df: DataFrame,
    reason: str,
    detail_cols: Sequence[str],
) -> DataFrame:
    staged_df = stage(df)
    write(quarantine_table_name(name), staged_df.filter(F.isnotnull(reason)))
    accepted_df = write(
        name, staged_df.filter(F.isnull(reason)).drop(reason, *detail_cols)
    )
    release_staged(staged_df)
    return accepted_df


def _inherit_column_default(
    old_field: StructField | None, field: StructField
) -> StructField:
    """Preserve a column's default when the table is replaced, provided its type is unchanged."""
    if (
        old_field is None
        or old_field.dataType != field.dataType
        or _WRITE_DEFAULT not in old_field.metadata
    ):
        return field
    return StructField(field.name, field.dataType, metadata=old_field.metadata)


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from table ``name``."""
    return f"{name}_quarantine"
