"""Tables partitioned by key, such as the silver layer by country."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from lauter import files
from lauter.functions.json import LOSSLESS_JSON_OPTIONS
from lauter.schema import Schema, as_struct, literal_table, text_schema
from lauter.session import SIZE_BASED_SCAN_SETTINGS, settings
from lauter.storage.journal import AtomicAppender, Journal
from lauter.storage.layout import (
    file_position,
    partition_dir_name,
    load_partition_dirs,
    write_folders,
)

Layout = Literal["spread", "one_file", "per_task"]

_SMALL_PAGES = {"parquet.page.row.count.limit": "256"}

# The maximum number of shuffle partitions whose sizes Spark tracks individually. At this count, a small table
# partition rarely shares a shuffle partition with a large one, which would cause both to be split.
_GATHER_PARTITIONS = 2000


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time file listing of a table, reusable across reads."""

    stored: DataFrame
    folder_columns: Sequence[str]

    def rows(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return all rows, or only those in ``partitions`` using partition pruning."""
        predicate = (
            lit(True)
            if partitions is None
            else concat_ws("/", *self.folder_columns).isin(*partitions)
        )
        return self.stored.where(predicate).drop(*self.folder_columns)


@dataclass(frozen=True)
class PartitionedTable:
    """A table under ``root``, partitioned by ``keys``.

    Key columns are also stored in the data files, so their values round-trip exactly. Old files are replaced
    only after all new ones are written, and a partition that loses all its rows is left without data files.
    Concurrent writers are not supported.

    ``layout`` controls the number of files written per partition. ``"one_file"`` writes exactly one from a
    single task, regardless of size. ``"spread"`` writes one per advisory partition size. ``"per_task"`` skips
    the shuffle and suits low-cardinality keys such as dates. With ``indexed_by``, files are sorted by that
    column and use small Parquet pages, so filters on it can skip most rows.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str] = ("country",)
    layout: Layout = "spread"
    indexed_by: str | None = None
    file_format: Literal["parquet", "json"] = "parquet"

    def __post_init__(self) -> None:
        if self.layout not in get_args(Layout):
            raise ValueError(
                f"layout must be one of {get_args(Layout)}, not {self.layout!r}"
            )

    @property
    def reserved_columns(self) -> list[str]:
        """Column names reserved for the table's internal use."""
        return self._folder_columns

    @property
    def _folder_columns(self) -> list[str]:
        return [f"{key}_folder" for key in self.keys]

    @property
    def _stored_folder(self) -> Column:
        return concat_ws("/", *self._folder_columns)

    def exists(self) -> bool:
        """Return whether the table's root directory exists."""
        return files.exists(self.spark, self.root)

    def create(self) -> None:
        """Create the root directory so the table can be read as empty before its first write."""
        files.ensure_directory(self.spark, self.root)

    def snapshot(self, schema: Schema | None = None) -> Snapshot:
        """List the table's files. A ``schema``, which may omit columns, avoids opening every file to infer one."""
        return Snapshot(self._scan(schema), self._folder_columns)

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read all partitions as one DataFrame."""
        return self.snapshot(schema).rows()

    def stored_columns(self) -> list[str]:
        """Return the columns of the merged schema, or an empty list if no rows have been written yet."""
        names = files.list_directory(self.spark, self.root)
        return self.read().columns if any("=" in name for name in names) else []

    def matching(self, rows: DataFrame, schema: Schema) -> DataFrame:
        """Read the partitions that match the leading partition keys present in ``rows``.

        Other partitions are never listed, so the cost is independent of the rest of the table.
        """
        if paths := [
            path
            for path in map(self.path, self.folders_in(rows))
            if files.exists(self.spark, path)
        ]:
            return self._scan(schema, *paths).drop(*self._folder_columns)
        return literal_table(self.spark, schema)

    def lookup(self, *values: object, schema: Schema) -> DataFrame:
        """Return the rows whose leading keys equal ``values``, reading only that partition."""
        key_literals = (lit(value).alias(key) for key, value in zip(self.keys, values))
        return self.matching(self.spark.range(0, 1, 1, 1).select(*key_literals), schema)

    def file_sizes(self, key_schema: Schema) -> DataFrame:
        """Return the key values and row count (``file_rows``) of each data file."""
        by_file = self._scan(key_schema).groupBy(
            *self.keys, col("_metadata.file_path").alias("file")
        )
        return by_file.agg(count("*").alias("file_rows"))

    def folder(self, depth: int | None = None) -> Column:
        """Return each row's partition name, optionally limited to the first ``depth`` levels."""
        return concat_ws(
            "/", *(partition_dir_name(col(key)) for key in self.keys[:depth])
        )

    def path(self, partition: str) -> str:
        """Return the directory path of a partition or partition prefix."""
        return "/".join(
            [self.root, *map("=".join, zip(self._folder_columns, partition.split("/")))]
        )

    def folders_in(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partitions of ``rows``. The result is no larger than the table's file listing."""
        keys = list(takewhile(lambda key: key in rows.columns, self.keys))
        return [
            row[0]
            for row in rows.select(keys)
            .distinct()
            .select(self.folder(len(keys)))
            .collect()
        ]

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files, with all-or-nothing semantics."""
        self.recover()
        self._write(self._arranged(self._with_folders(rows)), replace=False)

    def replace_folders(self, rows: DataFrame) -> None:
        """Overwrite only the partitions whose keys appear in ``rows``."""
        self.recover()
        self._write(self._arranged(self._with_folders(rows)), replace=True)

    def replace_all(self, rows: DataFrame, max_file_rows: int | None = None) -> None:
        """Overwrite the whole table: replace the partitions in ``rows``, then clear the rest.

        With ``max_file_rows``, a partition within the limit gets exactly one file and a larger one is
        written by one task per required file. ``rows`` must then come directly from a Parquet scan.
        """
        self.recover()
        observation = Observation()
        output_df = self._arranged(self._with_folders(rows), max_file_rows)
        if existing_partitions := self._filled_folders():
            self._write(
                self._noting_folders(output_df, observation),
                replace=True,
                max_file_rows=max_file_rows,
            )
            self._mark_emptied(
                set(existing_partitions) - set(observation.get["folders"].split())
            )
        else:
            self._write(output_df, replace=True, max_file_rows=max_file_rows)
        files.touch(self.spark, f"{self.root}/_SUCCESS")

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Sequence[str],
        max_file_rows: int | None = None,
    ) -> None:
        """Overwrite ``partitions``, and any others present in ``rows``, with rows derived from this table.

        Spark replaces partitions one at a time, so an interruption could lose the only copy of some rows.
        They are therefore staged in a journal first, from which ``recover`` can finish the write.
        """
        observation = Observation()
        output_df = self._with_folders(rows)

        def stage(entry_dir: str) -> None:
            with settings(self.spark, SIZE_BASED_SCAN_SETTINGS):
                self._noting_folders(output_df, observation).write.parquet(
                    f"{entry_dir}/rows"
                )
            for partition in set(partitions) - set(observation.get["folders"].split()):
                files.touch(
                    self.spark, f"{entry_dir}/emptied/in+{partition.replace('/', '+')}"
                )

        self._journal(output_df.schema, max_file_rows).write(stage)

    def recover(self) -> None:
        """Complete any write interrupted while publishing. Call this before a read-modify-write."""
        self._journal().recover()
        AtomicAppender(self.spark, self.root).recover()

    def leftovers(self) -> list[str]:
        """List orphaned staging directories. Readers ignore them, and they are safe to delete after ``recover``."""
        staged = [
            name
            for name in files.list_directory(self.spark, self.root)
            if name.startswith(".spark-staging")
        ]
        for journal in ("_journal", "_appends"):
            staged += [
                f"{journal}/{name}"
                for name in files.list_directory(self.spark, f"{self.root}/{journal}")
            ]
        return [f"{self.root}/{name}" for name in staged]

    def compact(
        self, schema: Schema | None = None, max_file_rows: int | None = None
    ) -> None:
        """Compact each partition into one file, or into a few files of at most ``max_file_rows`` rows."""
        table = replace(self, layout="one_file")
        table.recover()
        snapshot = self.snapshot(schema)
        file_stats = snapshot.stored.groupBy(
            self._stored_folder.alias("folder"), "_metadata.file_path"
        ).count()
        min_files = ceil(F.sum("count") / max_file_rows) if max_file_rows else lit(1)
        needs_compaction = count("*") > when(min_files == 1, 1).otherwise(2 * min_files)
        partition_stats = file_stats.groupBy("folder").agg(
            needs_compaction.alias("is_scattered")
        )
        if partitions := [
            row.folder for row in partition_stats.where("is_scattered").collect()
        ]:
            table.rewrite(snapshot.rows(partitions), partitions, max_file_rows)

    def _scan(self, schema: Schema | None, *paths: str) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(
            mergeSchema="true", basePath=self.root
        )
        if schema is not None:
            reader = reader.schema(
                StructType([*as_struct(schema), *text_schema(*self._folder_columns)])
            )
        return load_partition_dirs(self.spark, reader, *paths or [self.root])

    def _with_folders(self, rows: DataFrame) -> DataFrame:
        names = (
            partition_dir_name(col(key)).alias(column)
            for key, column in zip(self.keys, self._folder_columns)
        )
        return rows.select("*", *names)

    def _noting_folders(self, rows: DataFrame, observation: Observation) -> DataFrame:
        return rows.observe(
            observation,
            array_join(collect_set(self._stored_folder), " ").alias("folders"),
        )

    def _journal(
        self, schema: StructType | None = None, max_file_rows: int | None = None
    ) -> Journal:
        def publish(entry_dir: str) -> None:
            staged_df = (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(f"{entry_dir}/rows")
            self._write(
                self._arranged(staged_df, max_file_rows),
                replace=True,
                max_file_rows=max_file_rows,
            )
            empty_markers = files.list_directory(self.spark, f"{entry_dir}/emptied")
            self._mark_emptied(
                ["/".join(name.split("+")[1:]) for name in empty_markers]
            )

        return Journal(self.spark, f"{self.root}/_journal", publish)

    def _filled_folders(self) -> list[str]:
        """List the partitions that contain data files."""

        def list_names(levels: list[str]) -> Iterator[str]:
            path = self.path("/".join(levels)) if levels else self.root
            return filter(files.is_data, files.list_directory(self.spark, path))

        dirs: list[list[str]] = [[]]
        for prefix in (f"{column}=" for column in self._folder_columns):
            dirs = [
                [*d, name.removeprefix(prefix)]
                for d in dirs
                for name in list_names(d)
                if name.startswith(prefix)
            ]
        return ["/".join(levels) for levels in dirs if any(list_names(levels))]

    def _mark_emptied(self, partitions: Collection[str]) -> None:
        """Overwrite partitions with a hidden ``_emptied`` marker, since dynamic overwrite skips those without rows."""
        if partitions:
            schema = text_schema(*self._folder_columns, "value")
            options = {"mapreduce.output.basename": "_emptied"}
            markers = literal_table(
                self.spark,
                schema,
                [(*partition.split("/"), "") for partition in partitions],
            )
            write_folders(
                markers,
                self.root,
                self._folder_columns,
                replace=True,
                file_format="text",
                options=options,
            )

    def _arranged(self, rows: DataFrame, max_file_rows: int | None = None) -> DataFrame:
        """Repartition and sort ``rows`` as needed for the table's file layout."""
        partition_columns = self._folder_columns
        if max_file_rows:
            rows = self._split(rows, max_file_rows)
        elif self.layout == "one_file":
            rows = rows.repartition(*partition_columns)
        elif self.layout == "spread":
            # Unlike repartition, rebalance lets Spark split a partition that exceeds the advisory size.
            rows = rows.hint("rebalance", _GATHER_PARTITIONS, *partition_columns)
        return (
            rows.sortWithinPartitions(*partition_columns, self.indexed_by)
            if self.indexed_by
            else rows
        )

    def _write(
        self, rows: DataFrame, replace: bool, max_file_rows: int | None = None
    ) -> None:
        write_folders(
            rows,
            self.root,
            self._folder_columns,
            replace=replace,
            gathered=self.layout != "per_task",
            file_format=self.file_format,
            max_file_rows=max_file_rows or 0,
            options=(
                LOSSLESS_JSON_OPTIONS
                if self.file_format == "json"
                else _SMALL_PAGES if self.indexed_by else None
            ),
        )

    def _split(self, rows: DataFrame, max_file_rows: int) -> DataFrame:
        columns = self._folder_columns
        # The broadcast is bounded: there are fewer oversized partitions than output files.
        oversized = (
            rows.groupBy(*columns)
            .agg(ceil(count("*") / max_file_rows).alias("_parts"))
            .where("_parts > 1")
        )
        joined_df = rows.withColumn("_position", file_position()).join(
            broadcast(oversized), columns, "left"
        )
        salt = pmod("_position", coalesce("_parts", lit(1)))
        return joined_df.repartition(*columns, salt).drop("_position", "_parts")
