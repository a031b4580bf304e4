"""Partitioned Parquet tables with journaled commits and crash recovery."""

import json
from bisect import bisect
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, unix_micros, xxhash64
from pyspark.sql.types import StructField, StructType, TimestampType

from quarterwatt.files import Folder, StagingFolder
from quarterwatt.functions.clock import HOUR, floor_time, whole_units
from quarterwatt.operators.blocks import expand_spans
from quarterwatt.operators.joins import broadcast_if_small
from quarterwatt.session import cached, create_empty_df, with_settings
from quarterwatt.settings import ROWS_PER_WRITE_TASK

MAX_JOURNAL_ENTRIES = 10**8
BYTES_PER_REWRITE_TASK = 16 * 2**20

WRITE_SETTINGS = {
    # Concurrent writers let a task stream rows to each partition's file without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": 48,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Each open file buffers one row group in memory.
ROW_GROUP_BYTES = 8 * 2**20


def get_partition_values(df: DataFrame, column: Column | str) -> list[str]:
    """Return the sorted distinct partition values in ``df``, formatted as in directory names."""
    return sorted(str(row[0]) for row in df.select(column).distinct().collect())


def filter_partitions(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    data_type = df.schema[column].dataType
    return df.where(col(column).isin([lit(value).cast(data_type) for value in values]))


def hour_partition(timestamp: Column | str, interval: timedelta) -> Column:
    """Return a partition column holding the start of each ``interval``-sized time bucket, in hours since the epoch."""
    return whole_units(unix_micros(floor_time(timestamp, interval)), HOUR)


def bucket_partition(key: str, bucket_count: int) -> Column:
    """Return a hash bucket column for tables that have one row per device and so cannot be partitioned by date."""
    return pmod(xxhash64(key), lit(bucket_count)).cast("int")


@dataclass(frozen=True)
class _JournalEntry:
    """Metadata for one commit in a table's journal."""

    # The job's input offset, such as a micro-batch ID.
    position: int
    schema: dict
    # All non-empty, fully written partitions as of this commit.
    partitions: list[str]
    # The partitions this commit writes, and their staging directory if they replace existing data.
    written: list[str]
    staged: str | None
    # Whether the staged rows are spans that still need to be expanded into blocks.
    as_spans: bool = False


class StoredTable:
    """A single-writer Parquet table with one directory per partition.

    Overwriting partitions with rows derived from them loses data if the job fails midway. Each commit therefore
    stages the new rows, records them in the ``_journal`` write-ahead log, and only then overwrites. Opening the
    table replays an unfinished journaled overwrite; a write that was never journaled leaves the table unchanged.
    A ``_staged-`` directory left by an interrupted run is no longer needed once the table has been reopened.

    Use ``read_only`` whenever the writer may be running, to avoid replaying its in-progress commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str, read_only: bool = False
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self._journal = self.folder / "_journal"
        if not self._journal.exists() and self.folder.names():
            raise FileExistsError(
                f"{path} holds files that are not a stored table; they would be overwritten"
            )
        # Commits are numbered consecutively from 1, so binary search finds the latest without listing the journal.
        self._step_no = bisect(
            range(1, MAX_JOURNAL_ENTRIES),
            False,
            key=lambda n: not self._journal.has(_format_journal_entry_name(n, "json")),
        )
        self._last: _JournalEntry | None = None
        if self._step_no:
            self._last = _JournalEntry(
                **json.loads(
                    self._journal.read_text(
                        _format_journal_entry_name(self._step_no, "json")
                    )
                )
            )
        needs_recovery = self._last is not None and not self._journal.has(
            _format_journal_entry_name(self._step_no, "done")
        )
        self.was_resumed = needs_recovery and not read_only
        if self.was_resumed:
            self._finish_step()

    @property
    def position(self) -> int | None:
        """The input position of the latest commit, or None for a new table."""
        return self._last.position if self._last else None

    @property
    def partitions(self) -> list[str]:
        """The committed, non-empty partitions."""
        return self._last.partitions if self._last else []

    @property
    def last_written(self) -> list[str]:
        """The partitions written by the latest commit."""
        return self._last.written if self._last else []

    @property
    def is_blank(self) -> bool:
        """Whether the table has no partition directories, including any left by an interrupted run."""
        return not _list_existing_partitions(self.folder, self.partition_by)

    def leftovers(self) -> list[str]:
        """List orphaned partition directories left by interrupted runs. Their rows are not part of the table."""
        column = self.partition_by
        staging_dirs = [
            self.folder / name
            for name in self.folder.names()
            if name.startswith(StagingFolder.PREFIX)
        ]
        uncommitted = _list_existing_partitions(self.folder, column).difference(
            self.partitions
        )
        locations = [
            (self.folder, uncommitted),
            *(
                (staging, _list_existing_partitions(staging, column))
                for staging in staging_dirs
            ),
        ]
        return [
            f"{folder.path}/{column}={value}"
            for folder, values in locations
            for value in sorted(values)
        ]

    def has_applied(self, position: int) -> bool:
        return self.position is not None and position <= self.position

    def read(
        self, partitions: Iterable[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all). A new table uses the schema of ``like``."""
        if self._last is None and like is None:
            raise FileNotFoundError(
                f"Nothing has been stored in {self.folder.path} yet"
            )
        schema = StructType.fromJson(self._last.schema) if self._last else like.schema
        selected_partitions = (
            self.partitions
            if partitions is None
            else set(partitions) & set(self.partitions)
        )
        return _read_partitions(
            self.folder, self.partition_by, selected_partitions, schema
        )

    def read_for_rewriting(
        self,
        partitions: Sequence[str],
        like: DataFrame,
        max_partition_rows: int | None = None,
    ) -> DataFrame:
        """Read partitions and coalesce by size and row count, to avoid accumulating small files.

        Runs a count unless ``max_partition_rows`` gives an upper bound on the rows per partition.
        """
        folders = [
            self.folder / f"{self.partition_by}={value}"
            for value in set(partitions) & set(self.partitions)
        ]
        size_bytes = sum(folder.size_in_bytes() for folder in folders)
        df = self.read(partitions, like)
        # Dense rows compress to about one byte each, so file size alone is a poor estimate of the work.
        if max_partition_rows is None:
            row_count = df.count() if size_bytes else 0
        else:
            row_count = max_partition_rows * len(folders)
        tasks_by_row_count = row_count // ROWS_PER_WRITE_TASK.of(self.spark)
        return df.coalesce(
            max(size_bytes // BYTES_PER_REWRITE_TASK, tasks_by_row_count) + 1
        )

    def fill(self, df: DataFrame, position: int) -> None:
        """Write ``df`` as the initial load of an empty table and record ``position``.

        Rows should already be clustered by partition. Partitions are discovered from the written output, so
        ``df`` is computed once and needs no caching.
        """
        if self.has_applied(position):
            return
        if not self.is_blank:
            raise FileExistsError(
                f"{self.folder.path} has partitions already; name those that are to be replaced"
            )
        self._journal.create()
        _overwrite_partitions(self.folder, df, self.partition_by)
        written_partitions = sorted(
            _list_existing_partitions(self.folder, self.partition_by)
        )
        self._commit(
            _JournalEntry(
                position,
                df.schema.jsonValue(),
                written_partitions,
                written_partitions,
                None,
            )
        )

    def replace(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        position: int,
        rebalance: bool = True,
        as_spans: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df`` and record ``position``.

        Positions must increase; a write at an already applied position is treated as a replay and skipped.
        Rebalancing spreads a large partition across tasks and writes a small one as a single file; disable it
        if the rows are already clustered by partition.

        With ``as_spans``, the input spans are staged unexpanded, so their blocks are written only once.
        """
        self._take_step(
            partitions, df, position, rebalance, may_overwrite=False, as_spans=as_spans
        )

    def rebuild(self, partitions: Iterable[str], df: DataFrame, position: int) -> None:
        """Overwrite partitions like ``replace``, but skip staging so the data is written only once.

        ``df`` must not depend on this table, so that a replay can reproduce it, and must not empty any partition.
        """
        self._take_step(partitions, df, position, rebalance=True, may_overwrite=True)

    def merge(
        self,
        changes: DataFrame,
        position: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``changes``.

        Pass ``keys`` if ``merge_fn`` only combines rows sharing them; unaffected rows are then copied without a shuffle.
        """
        self.update(
            changes,
            position,
            keys,
            lambda existing_df: merge_fn(existing_df.unionByName(changes)),
        )

    def upsert(self, df: DataFrame, position: int, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same ``keys``. A key must not move between partitions."""
        upsert_keys = df.select(struct(*keys).alias("_key"))
        join_condition = struct(*keys) == col("_key")
        self.update(
            df,
            position,
            keys,
            lambda existing_df: existing_df.join(
                upsert_keys, join_condition, "anti"
            ).unionByName(df),
        )

    def differing_partitions(self, old_df: DataFrame, new_df: DataFrame) -> list[str]:
        """Return the partitions whose rows differ between ``old_df`` and ``new_df``. Only checksums are shuffled."""
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = xxhash64(*new_df.columns, *map(isnull, new_df.columns)).cast(
            "decimal(20, 0)"
        )
        signed_hashes = old_df.select(
            self.partition_by, (-row_hash).alias("hash")
        ).union(new_df.select(self.partition_by, row_hash))
        checksum_diffs = signed_hashes.groupBy(self.partition_by).agg(
            F.sum("hash").alias("balance")
        )
        return get_partition_values(
            checksum_diffs.where(col("balance") != 0), self.partition_by
        )

    def update(
        self,
        changes: DataFrame,
        position: int,
        keys: Sequence[str],
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the existing rows that match ``changes`` on partition and ``keys`` with the result of ``update_fn``."""
        if self.has_applied(position):
            return

        def apply_update(existing_df: DataFrame) -> DataFrame:
            return (
                update_fn(existing_df)
                .select(changes.columns)
                .hint("rebalance", self.partition_by)
            )

        if self.is_blank:
            self.fill(apply_update(self.read([], like=changes)), position)
            return
        with cached(changes):
            affected_partitions = get_partition_values(changes, self.partition_by)
            # Without keys, all rows are rebalanced, so read parallelism does not affect the output file count.
            read_fn = self.read_for_rewriting if keys else self.read
            existing_df, unchanged_df = read_fn(
                affected_partitions, changes
            ), self.read([], like=changes)
            if keys and not set(affected_partitions).isdisjoint(self.partitions):
                key_hashes = broadcast_if_small(
                    changes.select(xxhash64(*keys).alias("_hash")), row_bytes=16
                )
                is_changed = xxhash64(*keys) == col("_hash")
                existing_df, unchanged_df = existing_df.join(
                    key_hashes, is_changed, "semi"
                ), existing_df.join(key_hashes, is_changed, "anti")
            self.replace(
                affected_partitions,
                apply_update(existing_df).unionByName(unchanged_df),
                position,
                rebalance=False,
            )

    def _take_step(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        position: int,
        rebalance: bool,
        may_overwrite: bool,
        as_spans: bool = False,
    ) -> None:
        if self.has_applied(position):
            return
        self._journal.create()
        target_partitions = sorted(set(partitions))
        existing_partitions = _list_existing_partitions(self.folder, self.partition_by)
        staging = (
            None
            if existing_partitions.isdisjoint(target_partitions) or may_overwrite
            else StagingFolder(self.folder)
        )
        table_df = expand_spans(df) if as_spans else df
        if target_partitions:
            filtered_df = filter_partitions(
                df if staging else table_df, self.partition_by, target_partitions
            )
            output_df = (
                filtered_df.hint("rebalance", self.partition_by)
                if rebalance
                else filtered_df
            )
            _overwrite_partitions(staging or self.folder, output_df, self.partition_by)

        written_partitions = _list_existing_partitions(
            staging or self.folder, self.partition_by
        ).intersection(target_partitions)
        if staging and not as_spans:
            # Move new partitions instead of copying them: they overwrite nothing and are ignored until committed.
            for value in written_partitions - existing_partitions:
                staging.hand_over(f"{self.partition_by}={value}")
        table_partitions = sorted(
            set(self.partitions).difference(target_partitions) | written_partitions
        )
        schema = table_df.schema.jsonValue()
        self._commit(
            _JournalEntry(
                position,
                schema,
                table_partitions,
                target_partitions,
                staging and staging.name,
                as_spans,
            )
        )
        if staging:
            staging.remove()

    def _commit(self, entry: _JournalEntry) -> None:
        self._journal.create_text(
            _format_journal_entry_name(self._step_no + 1, "json"),
            json.dumps(asdict(entry)),
        )
        self._last, self._step_no = entry, self._step_no + 1
        self._finish_step()

    def _finish_step(self) -> None:
        if self._last.staged:
            staging = self.folder / self._last.staged
            schema = StructType.fromJson(self._last.schema)
            if not staging.exists():
                raise FileNotFoundError(f"The rows staged in {staging.path} are gone")
            if self._last.as_spans:
                span_schema = StructType(
                    [*schema, StructField("last_block", TimestampType())]
                )
                df = expand_spans(
                    _read_partitions(
                        staging, self.partition_by, self._last.written, span_schema
                    )
                )
            else:
                df = _read_partitions(
                    staging, self.partition_by, self._last.written, schema
                )
            _overwrite_partitions(self.folder, df, self.partition_by)
            emptied_partitions = set(self._last.written).difference(self.partitions)
            for value in emptied_partitions & _list_existing_partitions(
                self.folder, self.partition_by
            ):
                empty_df = create_empty_df(self.spark, schema).drop(self.partition_by)
                empty_df.write.parquet(
                    f"{self.folder.path}/{self.partition_by}={value}", mode="overwrite"
                )
        self._journal.create_text(_format_journal_entry_name(self._step_no, "done"))


def _format_journal_entry_name(commit_number: int, suffix: str) -> str:
    return f"{commit_number:08d}.{suffix}"


def _list_existing_partitions(folder: Folder, column: str) -> set[str]:
    return {
        name.partition("=")[2]
        for name in folder.names()
        if name.startswith(f"{column}=")
    }


def _read_partitions(
    folder: Folder, column: str, values: Iterable[str], schema: StructType
) -> DataFrame:
    """Read partitions by path, so that Spark does not list the files in other partitions."""
    existing_partitions = sorted(
        _list_existing_partitions(folder, column).intersection(values)
    )
    if not existing_partitions:
        return create_empty_df(folder.spark, schema)
    reader = folder.spark.read.schema(schema).option("basePath", folder.path)
    return reader.parquet(
        *(f"{folder.path}/{column}={value}" for value in existing_partitions)
    ).select(*schema.names)


def _overwrite_partitions(folder: Folder, df: DataFrame, partition_by: str) -> None:
    """Replace only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.option("partitionOverwriteMode", "dynamic").option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    with with_settings(df.sparkSession, WRITE_SETTINGS):
        writer.parquet(folder.path, mode="overwrite", partitionBy=partition_by)
