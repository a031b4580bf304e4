"""Store and maintain the charging dataset as a table partitioned by day."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quarterwatt.operators.blocks import expand_spans, split_by_date
from quarterwatt.operators.joins import (
    Recipients,
    broadcast_if_small,
    bloom_filter_rows,
)
from quarterwatt.plans import fleet, preferences
from quarterwatt.plans.dataset import COLUMNS, KEY, SourceBlocks, dataset_spans
from quarterwatt.plans.fleet import PAIR_KEYS
from quarterwatt.session import checkpoint, staged
from quarterwatt.sinks.tables import (
    StoredTable,
    filter_partitions,
    get_partition_values,
)
from quarterwatt.sources.telemetry import Telemetry

VALUE_COLUMNS = [name for name in COLUMNS if name not in KEY]
SERIES_DAY_KEY = (*PAIR_KEYS, "block_date")


@dataclass(frozen=True)
class UncutSources:
    """Inputs derived from the dimension tables and logs. They are not filtered by period, so periods can share them."""

    pairs: Recipients
    logged: DataFrame

    @classmethod
    def of(cls, telemetry: Telemetry) -> "UncutSources":
        preference_events = staged(
            preferences.preference_events(telemetry.service_log), "preferences"
        )
        return cls(fleet.as_recipients(fleet.pairs(telemetry)), preference_events)


class StoredDataset:
    """The charging dataset, stored in daily partitions.

    Forward fills cross midnight, so each run aligns its whole range once, as spans, and then writes them by day.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = StoredTable(spark, path, "block_date")
        self._change_log = self._table.folder / "_changes"
        self._purge_log = self._table.folder / "_purges"
        self._unreported_step = (
            self._table.position if self._table.was_resumed else None
        )

    @property
    def is_new(self) -> bool:
        """True if no step has been committed yet. A table emptied by a refresh is not new."""
        return self._table.position is None

    @property
    def complete_days(self) -> list[str]:
        return self._table.partitions

    def read(self) -> DataFrame:
        return self._table.read()

    def backfill(
        self,
        telemetry: Telemetry,
        days_per_step: int | None = 7,
        uncut: UncutSources | None = None,
    ) -> None:
        """Write the missing daily partitions, oldest first, in steps of ``days_per_step``.

        An interruption loses at most one step. Pass None to write all days in a single step.
        """
        spans = _partition_spans_by_date(telemetry, uncut)
        if days_per_step is None and self.is_new and self._table.is_blank:
            # Skip staging: a single step into an empty folder reads the spans only once.
            self._table.fill(expand_spans(spans), self._next_step)
            return
        spans = _stage_by_date(spans)
        missing_days = [
            day
            for day in get_partition_values(spans, "block_date")
            if day not in self.complete_days
        ]
        for days in batched(missing_days, days_per_step or len(missing_days) + 1):
            self._write_days(days, spans)
        if self.is_new:
            self._write_days([], spans)

    def refresh(
        self, telemetry: Telemetry, uncut: UncutSources | None = None
    ) -> DataFrame:
        """Sync the table with the dataset built from ``telemetry`` and return the inserts, updates and deletes.

        Only changed partitions are rewritten. The changes are also logged under ``_changes``, so a run that
        resumes an interrupted refresh still reports them.
        """
        spans = _stage_by_date(_partition_spans_by_date(telemetry, uncut))
        new_df = expand_spans(spans)
        old_df = self._table.read(like=new_df)
        changed_keys = _find_changed_series_days(old_df, new_df)
        days = get_partition_values(changed_keys, "block_date")
        changes = diff_datasets(
            *(filter_partitions(df, "block_date", days) for df in (old_df, new_df)),
            changed_keys,
        )
        if days:
            step_log = self._change_log / f"step={self._next_step}"
            changes.write.parquet(step_log.path, mode="overwrite")
            changes = self._spark.read.schema(changes.schema).parquet(step_log.path)
            self._write_days(days, spans)

        unreported_log = self._change_log / f"step={self._unreported_step}"
        if unreported_log.exists():
            changes = changes.unionByName(
                self._spark.read.schema(changes.schema).parquet(unreported_log.path)
            )
            self._unreported_step = None
        return changes.drop("block_date")

    def purge(self, telemetry: Telemetry) -> DataFrame:
        """Delete the series of removed chargers and vehicles and return an audit row per previously stored series.

        No event source is read, and only affected partitions are rewritten. The original row counts are also logged
        under ``_purges``, so a run that resumes an interrupted purge still reports them.
        """
        unreported_log = self._purge_log / f"step={self._unreported_step}"
        if unreported_log.exists():
            counts_before = self._spark.read.parquet(unreported_log.path)
            self._unreported_step = None
        else:
            counts_before = staged(
                _count_rows_per_series(self.read(), "rows_before"), "series"
            )
        outcomes = checkpoint(_with_removals(counts_before, telemetry))
        purged_keys = broadcast_if_small(
            outcomes.where(col("outcome") != "kept").select(*PAIR_KEYS), row_bytes=24
        )

        if days := get_partition_values(
            self.read().join(purged_keys, list(PAIR_KEYS), "semi"), "block_date"
        ):
            counts_before.write.parquet(
                (self._purge_log / f"step={self._next_step}").path, mode="overwrite"
            )
            retained_df = (
                self._table.read(days)
                .join(purged_keys, list(PAIR_KEYS), "anti")
                .select(self.read().columns)
            )
            self._table.replace(days, retained_df, self._next_step, rebalance=False)
        for path in self._table.leftovers():
            if (
                not self._spark.read.schema(purged_keys.schema)
                .parquet(path)
                .join(purged_keys, list(PAIR_KEYS), "semi")
                .isEmpty()
            ):
                raise FileExistsError(
                    f"A stopped job left rows of erased series in {path}; delete that folder"
                )

        audit_df = outcomes.join(
            _count_rows_per_series(self.read(), "rows_after"), list(PAIR_KEYS), "left"
        )
        return checkpoint(audit_df.fillna({"rows_after": 0}))

    def _write_days(self, days: Sequence[str], spans: DataFrame) -> None:
        # The spans are already partitioned by day into evenly sized files, so no further shuffle is needed.
        self._table.replace(
            days, spans, self._next_step, rebalance=False, as_spans=True
        )

    @property
    def _next_step(self) -> int:
        return (self._table.position or 0) + 1


def diff_datasets(
    old_df: DataFrame, new_df: DataFrame, changed_keys: DataFrame | None = None
) -> DataFrame:
    """Return the keys at which two datasets differ, with ``change_type`` and, for updates, ``changed_columns``.

    Rows are shuffled and compared only for series-days whose checksums differ, plus a few Bloom filter false
    positives. Pass those series-days as ``changed_keys`` if they have already been computed.
    """
    if changed_keys is None:
        changed_keys = _find_changed_series_days(old_df, new_df)
    old_df, new_df = (
        bloom_filter_rows(df, changed_keys, xxhash64(*SERIES_DAY_KEY))
        for df in (old_df, new_df)
    )
    key_columns = ["block_date", *KEY]
    before_df = old_df.select(*key_columns, struct(*VALUE_COLUMNS).alias("row")).alias(
        "old"
    )
    after_df = new_df.select(*key_columns, struct(*VALUE_COLUMNS).alias("row")).alias(
        "new"
    )
    join_conditions = [
        col(f"old.{name}") == col(f"new.{name}") for name in (*PAIR_KEYS, "time_block")
    ]
    join_conditions.append(col("old.connector_id").eqNullSafe(col("new.connector_id")))

    old_row = col("old.row")
    new_row = col("new.row")
    change_type = (
        when(old_row.isNull(), "insert")
        .when(new_row.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~old_row[name].eqNullSafe(new_row[name]), name)
            for name in VALUE_COLUMNS
        ),
    )
    return (
        before_df.join(after_df, join_conditions, "full")
        .where(~old_row.eqNullSafe(new_row))
        .select(
            *(
                coalesce(f"new.{name}", f"old.{name}").alias(name)
                for name in key_columns
            ),
            change_type.alias("change_type"),
            when(change_type == "update", changed_columns).alias("changed_columns"),
        )
    )


def compute_daily_checksums(df: DataFrame) -> DataFrame:
    """Compute counts and sums per day for reconciling two runs."""
    return df.groupBy("block_date").agg(
        count("*").alias("row_count"),
        count_distinct(*PAIR_KEYS).alias("pair_count"),
        count_if("is_plugged_in").alias("plugged_rows"),
        count_if("is_charger_connected").alias("connected_rows"),
        count("status").alias("status_rows"),
        count("ready_time").alias("preference_rows"),
        coalesce(F.sum("battery_level_pct"), lit(0)).alias("level_sum"),
    )


def _find_changed_series_days(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    hash_columns = [name for name in COLUMNS if name not in SERIES_DAY_KEY]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*hash_columns, *map(isnull, hash_columns)).alias("hash")
    # Sum the high and low 32 bits separately to avoid overflow.
    checksum = struct(
        F.sum(shiftright("hash", 32)), F.sum(col("hash").bitwiseAND(2**32 - 1))
    )
    old_checksums, new_checksums = (
        df.select(*SERIES_DAY_KEY, row_hash)
        .groupBy(*SERIES_DAY_KEY)
        .agg(checksum.alias(name))
        for name, df in {"old": old_df, "new": new_df}.items()
    )
    mismatches = old_checksums.join(new_checksums, list(SERIES_DAY_KEY), "full").where(
        ~col("old").eqNullSafe(col("new"))
    )
    return staged(mismatches.drop("old", "new"), "differing-days")


def _count_rows_per_series(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*PAIR_KEYS).agg(count("*").alias(count_column))


def _with_removals(series: DataFrame, telemetry: Telemetry) -> DataFrame:
    chargers = telemetry.charger.select(
        col("id").alias("charger_id"), col("removed_at").alias("charger_removed")
    )
    vehicles = telemetry.vehicle.select(
        col("id").alias("vehicle_id"), col("removed_at").alias("vehicle_removed")
    )
    outcome = (
        when(
            isnotnull("charger_removed") & isnotnull("vehicle_removed"), "both_removed"
        )
        .when(isnotnull("charger_removed"), "charger_removed")
        .when(isnotnull("vehicle_removed"), "vehicle_removed")
        .otherwise("kept")
    )
    removed_at = least("charger_removed", "vehicle_removed").alias("removed_at")
    joined_df = series.join(chargers, "charger_id", "left").join(
        vehicles, "vehicle_id", "left"
    )
    return joined_df.select(
        *PAIR_KEYS, outcome.alias("outcome"), removed_at, "rows_before"
    )


def _partition_spans_by_date(
    telemetry: Telemetry, uncut: UncutSources | None
) -> DataFrame:
    """Build the spans, split them at midnight, and rebalance into evenly sized partitions of few days each."""
    sources = (
        SourceBlocks.of(telemetry, logged=uncut.logged, pairs=uncut.pairs)
        if uncut
        else SourceBlocks.of(telemetry)
    )
    return split_by_date(dataset_spans(sources)).hint("rebalance", "block_date")


def _stage_by_date(spans: DataFrame) -> DataFrame:
    """Stage the spans partitioned by day, so each step reads only its own partitions."""
    return staged(spans, "spans", partition_by="block_date")
