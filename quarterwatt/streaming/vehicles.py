"""Streaming jobs for vehicle reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    struct,
    timestamp_micros,
    when,
)

from quarterwatt.functions.charging import CHARGING
from quarterwatt.functions.clock import BLOCK, HOUR, shift, time_steps
from quarterwatt.operators.asof import asof_join
from quarterwatt.operators.blocks import reduce_blocks, union_by_name
from quarterwatt.operators.joins import broadcast_if_small
from quarterwatt.plans import fleet, vehicles
from quarterwatt.plans.statuses import CONNECTOR_KEYS, status_events
from quarterwatt.session import cached
from quarterwatt.sinks.tables import StoredTable, get_partition_values
from quarterwatt.streaming.job import HOURS, StreamJob

CHARGING_PERIOD = HOUR
CONFIRMATION_WINDOW = timedelta(minutes=15)


class VehicleBlocks(StreamJob):
    """Aggregate reports per vehicle and block, storing the partial aggregate in ``tally`` to merge late reports."""

    partition_by = HOURS

    def stream(self) -> DataFrame:
        return vehicles.usable_reports(self.data)

    def apply(self, batch: DataFrame, batch_id: int, table: StoredTable) -> None:
        def merge_blocks(blocks: DataFrame) -> DataFrame:
            return self._as_stored(vehicles.merge_tallies(blocks.select("tally.*")))

        table.merge(
            self._as_stored(vehicles.tally_reports(batch)),
            batch_id,
            merge_blocks,
            ["vehicle_id", "time_block"],
        )

    def result(self) -> DataFrame:
        return super().result().drop("tally")

    def _as_stored(self, aggregates: DataFrame) -> DataFrame:
        return vehicles.compute_block_values(
            aggregates, struct("*").alias("tally"), self.layout.by_time("time_block")
        )


class AreaCharging(StreamJob):
    """Compute exact distinct counts of charging vehicles per grid area in one-hour windows sliding every 15 minutes."""

    partition_by = HOURS

    def stream(self) -> DataFrame:
        return (
            vehicles.usable_reports(self.data)
            .where("is_charging")
            .select("vehicle_id", "created_at")
        )

    def apply(self, batch: DataFrame, batch_id: int, table: StoredTable) -> None:
        state_table = self.totals("blocks")
        block_keys = ["vehicle_id", "time_block"]
        window_keys = ["grid_area", "period_start"]

        def sum_report_counts(blocks: DataFrame) -> DataFrame:
            return blocks.groupBy(*block_keys, "grid_area", HOURS).agg(
                F.sum("reports").alias("reports")
            )

        report_counts = reduce_blocks(
            batch, ["vehicle_id"], "created_at", {"reports": count("*")}
        )
        areas = fleet.get_primary_pairs(self.data).select("vehicle_id", "grid_area")
        with cached(
            report_counts.join(areas, "vehicle_id").select(
                "*", self.layout.by_time("time_block")
            )
        ) as blocks:
            state_table.merge(blocks, batch_id, sum_report_counts, block_keys)
            affected_windows = (
                _explode_sliding_windows(blocks)
                .select(struct(*window_keys).alias("touched"))
                .distinct()
            )
            partition_bounds = (
                self.layout.by_time(
                    shift("touched.period_start", n * (CHARGING_PERIOD - BLOCK))
                )
                for n in (0, 1)
            )
            window_counts = (
                _explode_sliding_windows(
                    state_table.read(
                        get_partition_values(
                            affected_windows, explode(array(*partition_bounds))
                        )
                    )
                )
                .join(
                    broadcast_if_small(affected_windows, row_bytes=48),
                    struct(*window_keys) == col("touched"),
                    "semi",
                )
                .groupBy(*window_keys)
                .agg(
                    count_distinct("vehicle_id").alias("charging_vehicles"),
                    F.sum("reports").alias("report_count"),
                )
            )
            table.upsert(
                window_counts.select("*", self.layout.by_time("period_start")),
                batch_id,
                window_keys,
            )


def _explode_sliding_windows(blocks: DataFrame) -> DataFrame:
    starts = explode(
        time_steps(shift("time_block", BLOCK - CHARGING_PERIOD), "time_block", BLOCK)
    )
    return blocks.withColumn("period_start", starts).withColumn(
        "period_start", timestamp_micros("period_start")
    )


class ConfirmedCharging(StreamJob):
    """Match each Charging report to the first vehicle on the same account that confirms it within 15 minutes.

    Reports are written immediately, even if unconfirmed, and updated when a confirmation arrives, however late.
    """

    partition_by = HOURS

    def stream(self) -> DataFrame:
        charger_reports = (
            status_events(self.data).where(col("status") == CHARGING).drop("status")
        )
        vehicle_reports = (
            vehicles.usable_reports(self.data)
            .where("is_charging")
            .select("seq", "created_at", "vehicle_id")
        )
        return union_by_name(
            charger_reports.withColumnRenamed("event_at", "updated_at"), vehicle_reports
        )

    def apply(self, batch: DataFrame, batch_id: int, table: StoredTable) -> None:
        state_table = self.totals("confirmations")
        by_time = self.layout.by_time
        with cached(batch):
            confirmations = batch.join(
                fleet.get_active_vehicles(self.data), "vehicle_id"
            )
            confirmations = confirmations.select(
                "account_id", "vehicle_id", "created_at", "seq", by_time("created_at")
            )
            state_table.merge(confirmations, batch_id, lambda df: df, ["seq"])

            new_reports = batch.join(fleet.live_chargers(self.data), "charger_id")
            new_reports = new_reports.select(
                "seq",
                *CONNECTOR_KEYS,
                "updated_at",
                "account_id",
                by_time("updated_at")
            )
            affected_reports = self._near(
                table, new_reports, confirmations, "created_at", -CONFIRMATION_WINDOW
            )
            with cached(new_reports.unionByName(affected_reports)) as reports:
                candidates = self._near(
                    state_table,
                    confirmations,
                    reports,
                    "updated_at",
                    CONFIRMATION_WINDOW,
                )
                matched = asof_join(
                    reports,
                    candidates,
                    ["account_id"],
                    "updated_at",
                    ["created_at", "seq"],
                    "forward",
                )
                match = when(
                    col("match.created_at") <= shift("updated_at", CONFIRMATION_WINDOW),
                    col("match"),
                )
                confirmation_cols = {
                    "vehicle_id": match["vehicle_id"],
                    "confirmed_at": match["created_at"],
                }
                table.upsert(
                    matched.withColumns(confirmation_cols).drop("match"),
                    batch_id,
                    ["seq"],
                )

    def result(self) -> DataFrame:
        return super().result().drop("account_id")

    def _near(
        self,
        table: StoredTable,
        template_df: DataFrame,
        events: DataFrame,
        time_col: str,
        offset: timedelta,
    ) -> DataFrame:
        """Read stored rows for the accounts in ``events``, pruned to partitions within ``offset`` of each event."""
        partition_bounds = array(
            self.layout.by_time(time_col), self.layout.by_time(shift(time_col, offset))
        )
        lookup_keys = events.select(
            "account_id", explode(partition_bounds).alias(HOURS)
        ).distinct()
        stored_df = table.read(get_partition_values(lookup_keys, HOURS), template_df)
        return stored_df.join(
            broadcast_if_small(lookup_keys, row_bytes=24), lookup_keys.columns, "semi"
        ).select(template_df.columns)
