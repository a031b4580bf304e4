"""Incrementally update the 15-minute vehicle series from batches of new and late-arriving reports."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quarterwatt.functions.clock import BLOCK, DAY, utc_date
from quarterwatt.incremental.history import (
    WEEK_COLUMN,
    PartialAggregateStore,
    digest_vehicles,
    get_min_date,
)
from quarterwatt.incremental.tails import find_first_affected_block, replace_tails
from quarterwatt.operators.blocks import expand_spans
from quarterwatt.plans import fleet, vehicles
from quarterwatt.session import cached, create_empty_df
from quarterwatt.sinks.tables import StoredTable
from quarterwatt.sources.arrival import require_arrival_order
from quarterwatt.sources.schemas import VEHICLE_EVENT
from quarterwatt.sources.telemetry import Telemetry


class VehicleSeriesStore:
    """Tables under one folder: the ``series`` and the partial aggregates (``tallies``) that late reports merge into.

    Each table tracks its own ``seq`` high-water mark. The dimension tables are assumed not to change.
    """

    def __init__(self, spark: SparkSession, folder: str, telemetry: Telemetry):
        self._tallies = StoredTable(spark, f"{folder}/tallies", "block_date")
        self._digests = StoredTable(spark, f"{folder}/tallies_by_week", WEEK_COLUMN)
        self._series = StoredTable(spark, f"{folder}/series", "block_date")
        self._pairs = fleet.as_recipients(fleet.pairs(telemetry))
        self._most_rows_per_day = self._pairs.table.count() * (DAY // BLOCK)

    @property
    def applied_seq(self) -> int | None:
        """The ``seq`` up to which all reports have been applied to the series, or None before the first batch."""
        return self._series.position

    def read(self) -> DataFrame:
        if self.applied_seq is None:
            return expand_spans(
                self._spans(
                    vehicles.tally_reports(
                        create_empty_df(self._series.spark, VEHICLE_EVENT.schema)
                    )
                )
            )
        return self._series.read().drop("block_date")

    def apply(self, reports: DataFrame) -> None:
        """Apply the next batch in arrival order, skipping reports that were already applied."""
        new_reports, _, max_seq = self._unapplied(reports)
        if max_seq is not None:
            self._add(new_reports, max_seq)

    def catch_up(self, reports: DataFrame, batch_count: int) -> None:
        """Apply pending reports in ``batch_count`` ranges of ``seq``, so an interruption loses at most one batch."""
        backlog, min_seq, max_seq = self._unapplied(reports)
        if max_seq is None:
            return
        boundaries = sorted(
            {
                min_seq + (max_seq + 1 - min_seq) * i // batch_count
                for i in range(batch_count + 1)
            }
        )
        for start, stop in pairwise(boundaries):
            self._add(backlog.where(col("seq").between(start, stop - 1)), stop - 1)

    def _unapplied(
        self, reports: DataFrame
    ) -> tuple[DataFrame, int | None, int | None]:
        """Return the reports after ``applied_seq``, with their minimum and maximum ``seq``."""
        require_arrival_order(reports)
        # A previous run may have been interrupted between the writes to the two tables.
        self._bring_series_up_to_tallies()
        new_reports = (
            reports
            if self.applied_seq is None
            else reports.where(col("seq") > self.applied_seq)
        )
        return new_reports, *new_reports.select(F.min("seq"), F.max("seq")).first()

    def _add(self, reports: DataFrame, max_seq: int) -> None:
        def with_block_date(tallies: DataFrame) -> DataFrame:
            return tallies.withColumn("block_date", utc_date("time_block"))

        def combine(tallies: DataFrame) -> DataFrame:
            # Skip the merge for new partitions, which have no stored aggregates.
            is_stored_day = col("block_date").isin(
                [lit(day).cast("date") for day in self._tallies.partitions]
            )
            latest_change = F.max("changed_at_seq").alias("changed_at_seq")
            merged_df = with_block_date(
                vehicles.merge_tallies(tallies.where(is_stored_day), latest_change)
            )
            return merged_df.unionByName(tallies.where(~is_stored_day))

        changes = vehicles.tally_reports(reports).withColumn(
            "changed_at_seq", lit(max_seq).cast("long")
        )
        self._tallies.merge(with_block_date(changes), max_seq, combine)
        self._bring_series_up_to_tallies()

    def _bring_series_up_to_tallies(self) -> None:
        position = self._tallies.position
        changed_days = self._tallies.last_written
        if position == self._series.position:
            return
        history = PartialAggregateStore(
            self._tallies.partitions, self._tallies.read, _digest_tallies, self._digests
        )
        history.note_changes(changed_days, position)

        history_df = history.exact_since(min(changed_days, default=None))
        is_new = col("changed_at_seq").eqNullSafe(position)
        with cached(
            find_first_affected_block(history_df, ["vehicle_id"], is_new)
        ) as affected_series:
            tallies = history.exact_since(get_min_date(affected_series, "since")).join(
                affected_series, "vehicle_id", "semi"
            )
            spans = self._spans(tallies)
            replace_tails(
                self._series,
                spans,
                affected_series,
                self._pairs.table,
                position,
                self._most_rows_per_day,
            )

    def _spans(self, tallies: DataFrame) -> DataFrame:
        return vehicles.build_pair_spans(
            vehicles.compute_block_values(tallies), self._pairs
        )


def _digest_tallies(stored_tallies: DataFrame) -> DataFrame:
    return digest_vehicles(
        stored_tallies.drop("changed_at_seq", "block_date"), are_merged=True
    )
