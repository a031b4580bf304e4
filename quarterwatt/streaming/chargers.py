"""Streaming jobs for charger telemetry and user charging preferences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from quarterwatt.functions.charging import FAULTED
from quarterwatt.functions.reducers import last_row_by
from quarterwatt.operators.joins import broadcast_if_small
from quarterwatt.operators.spells import merge_sessions, compute_partial_sessions
from quarterwatt.plans.connectivity import HEARTBEAT_TIMEOUT, get_valid_heartbeats
from quarterwatt.plans.preferences import latest_preference, preference_events
from quarterwatt.plans.statuses import CONNECTOR_KEYS, status_reports
from quarterwatt.session import cached
from quarterwatt.sinks.tables import StoredTable
from quarterwatt.streaming.job import BUCKET, HOURS, StreamJob

SESSION_COLUMN_MAPPING = {
    "started_at": "online_from",
    "ended_at": "online_until",
    "signal_count": "beat_count",
}
# Deduplication key: rows that match on these columns are resends of the same report.
REPORT_KEYS = [*CONNECTOR_KEYS, "status_at", "status"]


class OnlineSpells(StreamJob):
    """Sessionise each charger's heartbeats into online sessions. A late heartbeat may merge two sessions.

    Sessions are partitioned by end time, since a heartbeat cannot affect a session that ended before it. Only sessions
    overlapping the time range of a charger's new heartbeats are merged, and only changed partitions are rewritten.
    """

    partition_by = HOURS

    def stream(self) -> DataFrame:
        return compute_partial_sessions(
            get_valid_heartbeats(self.data),
            "charger_id",
            "recorded_at",
            HEARTBEAT_TIMEOUT,
        )

    def apply(self, batch: DataFrame, batch_id: int, table: StoredTable) -> None:
        with cached(self._as_stored(batch)) as new_df:
            bounds = F.min("online_from").alias("since"), F.max("online_until").alias(
                "to"
            )
            time_ranges = broadcast_if_small(
                new_df.groupBy("charger_id").agg(*bounds), row_bytes=32
            )
            overlaps_batch = (col("online_until") >= col("since")) & (
                col("online_from") <= col("to")
            )

            def read_sessions(partitions: list[str], overlapping: bool) -> DataFrame:
                sessions = table.read(partitions, like=new_df).join(
                    time_ranges, "charger_id", "left"
                )
                return sessions.where(
                    overlaps_batch.eqNullSafe(True) == overlapping
                ).select(new_df.columns)

            min_hour = new_df.select(F.min(self.layout.by_time("online_from"))).first()[
                0
            ]
            old_df = read_sessions(
                [
                    hour
                    for hour in table.partitions
                    if min_hour is not None and int(hour) >= min_hour
                ],
                overlapping=True,
            )
            partial_sessions = old_df.unionByName(new_df).withColumnsRenamed(
                {v: k for k, v in SESSION_COLUMN_MAPPING.items()}
            )
            with cached(
                self._as_stored(
                    merge_sessions(partial_sessions, "charger_id", HEARTBEAT_TIMEOUT)
                )
            ) as merged_df:
                changed_partitions = table.differing_partitions(old_df, merged_df)
                table.replace(
                    changed_partitions,
                    read_sessions(changed_partitions, overlapping=False).unionByName(
                        merged_df
                    ),
                    batch_id,
                )

    def _as_stored(self, sessions: DataFrame) -> DataFrame:
        return sessions.select("*", self.layout.by_time("ended_at")).withColumnsRenamed(
            SESSION_COLUMN_MAPPING
        )


class ConnectorStates(StreamJob):
    """Track each connector's current status, last fault time and duplicate report count."""

    partition_by = BUCKET

    def stream(self) -> DataFrame:
        return status_reports(self.data).withColumnRenamed("event_at", "status_at")

    def apply(self, batch: DataFrame, batch_id: int, table: StoredTable) -> None:
        def deduplicate(df: DataFrame) -> DataFrame:
            return df.groupBy(*REPORT_KEYS, HOURS).agg(
                F.min("first_batch").alias("first_batch")
            )

        dedup_table = self.totals("reports")
        first_batch_col = lit(batch_id).cast("long").alias("first_batch")
        with cached(
            batch.groupBy(*REPORT_KEYS).agg(
                count("*").alias("copies"), F.max("seq").alias("seq")
            )
        ) as reports:
            batch_keys = reports.select(
                *REPORT_KEYS, first_batch_col, self.layout.by_time("status_at")
            )
            dedup_table.merge(batch_keys, batch_id, deduplicate, REPORT_KEYS)
            first_seen = dedup_table.read(dedup_table.last_written)
            is_new = (col("first_batch") == batch_id).cast("long")
            updates = first_seen.join(reports, REPORT_KEYS).withColumns(
                {
                    "last_fault_at": when(col("status") == FAULTED, col("status_at")),
                    "distinct_reports": is_new,
                    "resent_rows": col("copies") - is_new,
                }
            )
            table.merge(self._per_connector(updates), batch_id, self._per_connector)

    def result(self) -> DataFrame:
        return super().result().drop("seq")

    def _per_connector(self, df: DataFrame) -> DataFrame:
        latest = last_row_by(["status_at", "seq"], "status")
        return df.groupBy(*CONNECTOR_KEYS, self.layout.by_device("charger_id")).agg(
            *(latest[name].alias(name) for name in ("status", "status_at", "seq")),
            F.max("last_fault_at").alias("last_fault_at"),
            F.sum("distinct_reports").alias("distinct_reports"),
            F.sum("resent_rows").alias("resent_rows"),
        )


class CurrentPreferences(StreamJob):
    """Track the latest preference per serial ID. State is only one row per key, so it lives in Spark's state store."""

    partition_by = BUCKET
    output_mode = "update"

    def stream(self) -> DataFrame:
        return (
            preference_events(self.data.service_log)
            .groupBy("serial_id")
            .agg(latest_preference().alias("latest"), count("*").alias("event_count"))
            .select(
                "serial_id",
                col("latest.event_at").alias("logged_at"),
                "latest.ready_time",
                "latest.target_soc",
                "event_count",
                self.layout.by_device("serial_id"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int, table: StoredTable) -> None:
        table.upsert(batch, batch_id, ["serial_id"])
