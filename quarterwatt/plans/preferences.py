"""The preference series: users' requested ready time and target state of charge. The logs are the only source."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count_if, explode, get, when

from quarterwatt.functions.log_fields import (
    has_preference_marker,
    log_time,
    preference_fields,
)
from quarterwatt.functions.reducers import last_row_by
from quarterwatt.operators.blocks import (
    align_series,
    expand_spans,
    reduce_blocks,
    to_spans,
)
from quarterwatt.plans import fleet
from quarterwatt.plans.vehicles import build_vehicle_blocks
from quarterwatt.session import checkpoint
from quarterwatt.sources.log_folder import ARCHIVE_SUFFIX, read_log_folder
from quarterwatt.sources.telemetry import Telemetry

logger = logging.getLogger(__name__)

PREFERENCE_COLUMNS = ("ready_time", "target_soc")
EVENT_COLUMNS = ("event_at", "serial_id", *PREFERENCE_COLUMNS)
# Log timestamps have one-second precision. Break ties by file name, then line number, keeping the last.
EVENT_ORDER = ("event_at", "file_name", "line_no")


def is_archive(file_name_col: str = "file_name") -> Column:
    """Check whether a file is a log archive: a gzip file at the top level of the log folder."""
    return col(file_name_col).endswith(ARCHIVE_SUFFIX) & ~col(file_name_col).contains(
        "/"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines, adding ``EVENT_COLUMNS`` and a ``verdict``: other, unmatched, bad_date or event."""
    # Wrapping the fields in explode stops the optimizer from re-evaluating the regex for each reference.
    fields = explode(
        array(when(has_preference_marker("log_line"), preference_fields("log_line")))
    )
    raw_timestamp, serial_id, ready_time, raw_target_soc = (
        get("_fields", i) for i in range(4)
    )
    parse_status = (
        when(raw_timestamp.isNull(), "other")
        .when(raw_timestamp == "", "unmatched")
        .when(col("event_at").isNull(), "bad_date")
        .otherwise("event")
    )
    parsed_cols = {
        "logged_text": raw_timestamp,
        "event_at": log_time(raw_timestamp),
        "serial_id": serial_id,
        "ready_time": ready_time,
        "target_soc": raw_target_soc.try_cast("int"),
    }
    return (
        lines.withColumn("_fields", fields)
        .withColumns(parsed_cols)
        .withColumn("verdict", parse_status)
        .drop("_fields")
    )


def preference_events(lines: DataFrame) -> DataFrame:
    """Return one row per log line that contains a preference. Values are kept as logged, even if out of range."""
    return _select_valid_events(_parse_preference_lines(lines))


def read_preferences(
    spark: SparkSession, log_folder: str, archives: Sequence[str] | None = None
) -> DataFrame:
    """Eagerly read preference events from ``archives`` (default: all) in one pass and log skipped line counts."""
    # Gzip is not splittable, so one task reads each archive. Repartition to parse the preference lines in parallel.
    lines = read_log_folder(spark, log_folder, archives).repartition(
        "file_name", "line_no"
    )
    parsed_df = checkpoint(_parse_preference_lines(lines))
    has_bad_date = col("verdict") == "bad_date"
    unmatched_count, bad_date_count, bad_date_example = parsed_df.select(
        count_if(col("verdict") == "unmatched"),
        count_if(has_bad_date),
        F.min(when(has_bad_date, concat_ws(" in ", "logged_text", "file_name"))),
    ).first()
    if unmatched_count:
        logger.info("Skipped %d preference lines of an unknown form", unmatched_count)
    if bad_date_count:
        logger.warning(
            "Skipped %d preference lines with an invalid date, such as %s",
            bad_date_count,
            bad_date_example,
        )
    return _select_valid_events(parsed_df)


def latest_preference() -> Column:
    """Return an aggregate expression for the latest event, as a struct of its sort and preference columns."""
    return last_row_by(EVENT_ORDER, *PREFERENCE_COLUMNS)


def latest_per_block(events: DataFrame) -> DataFrame:
    """Keep the latest event per serial and block. This operation is idempotent."""
    latest_df = reduce_blocks(
        events, ["serial_id"], "event_at", {"latest": latest_preference()}
    )
    return latest_df.select("serial_id", "time_block", "latest.*")


def build_preference_blocks(events: DataFrame) -> DataFrame:
    """Return one row per serial and block with a logged preference. An update applies to its entire block."""
    return latest_per_block(events).select(
        "serial_id",
        "time_block",
        col("event_at").alias("logged_at"),
        *PREFERENCE_COLUMNS
    )


def build_preference_series(data: Telemetry) -> DataFrame:
    """Return one row per serial and block, forward-filled from the serial's first logged preference to its last."""
    blocks_df = build_preference_blocks(preference_events(data.service_log)).drop(
        "logged_at"
    )
    return expand_spans(to_spans(blocks_df, ["serial_id"]))


def build_vehicle_spans_with_preference(
    data: Telemetry, pairs_df: DataFrame
) -> DataFrame:
    """As-of join the vehicle spans of ``pairs_df`` to the latest preference, with no lookback limit."""
    recipients = fleet.as_recipients(pairs_df)
    preferences_df = recipients.receive(
        build_preference_blocks(preference_events(data.service_log)),
        "serial_id",
        fleet.PAIR_KEYS,
    )
    return align_series(
        recipients.receive(build_vehicle_blocks(data), "vehicle_id"),
        [preferences_df],
        fleet.PAIR_KEYS,
    )


def get_effective_preferences(data: Telemetry) -> DataFrame:
    """Return the effective preference and its log timestamp for each block of the vehicle series."""
    spans_df = build_vehicle_spans_with_preference(data, fleet.pairs(data))
    return expand_spans(spans_df).select(
        *fleet.PAIR_KEYS, "time_block", "logged_at", *PREFERENCE_COLUMNS
    )


def _parse_preference_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(
        lines.where(is_archive() & has_preference_marker("log_line"))
    ).drop("log_line")


def _select_valid_events(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col("event_at").isNotNull()).select(
        *EVENT_COLUMNS, "file_name", "line_no"
    )
