"""Build small input tables from plain tuples whose values follow the column order of the declared schemas."""

import gzip
import uuid
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterwatt.sources.schemas import ALL_TABLES
from quarterwatt.sources.telemetry import Telemetry
from tests.comparison import to_arrow_table

BASE_DATE = datetime(2025, 3, 1)


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a naive UTC timestamp on the given day of March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02d} {time_of_day}")


def after(seconds: float) -> datetime:
    return BASE_DATE + timedelta(seconds=seconds)


def make_preference_line(
    logged_at: str, serial: str, ready_time: str, target: object
) -> str:
    """Build a preference log line in the standard format. All log text in these tests is synthetic."""
    return f"[{logged_at}] INFO chid: {serial} Updated eco mode data fetched successfully (string) {ready_time} int32={target}"


def make_log_rows(file_name: str, *lines: str) -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def make_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame, treating naive timestamps as UTC regardless of the session or system time zone."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def make_telemetry(spark: SparkSession, **tables: list[tuple]) -> Telemetry:
    """Create a ``Telemetry`` source from the given tables, leaving all other tables empty."""
    return Telemetry(
        lambda table: make_df(spark, table.schema, tables.get(table.name, []))
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each given table in ``data_dir``, and create any other missing tables as empty."""
    for table in ALL_TABLES:
        table_dir = data_dir / f"{table.name}.parquet"
        if table.name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = to_arrow_table(
                _make_arrow_table(table.schema, tables.get(table.name, []))
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def write_logs(log_dir: Path, service_log: list[tuple]) -> str:
    """Write log table rows to log files, gzip-compressing those whose name ends in .gz."""
    text_by_file = defaultdict(str)
    for file_name, _, line in sorted(service_log):
        text_by_file[file_name] += f"{line}\n"
    log_dir.mkdir(parents=True, exist_ok=True)
    for file_name, text in text_by_file.items():
        (log_dir / file_name).parent.mkdir(exist_ok=True)
        (log_dir / file_name).write_bytes(
            gzip.compress(text.encode()) if file_name.endswith(".gz") else text.encode()
        )
    return str(log_dir)


def _make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
