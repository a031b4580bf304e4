"""Compare Spark results with each other and with DuckDB, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterwatt.sources.schemas import ALL_TABLES


def run_sql(statement: str, data_dir: str | Path, **dataframes: DataFrame) -> pa.Table:
    """Run ``statement`` in DuckDB over the tables in ``data_dir`` and the named Spark DataFrames."""
    with duckdb.connect() as connection:
        connection.execute("SET temp_directory = ''")
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{file_pattern}'"
            )
        for name, df in dataframes.items():
            connection.register(name, to_arrow_table(df))
        return pa.table(connection.sql(statement))


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with naive UTC timestamps, matching how the input files store them."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as sorted tuples, with nulls last."""
    table = to_arrow_table(df.select(*columns) if columns else df)
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, comparing floating-point values with a tolerance."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert actual.schema.equals(
        expected.schema
    ), f"\n{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    is_float = {field.name: pa.types.is_floating(field.type) for field in actual.schema}
    sort_keys = [(name, "ascending") for name in sorted(is_float, key=is_float.get)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if is_float[name]:
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\ninstead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )
