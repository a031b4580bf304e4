"""Check the reports that can be expressed in plain SQL against their reference queries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarterwatt.llm import queries, sql
from tests.builders import write_tables
from tests.comparison import run_sql
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
)

SQL_BY_QUERY = {
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.quality_verdicts: sql.QUALITY_VERDICTS,
    queries.benchmark_leaks: sql.BENCHMARK_LEAKS,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows_with_footer = [
        (
            20 + n,
            f"{generate_text(20 + n, 30 * n)}\n Page {n}\t{generate_text(19, 55)}",
            None,
            "shop",
        )
        for n in range(5)
    ]
    pq.write_table(
        table([*make_edge_case_rows(), *rows_with_footer, rows_with_footer[2]]),
        data_dir / "documents.parquet",
    )
    items = {
        "item_id": [1, 2, None, 3],
        "text": [generate_text(2, 20), generate_text(2, 20), generate_text(4, 8), None],
    }
    pq.write_table(pa.table(items), data_dir / "benchmark.parquet")
    return write_tables(data_dir)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    input_dfs = {
        name: queries.read_table(spark, data_dir, name)
        for name in ("documents", "benchmark")
    }
    report = query(spark, data_dir)
    expected = run_sql(SQL_BY_QUERY[query], data_dir, **input_dfs)
    assert report.columns == expected.column_names
    assert to_sorted_tuples(report) == to_sorted_tuples(
        row.values() for row in expected.to_pylist()
    )
