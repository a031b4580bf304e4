import pytest

from quarterwatt.quality.queries import audit_log_archive, quarantine_source_rows
from quarterwatt.sources.schemas import EVENT_TABLES
from quarterwatt.sources.telemetry import read_telemetry
from tests.comparison import collect_sorted_rows


def test_invalid_rows_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    summary = collect_sorted_rows(
        quarantine_source_rows(spark, odd_dir, str(tmp_path)),
        "table_name",
        "verdict",
        "row_count",
    )
    for table in EVENT_TABLES:
        source_df = read_telemetry(spark, odd_dir).table(table)
        quarantined_df = spark.read.parquet(str(tmp_path / table.name))
        counts = {
            verdict: count for name, verdict, count in summary if name == table.name
        }
        assert sum(counts.values()) == source_df.count()
        assert (
            dict(collect_sorted_rows(quarantined_df.groupBy("verdict").count()))
            | {"usable": counts["usable"]}
            == counts
        )
        assert quarantined_df.drop("verdict").exceptAll(source_df).isEmpty()


def test_rejected_preference_lines_are_quarantined_with_reason(
    spark, odd_dir, tmp_path
):
    audit_df = audit_log_archive(spark, odd_dir, str(tmp_path / "lines"))
    [(bad_date_count, unmatched_count)] = collect_sorted_rows(
        audit_df.groupBy().sum("bad_date_lines", "unmatched_lines")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "lines"))
    assert collect_sorted_rows(quarantined_df.groupBy("reason").count()) == [
        ("bad_date", bad_date_count),
        ("unmatched", unmatched_count),
    ]
    assert (
        quarantined_df.drop("reason")
        .exceptAll(read_telemetry(spark, odd_dir).service_log)
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "table"), [(quarantine_source_rows, "heartbeat"), (audit_log_archive, ".")]
)
def test_rerun_overwrites_only_own_output(spark, odd_dir, tmp_path, job, table):
    def run_and_collect() -> list[tuple]:
        job(spark, odd_dir, str(tmp_path))
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / table)))

    assert run_and_collect() == run_and_collect()
    spark.range(3).write.parquet(str(tmp_path / table), mode="overwrite")
    with pytest.raises(FileExistsError):
        run_and_collect()
