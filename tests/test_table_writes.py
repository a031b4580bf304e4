"""Memory usage of StoredTable writes must not scale with row count."""

from pyspark.sql.functions import col

from quarterwatt.settings import ROWS_PER_WRITE_TASK
from quarterwatt.sinks.tables import StoredTable
from tests.stages import stages_run


def make_dense_df(spark):
    return spark.range(0, 4000, numPartitions=4).select(
        "id", (col("id") % 2).alias("part")
    )


def test_write_and_publish_do_not_buffer_rows_for_sorting(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "part")
    with stages_run(spark) as stages:
        for position in (1, 2):
            table.replace(["0", "1"], make_dense_df(spark), position, rebalance=False)
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    } == {0}
    assert table.read().count() == 4000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_rewrite_of_small_files_with_many_rows_uses_multiple_tasks(
    spark, tmp_path, setting
):
    setting(ROWS_PER_WRITE_TASK.name, 1500)
    setting("spark.sql.files.minPartitionNum", 8)
    table = StoredTable(spark, str(tmp_path), "part")
    table.replace(["0", "1"], make_dense_df(spark), 1, rebalance=False)
    assert (
        table.read_for_rewriting(
            ["0", "1"], make_dense_df(spark)
        ).rdd.getNumPartitions()
        == 3
    )
