"""Connected components by alternating star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It converges in a
polylogarithmic number of iterations even for long chains, and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from quarterwatt.files import Folder, StagingFolder
from quarterwatt.operators.joins import look_up
from quarterwatt.session import get_shared_dir


def connected_components(
    input_edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the minimum node ID. These root nodes are omitted."""
    edges = input_edges.select(
        greatest(source_col, target_col).alias("node"),
        least(source_col, target_col).alias("other"),
    )
    edges, folder = _truncate_lineage(
        edges.where(col("node") > col("other")).distinct()
    )
    while not _has_converged(edges):
        previous_folder = folder
        edges, folder = _truncate_lineage(_small_star(_large_star(edges)))
        previous_folder.remove()
    return edges.withColumnRenamed("other", "component")


def _truncate_lineage(edges: DataFrame) -> tuple[DataFrame, StagingFolder]:
    """Truncate the lineage by writing to Parquet in the shared directory and reading it back.

    A checkpoint would inherit the optimizer's size estimate, which every join multiplies. After a dozen iterations
    the estimate has millions of digits, and query planning takes longer than execution.
    """
    spark = edges.sparkSession
    folder = StagingFolder(Folder(spark, get_shared_dir(spark)))
    edges.write.parquet(f"{folder.path}/links")
    return spark.read.schema(edges.schema).parquet(f"{folder.path}/links"), folder


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("other").alias("node"), col("node").alias("other"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Aggregate and join back to avoid skew: a window would send all edges of a high-degree node to one task.
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return look_up(edges, min_neighbours, "other").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    edges_with_min = look_up(edges, _min_neighbours(edges), "node")
    return edges_with_min.select(
        new_source.alias("node"), col("least").alias("other")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.where((col("least") < col("node")) & (col("degree") > 1)).isEmpty()
