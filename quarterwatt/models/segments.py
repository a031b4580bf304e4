"""Vehicle segmentation by hourly plug-in profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from quarterwatt.functions.clock import DAY, HOUR, slot_of_day
from quarterwatt.functions.reducers import share_true
from quarterwatt.operators.blocks import expand_spans
from quarterwatt.plans.vehicles import build_primary_pair_spans
from quarterwatt.session import cached, checkpoint
from quarterwatt.sources.telemetry import Telemetry

HOURS = range(DAY // HOUR)
PROFILES_PER_TASK = 50_000
MAX_ATTEMPTS = 20
MAX_ITERATIONS = 1000


def build_plug_profiles(data: Telemetry) -> DataFrame:
    """Build each vehicle's ``profile``, its plugged-in fraction per hour of day. Vehicles missing any hour are dropped."""
    return (
        expand_spans(
            build_primary_pair_spans(data).where(col("is_plugged_in").isNotNull())
        )
        .groupBy("vehicle_id", slot_of_day("time_block", HOUR).alias("hour"))
        .agg(share_true("is_plugged_in").alias("share"))
        .groupBy("vehicle_id")
        .agg(
            sort_array(collect_list(struct("hour", "share")))["share"].alias("profile")
        )
        .where(F.size("profile") == len(HOURS))
    )


def segment_profiles(profiles: DataFrame, segment_count: int = 4) -> DataFrame:
    """Cluster vehicles with k-means. Segments are numbered from 0, ordered by their minimum ``vehicle_id``."""
    profiles = checkpoint(profiles).withColumn("features", array_to_vector("profile"))
    model = _fit(profiles, segment_count)
    if model is None:
        single_segment_cols = {
            "segment": lit(0),
            "segment_size": lit(profiles.count()).cast("long"),
        }
        return profiles.select("vehicle_id").withColumns(
            {**single_segment_cols, "centre_distance": lit(0.0)}
        )

    assignments = model.transform(profiles)
    clusters = assignments.groupBy("prediction").agg(
        F.min("vehicle_id").alias("least_vehicle"),
        count("*").alias("segment_size"),
        array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("centre"),
    )
    sorted_clusters = sort_array(
        collect_list(struct("least_vehicle", "prediction", "segment_size", "centre"))
    )
    segments = clusters.select(
        posexplode(sorted_clusters).alias("segment", "cluster")
    ).select("segment", "cluster.*")

    squared_diffs = zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # At most ``segment_count`` rows are broadcast.
    return assignments.join(broadcast(segments), "prediction").select(
        "vehicle_id", "segment", "segment_size", distance.alias("centre_distance")
    )


def _fit(profiles: DataFrame, segment_count: int) -> KMeansModel | None:
    """Fit a converged k-means model with no empty clusters, or return None for fewer than two distinct profiles."""
    weighted_profiles = profiles.groupBy("profile").agg(count("*").alias("vehicles"))
    distinct_count = weighted_profiles.count()
    k = min(segment_count, distinct_count)
    if k < 2:
        return None

    # Seeded sampling is only reproducible with deterministic partitioning and row order.
    partitioned = weighted_profiles.repartition(
        distinct_count // PROFILES_PER_TASK + 1, "profile"
    ).sortWithinPartitions("profile")
    with cached(
        partitioned.select(array_to_vector("profile").alias("features"), "vehicles")
    ) as points:
        for seed in range(MAX_ATTEMPTS):
            # Retry with random initialization: k-means|| rarely picks two near-identical profiles, which a tiny fleet may need.
            init_mode = "k-means||" if seed == 0 else "random"
            kmeans = KMeans(
                k=k,
                seed=seed,
                initMode=init_mode,
                weightCol="vehicles",
                maxIter=MAX_ITERATIONS,
                tol=1e-7,
            )
            model = kmeans.fit(points)
            if model.summary.numIter >= MAX_ITERATIONS:
                raise RuntimeError(
                    f"The segments were still moving after {MAX_ITERATIONS} iterations"
                )
            if sum(size > 0 for size in model.summary.clusterSizes) == k:
                return model
    raise RuntimeError(f"Found no {k} non-empty segments in {MAX_ATTEMPTS} attempts")
