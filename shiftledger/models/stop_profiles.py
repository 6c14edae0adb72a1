"""Grouping lines' weeks by their mix of stop causes, so that the same trouble can share a fix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import week_start
from shiftledger.functions.numeric import clip_at_zero
from shiftledger.functions.shifts import shift_columns_from_hour_end
from shiftledger.operators.snapshots import aggregate_snapshots_by_hour
from shiftledger.sources.schemas import STOP_CAUSES
from shiftledger.sources.workspace import checkpoint_dataframe

_PROFILES_PER_TASK = 100_000

_LINE_WEEK_KEY = ["line", "week_start"]
_SHARE_TO_TIMER = {f"share_{cause}": f"time_{cause}" for cause in STOP_CAUSES}


def stop_profiles(line_hours: DataFrame) -> DataFrame:
    """Each cause's share of the stopped time, for every line and week that had any."""
    timers = _SHARE_TO_TIMER.values()
    return (
        aggregate_snapshots_by_hour(line_hours, *timers)
        .withColumn(
            "week_start",
            week_start(shift_columns_from_hour_end("hour_end")["shift_date"]),
        )
        .groupBy(*_LINE_WEEK_KEY)
        .agg(*(F.sum(clip_at_zero(timer)).alias(timer) for timer in timers))
        .withColumn("stopped", sum(F.col(timer) for timer in timers))
        .filter(F.col("stopped") > 0)
        .selectExpr(
            *_LINE_WEEK_KEY,
            *(
                f"{timer} / stopped AS {share}"
                for share, timer in _SHARE_TO_TIMER.items()
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, attempts: int = 3
) -> DataFrame:
    """Add each profile's ``cluster``, by the tightest of several runs of k-means.

    K-means draws its starting points per partition. The profiles are therefore laid out by their
    own keys and number, so that the groups depend neither on the input's files nor on the cluster.
    """
    profiles = checkpoint_dataframe(profiles)
    spread = sum(F.max(share) - F.min(share) for share in _SHARE_TO_TIMER)
    count, differ = profiles.agg(F.count("*"), spread > 0).first()
    if not differ:
        return profiles.withColumn("cluster", F.lit(0))

    points = checkpoint_dataframe(
        profiles.repartition(count // _PROFILES_PER_TASK + 1, *_LINE_WEEK_KEY)
        .sortWithinPartitions(*_LINE_WEEK_KEY)
        .withColumn("features", array_to_vector(F.array(*_SHARE_TO_TIMER)))
    )
    models = [
        KMeans(k=clusters, seed=seed, maxIter=100, predictionCol="cluster").fit(points)
        for seed in range(attempts)
    ]
    tightest = min(
        models, key=lambda model: round(model.summary.trainingCost / count, 9)
    )
    return tightest.transform(points).drop("features")
