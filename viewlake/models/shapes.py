"""Retention curve models: exponential decay fitting, shape clustering and similarity search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    expr,
    forall,
    get,
    lit,
    log,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    sort_array,
    sqrt,
    struct,
)

from viewlake.analytics.retention import with_start_views
from viewlake.functions.curves import retention_at
from viewlake.layers.silver import explode_curves
from viewlake.operators.latest import top_per_key
from viewlake.operators.neighbours import nearest_neighbours
from viewlake.operators.ranks import with_tile
from viewlake.session import materialize

SHAPE_STEPS = 10
# Squared distances up to this value are treated as floating-point error in a mean.
_DISTANCE_EPSILON = 1e-20

Centres = Sequence[Sequence[float]]


def fit_exponential_decay(curves: DataFrame) -> DataFrame:
    """Fit `views = fitted_start * exp(-decay_per_second * second)` to each current curve.

    Uses log-linear least squares over the seconds that have views. Flat curves and curves with
    fewer than three such seconds are excluded.
    """
    views = col("engagement_count")
    second = col("engagement_idx")
    return (
        explode_curves(curves)
        .filter(views > 0)
        .withColumn("level", log(views))
        .groupBy("media_id")
        .agg(
            count("*").alias("points"),
            (-regr_slope("level", second)).alias("decay_per_second"),
            exp(regr_intercept("level", second)).alias("fitted_start"),
            regr_r2("level", second).alias("r_squared"),
            (F.min(views) < F.max(views)).alias("varies"),
        )
        .filter("points >= 3 AND varies")
        .drop("varies")
    )


def curve_shapes(curves: DataFrame) -> DataFrame:
    """Return each media's `shape` (retention at every 10% step), dropping shapes with nulls."""
    steps = [
        retention_at("engagement_data", n + 1, SHAPE_STEPS) for n in range(SHAPE_STEPS)
    ]
    shapes = with_start_views(curves).select("media_id", array(*steps).alias("shape"))
    return shapes.filter(forall("shape", lambda retention: retention.isNotNull()))


def find_similar_media(curves: DataFrame, k: int = 5) -> DataFrame:
    """Find each media's `k` nearest neighbours by Euclidean distance between shapes.

    The search runs over distinct shapes. Media with the same shape are interchangeable as
    neighbours, so keeping `k + 1` per shape is enough for a complete and exact result.
    """
    shapes = materialize(curve_shapes(curves), "shapes")
    distinct_shapes = materialize(
        top_per_key(shapes, ["shape"], ["media_id"], k + 1)
        .groupBy("shape")
        .agg(F.min("media_id").alias("id"), collect_list("media_id").alias("media")),
        "distinct-shapes",
    )
    neighbours = nearest_neighbours(
        distinct_shapes.withColumnRenamed("shape", "point"), k
    ).unionByName(distinct_shapes.selectExpr("id", "id AS neighbour", "0D AS distance"))
    candidates = (
        neighbours.join(
            distinct_shapes.selectExpr("id AS neighbour", "media"), "neighbour"
        )
        .select("id", "distance", explode("media").alias("similar_media_id"))
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("distance", "similar_media_id"))).alias(
                "list"
            )
        )
        .join(distinct_shapes, "id")
        .select("shape", F.slice("list", 1, k + 1).alias("shortlist"))
    )
    other_media = F.filter(
        "shortlist", lambda entry: entry["similar_media_id"] != col("media_id")
    )
    return (
        shapes.join(candidates, "shape")
        .select(
            "media_id", posexplode(F.slice(other_media, 1, k)).alias("pos", "entry")
        )
        .selectExpr(
            "media_id", "pos + 1 AS rank", "entry.similar_media_id", "entry.distance"
        )
    )


def cluster_shapes(
    curves: DataFrame,
    num_clusters: int = 5,
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """Cluster shapes with k-means, adding `cluster` and the `distance` to the cluster mean.

    Centres are initialised from equal-sized buckets of overall retention, so the result is
    deterministic and never worse than that baseline; MLlib's KMeans accepts no initial centres.
    Converges when the fraction of media that would be reassigned is at most `tolerance`, and
    raises RuntimeError if that takes more than `max_passes`. Each pass is one aggregation.
    """
    shapes = materialize(curve_shapes(curves), "shapes")
    total_retention = aggregate(
        "shape", lit(0.0), lambda acc, retention: acc + retention
    )
    bucketed = with_tile(
        shapes.withColumn("level", total_retention), ["level", "media_id"], num_clusters
    )
    means = [row.mean for row in _summarize_clusters(bucketed, col("tile"), lit(False))]
    if not means:
        return shapes.selectExpr("*", "0 AS cluster", "0D AS distance")

    # When `centres` is set, `means` holds the mean of the shapes assigned to each centre.
    centres = None
    for _ in range(max_passes):
        assignment = _nearest_centre(means)
        is_reassigned = assignment != _nearest_centre(centres) if centres else lit(True)
        stats = _summarize_clusters(shapes, assignment, is_reassigned)
        if sum(row.moved for row in stats) <= tolerance * sum(
            row.size for row in stats
        ):
            break
        centres, means = [means[row.cluster] for row in stats], [
            row.mean for row in stats
        ]
        if len(stats) < num_clusters and (new_centre := _farthest_shape(shapes, means)):
            centres, means = None, [*means, new_centre]
    else:
        raise RuntimeError(f"the shape clusters still moved after {max_passes} passes")
    return shapes.withColumn("cluster", _nearest_centre(centres or means)).withColumn(
        "distance", sqrt(get(_squared_distances(means), "cluster"))
    )


def _squared_distances(centres: Centres) -> Column:
    """Return an array column of the squared distances from `shape` to each centre."""
    distance_exprs = (
        " + ".join(
            f"pow(shape[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centre)
        )
        for centre in centres
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centre(centres: Centres) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _summarize_clusters(
    shapes: DataFrame, cluster: Column, is_reassigned: Column
) -> list[Row]:
    """Collect each non-empty cluster's size, reassignment count and mean, sorted by cluster."""
    mean = array(*(avg(col("shape")[axis]) for axis in range(SHAPE_STEPS)))
    stats = (
        shapes.select("shape", cluster.alias("cluster"), is_reassigned.alias("moves"))
        .groupBy("cluster")
        .agg(
            count("*").alias("size"),
            count_if("moves").alias("moved"),
            mean.alias("mean"),
        )
    )
    return sorted(stats.collect())


def _farthest_shape(shapes: DataFrame, centres: Centres) -> list[float] | None:
    """Return the farthest shape to reseed an empty cluster, or None if all match a centre."""
    min_sq_distance = array_min(_squared_distances(centres))
    farthest = (
        shapes.filter(min_sq_distance > _DISTANCE_EPSILON)
        .orderBy(min_sq_distance.desc(), "media_id")
        .head(1)
    )
    return farthest[0].shape if farthest else None
