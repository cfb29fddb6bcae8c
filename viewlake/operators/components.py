"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm never
increases the edge count and shortens paths geometrically, so long chains converge in few
iterations. Edges are stored as (node, parent) with the parent smaller than the node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from viewlake.session import materialize

# If any node's degree exceeds this, neighbours are salted across buckets to avoid skew.
_HUB_DEGREE = 1000
_SALT_BUCKETS = 1024


def with_group_minimum(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add `minimum`, the smallest `value` among the rows of each non-null `key`.

    Rows are salted by value. Only the per-bucket minima are combined per key and then joined
    back to their buckets, so no rows are replicated and no task processes an entire hot key.
    """
    salted = rows.withColumn("_slice", pmod(xxhash64(value), lit(_SALT_BUCKETS)))
    minima = (
        salted.groupBy(key, "_slice")
        .agg(F.min(value).alias("minimum"))
        .withColumn("minimum", F.min("minimum").over(Window.partitionBy(key)))
    )
    return salted.join(minima, [key, "_slice"]).drop("_slice")


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component.

    Roots themselves get no row. Duplicate edges, reversed edges and self-loops are allowed.
    """
    directed = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    forest = materialize(directed.distinct(), "components")
    while (degrees := _compute_degree_stats(forest)).unsettled:
        with_minimum = (
            with_group_minimum
            if degrees.greatest > _HUB_DEGREE
            else _with_unsalted_minimum
        )
        stars = _small_star(_large_star(forest, with_minimum), with_minimum)
        forest = materialize(stars.distinct(), "components")
    return forest.withColumnRenamed("parent", "root")


def _compute_degree_stats(edges: DataFrame) -> Row:
    """Return the max degree (`greatest`) and count of non-root, non-leaf nodes (`unsettled`)."""
    return (
        edges.select(posexplode(array("parent", "node")).alias("has_parent", "node"))
        .groupBy("node")
        .agg(F.max("has_parent").alias("has_parent"), count("*").alias("degree"))
        .selectExpr(
            "max(degree) greatest", "count_if(has_parent = 1 AND degree > 1) unsettled"
        )
        .first()
    )


def _with_unsalted_minimum(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add `minimum` like `with_group_minimum`, but in one shuffle. Only for small groups."""
    return rows.withColumn("minimum", F.min(value).over(Window.partitionBy(key)))


def _large_star(edges: DataFrame, with_minimum: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    adjacency = edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )
    return (
        with_minimum(adjacency, "centre", "neighbour")
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(centre, minimum) AS parent")
    )


def _small_star(edges: DataFrame, with_minimum: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return with_minimum(edges, "node", "parent").selectExpr(
        "if(parent = minimum, node, parent) AS node", "minimum AS parent"
    )
