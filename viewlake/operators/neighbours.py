"""Exact k-nearest-neighbour search for low-dimensional points, without comparing all pairs.

Space is partitioned into cells with similar point counts. Each point first queries its own cell,
which gives an upper bound on the search radius, and then only the cells within that radius.
Large cells, and large sets of queries routed to a cell, are salted into slices that fit a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from viewlake.operators.latest import top_per_key
from viewlake.session import materialize, register_module_by_value

register_module_by_value(__name__)

_POINTS_PER_CELL = 10_000
_MIN_POINTS_PER_CELL = 64
# These two limit the size of the sample used to choose splits and of the tree sent to every task.
_MAX_CELLS = 16_384
_SAMPLE_PER_CELL = 32
# Within a task, a cell is split further into leaves, each searched one block of queries at a time.
_POINTS_PER_LEAF = 256
_QUERIES_PER_BLOCK = 1024
_CELL_SLICE_KEY = ["cell", "slice"]


class KDTree:
    """A k-d tree that splits at the median of the highest-variance axis, down to `leaf_size`."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.cuts: dict[int, tuple[int, float, int, int]] = {}
        self.members: dict[int, np.ndarray] = {}
        stack = [(0, np.arange(len(points)))]
        num_nodes = 1
        while stack:
            node, rows = stack.pop()
            if (
                len(rows) <= leaf_size
                or not (widths := np.ptp(points[rows], axis=0)).any()
            ):
                self.members[node] = rows
                continue
            axis = int(np.argmax(np.where(widths > 0, points[rows].std(axis=0), -1)))
            values = points[rows, axis]
            split = min(np.median(values), values[values < values.max()].max())
            self.cuts[node] = (axis, float(split), num_nodes, num_nodes + 1)
            stack += [
                (num_nodes, rows[values <= split]),
                (num_nodes + 1, rows[values > split]),
            ]
            num_nodes += 2

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points inside it or within their radius of it."""
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, rows, sq_offsets = stack.pop()
            if node not in self.cuts:
                yield node, rows
                continue
            axis, split, left, right = self.cuts[node]
            offsets = points[rows, axis] - split
            for child, outside in ((left, offsets > 0), (right, offsets <= 0)):
                child_sq_offsets = sq_offsets.copy()
                child_sq_offsets[outside, axis] = offsets[outside] ** 2
                in_range = ~outside | (child_sq_offsets.sum(axis=1) < radii[rows] ** 2)
                if in_range.any():
                    stack.append((child, rows[in_range], child_sq_offsets[in_range]))


def nearest_neighbours(
    points: DataFrame, k: int, slice_size: int = 4 * _POINTS_PER_CELL
) -> DataFrame:
    """Return the `k` nearest neighbours of each `point` as rows of `id`, `neighbour`, `distance`.

    Points are equal-length arrays of doubles and must be distinct, as no split separates
    duplicates. Each task handles at most about `slice_size` points of a cell and as many queries.
    """
    points = materialize(points.select("id", "point"), "points")
    cell_tree = _build_cell_tree(points)
    id_type = points.schema["id"].dataType.simpleString()
    query_schema = (
        f"id {id_type}, point array<double>, radius double, cell bigint, slice bigint"
    )
    result_schema = (
        f"{query_schema}, neighbour array<{id_type}>, distance array<double>"
    )

    def route_to_cells(queries: DataFrame) -> DataFrame:
        routed_schema = f"{queries.schema.toDDL()}, cell bigint"
        return queries.mapInArrow(
            lambda batches: _route_queries(cell_tree, batches), routed_schema
        )

    def count_salt_buckets(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        bucket_counts = df.groupBy(*keys).agg(ceil(count("*") / slice_size).alias(name))
        return materialize(bucket_counts, name)

    def search(queries: pa.Table, cell: pa.Table) -> pa.Table:
        return _search_cell(
            queries.select(["id", "point", "radius", *_CELL_SLICE_KEY]), cell, k
        )

    cell_assignments = route_to_cells(points.withColumn("radius", lit(0.0)))
    slice_counts = count_salt_buckets(cell_assignments, ["cell"], "slices")
    local_results = materialize(
        cell_assignments.join(slice_counts, "cell")
        .withColumns({"slice": _hash_salt("slices"), "radius": lit(math.inf)})
        .groupBy(*_CELL_SLICE_KEY)
        .applyInArrow(lambda cell: search(cell, cell), result_schema),
        "neighbours",
    )
    radius = coalesce(get("distance", k - 1), lit(math.inf)).alias("radius")
    remote_queries = (
        route_to_cells(
            local_results.select(
                "id", "point", radius, struct(*_CELL_SLICE_KEY).alias("home")
            )
        )
        .join(slice_counts, "cell")
        .withColumn("slice", _explode_salts("slices"))
        .filter(struct(*_CELL_SLICE_KEY) != col("home"))
    )
    query_bucket_counts = count_salt_buckets(remote_queries, _CELL_SLICE_KEY, "turns")
    target_points = local_results.select("id", "point", *_CELL_SLICE_KEY).join(
        query_bucket_counts, _CELL_SLICE_KEY
    )
    remote_results = (
        remote_queries.join(query_bucket_counts, _CELL_SLICE_KEY)
        .select(
            "id", "point", "radius", *_CELL_SLICE_KEY, _hash_salt("turns").alias("turn")
        )
        .groupBy(*_CELL_SLICE_KEY, "turn")
        .cogroup(
            target_points.withColumn("turn", _explode_salts("turns")).groupBy(
                *_CELL_SLICE_KEY, "turn"
            )
        )
        .applyInArrow(search, result_schema)
    )
    candidates = local_results.union(remote_results).select(
        "id", inline(arrays_zip("neighbour", "distance"))
    )
    return top_per_key(candidates, ["id"], ["distance", "neighbour"], k).drop("rank")


def _hash_salt(num_buckets_col: str) -> Column:
    return pmod(xxhash64("id"), num_buckets_col)


def _explode_salts(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0), col(num_buckets_col) - 1))


def _build_cell_tree(points: DataFrame) -> KDTree:
    """Build the cell tree from a sample. Sampling affects only load balance, not the result."""
    num_points = points.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_cells = max(
        num_points // _POINTS_PER_CELL,
        min(parallelism, num_points // _MIN_POINTS_PER_CELL),
        1,
    )
    sample_size = min(num_cells, _MAX_CELLS) * _SAMPLE_PER_CELL
    sample = (
        points.select("point")
        .sample(min(1.0, sample_size / max(num_points, 1)), seed=0)
        .toArrow()
    )
    cell_tree = KDTree(_coordinates(sample), 3 * _SAMPLE_PER_CELL // 2)
    cell_tree.members.clear()
    return cell_tree


def _coordinates(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["point"]).to_numpy()
    return values.reshape(len(rows), -1 if len(rows) else 0)


def _route_queries(
    cell_tree: KDTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to the cells within its radius."""
    for batch in filter(len, batches):
        matches = list(
            cell_tree.within(_coordinates(batch), batch["radius"].to_numpy())
        )
        rows = np.concatenate([rows for _, rows in matches])
        cell_ids = np.concatenate([np.full(len(rows), cell) for cell, rows in matches])
        yield batch.take(rows).append_column("cell", pa.array(cell_ids))


def _search_cell(queries: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Append each query's `k` nearest neighbours in the cell that lie within its radius."""
    rows, distances = _find_nearest_within_radius(
        _coordinates(queries), queries["radius"].to_numpy(), _coordinates(cell), k
    )
    found = rows >= 0
    offsets = pa.array(np.append(0, found.sum(axis=1).cumsum()), pa.int32())
    neighbours = cell["id"].combine_chunks().take(rows[found])
    return queries.append_column(
        "neighbour", pa.ListArray.from_arrays(offsets, neighbours)
    ).append_column("distance", pa.ListArray.from_arrays(offsets, distances[found]))


def _find_nearest_within_radius(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's neighbour rows in `points` (-1 if none) and distances, nearest first."""
    best_rows = np.full((len(queries), k), -1)
    best_distances = np.repeat(radii[:, None], k, axis=1)
    if not len(queries) or not len(points):
        return best_rows, best_distances
    tree = KDTree(points, _POINTS_PER_LEAF)

    def search_leaf(leaf: int, query_rows: np.ndarray) -> None:
        leaf_rows = tree.members[leaf]
        for start in range(0, len(query_rows), _QUERIES_PER_BLOCK):
            block = query_rows[start : start + _QUERIES_PER_BLOCK]
            # Fetch one extra candidate, since the query may match itself.
            candidates = leaf_rows[
                _brute_force_knn(queries[block], points[leaf_rows], k + 1)
            ]
            distances = np.linalg.norm(
                queries[block, None] - points[candidates], axis=2
            )
            distances[distances == 0] = np.inf
            distances = np.hstack([best_distances[block], distances])
            rows = np.hstack([best_rows[block], candidates])
            order = np.argsort(distances, axis=1, kind="stable")[:, :k]
            best_distances[block] = np.take_along_axis(distances, order, axis=1)
            best_rows[block] = np.take_along_axis(rows, order, axis=1)

    containing_leaf = np.empty(len(queries), dtype=int)
    for leaf, query_rows in tree.within(queries, np.zeros(len(queries))):
        containing_leaf[query_rows] = leaf
        search_leaf(leaf, query_rows)
    # The radii are a view of `best_distances`, so they shrink as closer points are found.
    for leaf, query_rows in tree.within(queries, best_distances[:, -1]):
        search_leaf(leaf, query_rows[containing_leaf[query_rows] != leaf])
    return best_rows, best_distances


def _brute_force_knn(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of each query's `k` nearest points, using one matrix product."""
    # Move the origin to one of the points to preserve precision when points are close together.
    queries = queries - points[0]
    points = points - points[0]
    scores = (points**2).sum(axis=1) - 2 * queries @ points.T
    k = min(k, len(points))
    return np.argpartition(scores, k - 1, axis=1)[:, :k]
