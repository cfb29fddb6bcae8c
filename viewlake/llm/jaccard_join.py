"""Exact similarity self-join of documents by Jaccard distance.

The corpus's neighbourhoods are the initial regions. Each region is recursively partitioned into
Voronoi cells around pivots, replicating documents near a boundary into the adjacent cells. Large
regions are partitioned by Spark; regions that fit in one task are joined locally.

A large, dense cluster of near-duplicates cannot be partitioned this way. Most of it is connected
directly through the pivots, so only block pairs that could still merge components are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)

from viewlake.llm import neighbourhoods
from viewlake.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    run_offsets,
    to_lists,
    rebatch_by_key,
)
from viewlake.llm.metric_space import (
    PIVOTS,
    MAX_SPLIT_PAIR_RATIO,
    SetSpace,
    voronoi_windows,
)
from viewlake.llm.selection import exclude_ids
from viewlake.llm.shingles import Similarity
from viewlake.llm.texts import select_id_and_text
from viewlake.operators.components import connected_components
from viewlake.session import materialize

MAX_REGION_LOAD = 1_000_000

# A document's load on a task is its shingle count plus this fixed overhead.
_LOAD_PER_DOCUMENT = 100
_HUGE_REGION_MIN_BLOCKS = 8
_REPLICATION_CHUNK_SIZE = 64
_MEMBER_COLUMNS = ["region", "doc_id", "shingles"]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    max_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the component's minimum id) for each row.

    A text that is null or has no words has no shingles and forms its own component. Rows with the
    same `doc_id` are one node with the edges of all their texts. Rows with a null id have no edges
    and a null component. Other columns are ignored.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, offsets in similarity.read(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": np.diff(offsets)}
            )

    sizes = select_id_and_text(docs).mapInArrow(
        count_shingles, "doc_id long, n_shingles long"
    )
    return sizes.join(
        _find_duplicate_members(docs, similarity, max_load), "doc_id", "left"
    ).select("doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    max_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Keep the full rows with the minimum id of each cluster from `cluster_near_duplicates`."""
    return exclude_ids(docs, _find_duplicate_members(docs, similarity, max_load))


def find_spanning_edges(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    max_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Return edges (`doc_id`, `other_id`) that span each component of the similarity graph.

    Edges between documents already known to be connected are skipped, so duplicates don't produce
    a quadratic number of pairs. `root` is a document connected to both endpoints, shared by all
    edges of a component within one region. A task holds about `max_load` shingles at a time.
    """

    def join_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "region"):
            regions = pairwise(run_offsets(batch["region"].to_numpy()))
            edges = [
                _join_region(batch[start:end], similarity) for start, end in regions
            ]
            yield pa.record_batch(
                list(np.hstack(edges)), names=["doc_id", "other_id", "root"]
            )

    regions, levels = _partition_into_regions(
        docs, similarity, max_load, skip_connected=True
    )
    edge_dfs = [
        regions.mapInArrow(join_regions, "doc_id long, other_id long, root long"),
        *(level.select("doc_id", explode("linked_pivots"), "root") for level in levels),
    ]
    return reduce(DataFrame.union, edge_dfs).filter("doc_id != other_id")


def find_all_edges(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    max_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Return each edge once, with `doc_id` < `other_id` and their `jaccard` similarity.

    Exact duplicates form a clique; `jaccard_pairs.similarity_join` deduplicates them first. Rows
    with the same id are matched on their most similar texts, and rows with a null id are ignored.
    """

    def join_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "region"):
            for start, end in pairwise(run_offsets(batch["region"].to_numpy())):
                doc_id = batch["doc_id"][start:end].to_numpy()
                space = SetSpace(*from_lists(batch["shingles"][start:end]), similarity)
                for left, right, distance in space.pairs():
                    endpoints = {"doc_id": doc_id[left], "other_id": doc_id[right]}
                    yield pa.record_batch({**endpoints, "distance": distance})

    regions, levels = _partition_into_regions(
        docs, similarity, max_load, skip_connected=False
    )
    pivot_edges = inline(arrays_zip("linked_pivots", "link_distances"))
    edge_dfs = [
        regions.mapInArrow(join_regions, "doc_id long, other_id long, distance double"),
        *(level.select("doc_id", pivot_edges) for level in levels),
    ]
    id_columns = ["doc_id", "other_id"]
    return (
        reduce(DataFrame.union, edge_dfs)
        .filter("doc_id != other_id")
        .groupBy(
            least(*id_columns).alias("doc_id"), greatest(*id_columns).alias("other_id")
        )
        .agg((1 - F.min("distance")).alias("jaccard"))
    )


def _partition_into_regions(
    docs: DataFrame, similarity: Similarity, max_load: int, skip_connected: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the sorted members of task-sized regions and each level's Voronoi assignments.

    Every edge either has a pivot endpoint or lies within one of these regions. With
    `skip_connected`, this is only guaranteed for documents not already connected through pivots.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    small_dfs, large = _build_initial_regions(texts, similarity, max_load)
    levels = []
    while not large.isEmpty():
        assignments = materialize(_assign_voronoi_cells(large, similarity), "voronoi")
        levels.append(assignments)
        split_regions = _filter_effective_splits(assignments)
        unsplit = assignments.join(split_regions, "region", "left_anti").filter(
            "NOT is_pivot"
        )
        if not skip_connected:
            unsplit = unsplit.withColumn("root", lit(None).cast("long"))
        small_dfs.append(_build_block_pairs(unsplit, max_load))
        subregions = (
            assignments.join(split_regions, "region", "left_semi")
            .withColumn("cell", explode("cells"))
            .withColumn("region", xxhash64("region", "cell"))
        )
        small, large = _split_by_load(
            subregions.select(*_MEMBER_COLUMNS, "load"), max_load
        )
        small_dfs.append(small)
    regions = (
        reduce(DataFrame.union, small_dfs)
        .repartition("region")
        .sortWithinPartitions("region")
    )
    return regions, levels


def _find_duplicate_members(
    docs: DataFrame, similarity: Similarity, max_load: int
) -> DataFrame:
    edges = find_spanning_edges(docs, similarity, max_load)
    # Most components lie within one region, so they start out as converged star graphs.
    star_edges = edges.select(
        explode(array("doc_id", "other_id")).alias("doc_id"), "root"
    )
    return connected_components(star_edges, "doc_id", "root").withColumnRenamed(
        "node", "doc_id"
    )


def _join_region(members: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    """Return the endpoints of a region's edges and the minimum id in each edge's component."""
    doc_id = members["doc_id"].to_numpy()
    pairs, component = SetSpace(*from_lists(members["shingles"]), similarity).join()
    min_ids = np.full(len(doc_id), doc_id.max())
    np.minimum.at(min_ids, component, doc_id)
    return np.vstack([doc_id[pairs.T], min_ids[component[pairs[:, 0]]]])


def _build_initial_regions(
    texts: DataFrame, similarity: Similarity, max_load: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the members of small and large neighbourhoods separately.

    Huge neighbourhoods may be connected only by chance or by shared boilerplate, so they are
    partitioned again as long as each pass at least halves their total row count.
    """
    small_dfs = []
    large_dfs = []
    remaining = texts
    prev_count = None
    for seed in count():
        members = neighbourhoods.partition_candidates(remaining, similarity, seed)
        members = members.withColumn("load", size("shingles") + _LOAD_PER_DOCUMENT)
        small, large = _split_by_load(materialize(members, "neighbourhoods"), max_load)
        small_dfs.append(small)
        is_huge = col("blocks") >= _HUGE_REGION_MIN_BLOCKS
        remaining_count = large.filter(is_huge).count()
        if remaining_count == 0 or (
            prev_count is not None and 2 * remaining_count > prev_count
        ):
            return small_dfs, reduce(DataFrame.union, [*large_dfs, large])
        large_dfs.append(large.filter(~is_huge))
        remaining = large.filter(is_huge).select("doc_id", "shingles")
        prev_count = remaining_count


def _split_by_load(members: DataFrame, max_load: int) -> tuple[DataFrame, DataFrame]:
    """Split members into task-sized and oversized regions, the latter with a `blocks` count."""
    blocks = members.groupBy("region").agg(
        ceil(F.sum("load") / max_load).alias("blocks")
    )
    large = materialize(blocks.filter("blocks > 1"), "large-regions")
    return members.join(large, "region", "left_anti").select(
        _MEMBER_COLUMNS
    ), members.join(large, "region")


def _block_id() -> Column:
    return pmod(xxhash64("doc_id"), "blocks")


def _replicate_per_block(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row once per block index below `count_col`, spreading work across tasks."""
    last, start = col(count_col) - 1, col("start")
    chunks = df.withColumn(
        "start", explode(sequence(lit(0), last, lit(_REPLICATION_CHUNK_SIZE)))
    )
    repartitioned = chunks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    block_ids = sequence(start, least(start + _REPLICATION_CHUNK_SIZE - 1, last))
    return repartitioned.withColumn(index_col, explode(block_ids)).drop("start")


def _assign_voronoi_cells(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Add each member's assigned Voronoi `cells` and its `linked_pivots`.

    `root` is the minimum pivot id reachable from a member within its block. Pivots are replicated
    to every block of their region for comparison and are not assigned to any cell.
    """

    def assign_cells(block: pa.Table) -> pa.Table:
        block = block.sort_by("pivot")
        doc_id = block["doc_id"].to_numpy()
        pivots, points = np.split(
            np.arange(len(block)), [len(block) - block["pivot"].null_count]
        )
        space = SetSpace(*from_lists(block["shingles"].combine_chunks()), similarity)
        distances, adjacency = space.compare(pivots, points)
        is_pivot = ((doc_id[pivots, None] == doc_id[points]) & (distances == 0)).any(
            axis=0
        )
        cell_mask = voronoi_windows(distances, similarity.radius) & ~is_pivot
        root = _min_connected_pivots(doc_id[pivots], adjacency)
        edge_offsets = lengths_to_offsets(adjacency.sum(axis=0))

        def collect_per_point(mask: np.ndarray, values: np.ndarray) -> pa.Array:
            return to_lists(
                values[np.nonzero(mask.T)[1]], lengths_to_offsets(mask.sum(axis=0))
            )

        return (
            block.select([*_MEMBER_COLUMNS, "load"])[len(pivots) :]
            .append_column("is_pivot", pa.array(is_pivot))
            .append_column("cells", collect_per_point(cell_mask, pivots))
            .append_column("linked_pivots", collect_per_point(adjacency, doc_id))
            .append_column(
                "link_distances", to_lists(distances.T[adjacency.T], edge_offsets)
            )
            .append_column("root", pa.array(root, mask=~adjacency.any(axis=0)))
        )

    by_hash = Window.partitionBy("region").orderBy(
        xxhash64("region", "doc_id", "shingles")
    )
    pivots = members.withColumn("pivot", row_number().over(by_hash)).filter(
        f"pivot <= {PIVOTS}"
    )
    schema = """region long, doc_id long, shingles array<long>, load int, is_pivot boolean,
        cells array<long>, linked_pivots array<long>, link_distances array<double>, root long"""
    return (
        members.withColumn("block", _block_id())
        .unionByName(
            _replicate_per_block(pivots, "blocks", "block"), allowMissingColumns=True
        )
        .groupBy("region", "block")
        .applyInArrow(assign_cells, schema)
    )


def _min_connected_pivots(pivot_ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum transitively reachable pivot id for each point adjacent to a pivot."""
    reachable = adjacency @ adjacency.T
    for _ in range(PIVOTS.bit_length()):
        reachable = reachable @ reachable
    return np.where(reachable, pivot_ids, pivot_ids.max()).min(axis=1)[
        adjacency.argmax(axis=0)
    ]


def _filter_effective_splits(assignments: DataFrame) -> DataFrame:
    """Return the regions where splitting substantially reduces the number of candidate pairs."""
    pair_count = F.pow(F.count("*"), 2)
    cells = assignments.select("region", explode("cells").alias("cell"))
    cell_pairs = cells.groupBy("region", "cell").agg(pair_count.alias("pairs"))
    limits = assignments.groupBy("region").agg(
        (MAX_SPLIT_PAIR_RATIO * pair_count).alias("allowed")
    )
    totals = (
        cell_pairs.groupBy("region")
        .agg(F.sum("pairs").alias("pairs"))
        .join(limits, "region")
    )
    return materialize(
        totals.filter("pairs < allowed").select("region"), "divided-regions"
    )


def _build_block_pairs(members: DataFrame, max_load: int) -> DataFrame:
    """Create a subregion for each pair of blocks, skipping pairs that share a non-null `root`."""
    grouped = members.withColumn("group", struct("root"))
    groups = grouped.groupBy("region", "group").agg(
        ceil(2 * F.sum("load") / max_load).alias("blocks")
    )
    groups = materialize(groups, "region-groups")
    # A region has at most one group per pivot, plus one for members not adjacent to any pivot.
    other_groups = groups.toDF("region", "other", "other_blocks")
    group_pairs = groups.join(other_groups, "region").filter(
        "group < other OR (group.root IS NULL AND other.root IS NULL)"
    )
    left_blocks = _replicate_per_block(group_pairs, "blocks", "number")
    sides = expr("array((group, number), (other AS group, other_number AS number))")
    block_pairs = (
        _replicate_per_block(left_blocks, "other_blocks", "other_number")
        .filter(sides[0] <= sides[1])
        .withColumn("pair", xxhash64("region", to_json(sides)))
        .select("region", "pair", inline(array_distinct(sides)))
    )
    return (
        grouped.join(groups, ["region", "group"])
        .withColumn("number", _block_id())
        .join(block_pairs, ["region", "group", "number"])
        .select(col("pair").alias("region"), "doc_id", "shingles")
    )
