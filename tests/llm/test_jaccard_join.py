import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from viewlake.llm import queries
from viewlake.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_spanning_edges,
)
from viewlake.llm.jaccard_pairs import similarity_join
from viewlake.llm.metric_space import SetSpace, voronoi_windows
from viewlake.llm.neighbourhoods import compute_signatures
from viewlake.llm.shingles import Similarity


def shingle_set(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size, 0) + 1) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_edges(records, similarity):
    sets = [(doc_id, shingle_set(text, similarity.words)) for doc_id, text in records]
    return {
        (left, right)
        for (left, a), (right, b) in combinations(sets, 2)
        if (overlap := len(a & b)) and 100 * overlap >= similarity.percent * len(a | b)
    }


def components(doc_ids, edges):
    groups = {doc_id: {doc_id} for doc_id in doc_ids}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def brute_force_groups(records, similarity):
    component_ids = components(dict(records), brute_force_edges(records, similarity))
    return sorted(
        (doc_id, len(shingle_set(text, similarity.words)), component_ids[doc_id])
        for doc_id, text in records
    )


def make_edge_case_texts():
    """Build a near-duplicate chain, variants of one text, exact duplicates and dissimilar texts."""
    chain_words = generate_text(1, 700).split()
    base_text = generate_text(2, 150)
    return [
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 600, 3)),
        *(replace_random_words(base_text, seed, seed % 7) for seed in range(120)),
        *[generate_text(3, 40)] * 40,
        *(
            f"{generate_text(4, 60)} {generate_text(seed, 25)}"
            for seed in range(10, 50)
        ),
    ]


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 30)]
)
def test_similar_sets_share_a_signature(similarity):
    rng, texts = random.Random(0), []
    for size in [*range(1, 120), 400, 1000]:
        words = generate_text(size, size).split()
        max_added = size * (100 - similarity.percent) // similarity.percent
        for n_added in (0, max_added - 1, max_added):
            texts.append(" ".join(words + [f"w{size}-{n}" for n in range(n_added)]))
    rng.shuffle(texts)
    shingles, offsets = similarity.sets_of(pa.array(texts))
    edges = brute_force_edges(list(enumerate(texts)), similarity)
    for seed in range(10):
        row_ids, signatures = compute_signatures(
            shingles, offsets, shingles % 3 == 0, similarity, seed
        )
        signature_sets = [
            set(signatures[row_ids == i].tolist()) for i in range(len(texts))
        ]
        assert not any(
            signature_sets[left].isdisjoint(signature_sets[right])
            for left, right in edges
        )


def test_similar_sets_share_a_voronoi_window():
    similarity = Similarity(3, 90)
    texts = make_edge_case_texts()
    space = SetSpace(*similarity.sets_of(pa.array(texts)), similarity)
    distances, _ = space.compare(np.arange(0, len(texts), 25), np.arange(len(texts)))
    windows = voronoi_windows(distances, similarity.radius)
    edges = brute_force_edges(list(enumerate(texts)), similarity)
    assert all((windows[:, left] & windows[:, right]).any() for left, right in edges)
    assert windows.sum(axis=1).max() < len(texts) / 2
    actual_edges = {tuple(sorted(edge)) for edge in space.join()[0].tolist()}
    assert actual_edges <= edges
    assert components(range(len(texts)), actual_edges) == components(
        range(len(texts)), edges
    )


@pytest.mark.parametrize(
    "similarity, max_load", [(Similarity(3, 90), 4000), (Similarity(5, 80), 1_000_000)]
)
def test_clustering_matches_brute_force(spark, similarity, max_load):
    long_text = generate_text(9, 20_000)
    texts = [
        *make_edge_case_texts(),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one  TWO",
        long_text,
        replace_random_words(long_text, 1, 50),
    ]
    random.Random(5).shuffle(texts)
    records = [(3 * i - 50, text) for i, text in enumerate(texts)]
    docs = make_documents_df(
        spark, records, clashing=["region", "shingles", "root", "component_id"]
    )
    assert rows(
        cluster_near_duplicates(docs, similarity, max_load)
    ) == brute_force_groups(records, similarity)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    records = [(size, " ".join(words[:size])) for size in (12, 11, 9)]
    assert rows(
        cluster_near_duplicates(make_documents_df(spark, records), Similarity(3, 90))
    ) == [
        (9, 7, 9),
        (11, 9, 11),
        (12, 10, 11),
    ]


def test_large_duplicate_cluster_avoids_pair_explosion(spark):
    docs = make_documents_df(
        spark, [(doc_id, generate_text(1, 30)) for doc_id in range(1500)]
    )
    edges = rows(find_spanning_edges(docs, max_load=20_000), "doc_id", "other_id")
    assert len(edges) < 20 * 1500
    assert set(components(range(1500), edges).values()) == {0}


def test_deduplication_handles_null_ids_duplicate_rows_and_empty_input(spark):
    text = generate_text(1, 30)
    docs = make_documents_df(
        spark, [(None, text), (4, text), (4, text), (7, text), (8, None)], ["root"]
    )
    assert rows(cluster_near_duplicates(docs), "doc_id", "component_id") == [
        (None, None),
        (4, 4),
        (4, 4),
        (7, 4),
        (8, 8),
    ]
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and rows(deduped, "doc_id") == [
        (None,),
        (4,),
        (4,),
        (8,),
    ]
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "similarity, max_load", [(Similarity(3, 90), 8000), (Similarity(5, 80), 1_000_000)]
)
def test_similarity_join_classes_and_pairs_cover_all_edges(spark, similarity, max_load):
    texts = [
        *make_edge_case_texts(),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        *[generate_text(2, 150)] * 5,
    ]
    random.Random(6).shuffle(texts)
    records = list(enumerate(texts))
    docs = make_documents_df(
        spark, records, clashing=["class_id", "fingerprint", "jaccard"]
    )
    joined = similarity_join(docs, similarity, max_load)

    sets = [shingle_set(text, similarity.words) for text in texts]
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    edges = brute_force_edges(records, similarity)
    assert rows(joined.pairs) == [
        (a, b, pytest.approx(len(sets[a] & sets[b]) / len(sets[a] | sets[b])))
        for a, b in sorted(edges)
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    assert rows(joined.link_counts()) == [
        (n, class_ids[n], degrees[n]) for n in range(len(texts))
    ]


def test_similarity_join_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    records = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, text_a),
        (3, text_b),
    ]
    joined = similarity_join(
        make_documents_df(spark, [*records, (4, text_a), (5, None), (6, "")])
    )
    assert rows(joined.pairs) == [(1, 2, 1.0), (1, 3, 1.0)]
    assert rows(joined.link_counts()) == [
        (1, 1, 3),
        (2, 2, 2),
        (3, 3, 1),
        (4, 2, 2),
        (5, 5, 0),
        (6, 6, 0),
    ]
    assert similarity_join(make_documents_df(spark, [])).link_counts().isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_groups(
        read_table_rows(data_dir, "documents", "doc_id", "text"), Similarity(3, 90)
    )
    assert rows(queries.jaccard_components(spark, data_dir)) == expected
