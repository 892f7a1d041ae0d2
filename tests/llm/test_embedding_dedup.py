from collections import Counter

import numpy as np
import pytest

from plantlytics.llm.embedding_dedup import (
    GridConfig,
    find_candidate_block_pairs,
    cluster_embeddings,
    build_ordered_blocks,
    compute_principal_axes,
)
from plantlytics.llm.queries import embedding_components, read_corpus
from tests.llm.corpus import (
    preserves_passthrough_columns,
    connected_component_ids,
    collect_multiset,
    with_clashing_columns,
)
from tests.support import get_sample_data_dir

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def brute_force(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.95
    np.fill_diagonal(adjacency, False)
    labels = connected_component_ids(len(vectors), zip(*np.nonzero(np.triu(adjacency))))
    return Counter(
        (n, adjacency[n].sum(), label, n == label) for n, label in enumerate(labels)
    )


def make_edge_case_vectors():
    """Generate random vectors, a dense cluster, a chain, and exact and scaled duplicates."""
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(500, 16)) * 0.75 ** np.arange(16)
    cluster = scattered[0] + rng.normal(size=(250, 16)) * 0.02
    angles = np.arange(9)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(16)[14] + np.sin(angles) * np.eye(16)[15]
    return rng.permutation(
        np.vstack([scattered, cluster, chain, cluster[:40], 3 * scattered[:20]])
    )


@pytest.mark.parametrize(
    "grid",
    [
        GridConfig(leaf_rows=16),
        GridConfig(dimensions=3, block_numbers=40 * 16, leaf_rows=7),
    ],
)
def test_clusters_match_brute_force(either_session, grid):
    vectors = make_edge_case_vectors()
    result = cluster_embeddings(
        make_embeddings(either_session, enumerate(vectors.tolist())), grid
    )
    assert collect_multiset(result, *RESULT_COLUMNS) == brute_force(vectors)


def test_prunes_distant_block_pairs_for_low_rank_data(spark):
    rng = np.random.default_rng(1)
    low_rank = rng.normal(size=(4000, 3)) @ np.linalg.qr(rng.normal(size=(32, 3)))[0].T
    vectors = make_embeddings(spark, enumerate(low_rank.tolist()))
    vectors = vectors.selectExpr(
        "vec_id AS node", "1L AS copies", "embedding AS vector"
    )
    blocks = build_ordered_blocks(
        vectors, compute_principal_axes(vectors, 32, 4), GridConfig(), 40
    )
    assert (
        find_candidate_block_pairs(blocks, 100, GridConfig())[1] < 0.3 * 100 * 101 / 2
    )


def test_block_size_scales_with_input_up_to_memory_limit():
    sizes = [
        GridConfig().block_rows(count, 64, cores=16)
        for count in (2, 8_000, 80_000, 10**9)
    ]
    assert sizes == [1, 1_000, 10_000, 65_536]


def test_edge_case_vectors_and_threshold_boundary(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        *enumerate(invalid),
        (20, [1e300] * 2),
        (21, [1e-300] * 2),
        (22, [1.0, 1.0, 0.0]),
    ]
    # Vectors 30 and 31 have a cosine similarity of exactly 19 / 20, the threshold.
    rows += [(30, [1.0, 0.0, 0.0, 0.0, 0.0]), (31, [19.0, 5.0, 3.0, 2.0, 1.0])]
    rows += [(32, [19.0, -5.0, -3.0, -2.0, -1.000001])]
    expected = [(n, 0, n, True) for n in (*range(12), 22, 32)]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert collect_multiset(
        cluster_embeddings(make_embeddings(spark, rows)), *RESULT_COLUMNS
    ) == Counter(expected)


def test_null_and_duplicate_ids(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, -0.0]), (None, [1.0, 0.1]), (None, [0.0, 1.0])]
    expected = [
        (5, 2, 5, True),
        (5, 2, 5, True),
        (None, 2, 5, False),
        (None, 0, None, True),
    ]
    assert collect_multiset(
        cluster_embeddings(make_embeddings(spark, rows)), *RESULT_COLUMNS
    ) == Counter(expected)


def test_empty_input_and_column_name_collisions(spark):
    assert cluster_embeddings(make_embeddings(spark, [])).collect() == []
    result = cluster_embeddings(
        with_clashing_columns(make_embeddings(spark, [(1, [1.0])]), "kept", "vector")
    )
    assert preserves_passthrough_columns(result) and result.first().kept is True


def test_sample_embeddings_report_matches_brute_force(spark):
    source = get_sample_data_dir("sf0.001")
    rows = read_corpus(spark, source, "embeddings").orderBy("vec_id").collect()
    expected = brute_force(np.array([row.embedding for row in rows]))
    assert collect_multiset(embedding_components(spark, source)) == expected
