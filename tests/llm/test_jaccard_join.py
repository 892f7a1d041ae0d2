import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantlytics.llm import jaccard_groups
from plantlytics.llm.jaccard_join import drop_near_duplicates, with_components
from plantlytics.llm.parity_sketch import HashSets, SimilarityConfig
from plantlytics.llm.queries import jaccard_components, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    make_documents,
    replace_words,
    connected_component_ids,
    prose,
    make_documents_from_rows,
    collect_multiset,
    with_clashing_columns,
    words_of,
)
from tests.support import get_sample_data_dir


def shingles(text):
    to_lowercase = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = words_of((text or "").translate(to_lowercase))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force(texts, percent=75):
    sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    ]
    return Counter(
        zip(range(len(sets)), map(len, sets), connected_component_ids(len(sets), edges))
    )


def make_edge_case_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "a " * 6,
        "a " * 9,
    ]
    for seed, length in enumerate([8, 12, 30, 100, 128, 135, 250, 262, 520, 3000]):
        words = prose(seed, length).split()
        threshold_len = 4 + -(-3 * (length - 4) // 4)
        texts += [
            " ".join(part)
            for part in (words, words[:threshold_len], words[-threshold_len + 1 :])
        ]
    chain = prose("chain", 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    texts += [replace_words(prose("crowd", 120), 1 + n % 5, n) for n in range(60)]
    texts += [f"{prose('banner', 80)} {prose(('own', n), 6 + n)}" for n in range(40)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_similar_sets_share_a_key_and_hamming_distance_is_a_lower_bound(percent):
    config = SimilarityConfig(percent=percent)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 40)] * 20 + rng.integers(40, 3000, 300).tolist():
        diff_size = union_size * (100 - percent) // 100
        num_a_only = rng.integers(diff_size + 1)
        hashes = rng.integers(1, 2**64, union_size, np.uint64)
        a = hashes[: union_size - diff_size + num_a_only]
        b = np.roll(hashes, diff_size - num_a_only)
        b = b[: union_size - num_a_only]
        sketches = config.sketches(
            HashSets(np.append(a, b), np.cumsum([0, len(a), len(b)]))
        )
        band = max(sketches.band[:2])
        indices = np.flatnonzero(sketches.band == band)
        keys, bits = (
            [np.split(s.values, s.offsets[1:])[i] for i in indices]
            for s in sketches[3:]
        )
        assert len(indices) == 2 and (sketches.tolerance[indices] >= diff_size).all()
        assert len(np.intersect1d(*keys)) > 0
        assert np.bitwise_count((bits[0] ^ bits[1]).view(np.uint64)).sum() <= diff_size


def test_single_segment_sets_match_on_empty_segment_keys():
    hashes = np.arange(1, 5, dtype=np.uint64)
    sketches = SimilarityConfig().sketches(
        HashSets(np.append(hashes[:3], hashes), np.array([0, 3, 7]))
    )
    assert (
        len(np.intersect1d(*np.split(sketches.keys.values, sketches.keys.offsets[1:2])))
        > 0
    )


def test_shingle_set_sizes():
    texts = [text or "" for text in make_edge_case_texts()]
    sizes = SimilarityConfig().shingle_sets(pa.array(texts)).sizes
    assert sizes.tolist() == [len(shingles(text)) for text in texts]


def test_components_match_brute_force(either_session):
    texts = make_edge_case_texts()
    result = with_components(make_documents(either_session, texts))
    assert collect_multiset(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force(texts)


def test_custom_threshold_and_very_long_text(spark):
    texts = [
        *make_edge_case_texts(),
        prose("long", 100_000),
        replace_words(prose("long", 100_000), 4000, 1),
    ]
    result = with_components(make_documents(spark, texts), SimilarityConfig(percent=60))
    assert collect_multiset(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force(texts, 60)


def test_sample_corpus_matches_brute_force(spark):
    source = get_sample_data_dir("sf0.001")
    texts = [row.text for row in read_corpus(spark, source).orderBy("doc_id").collect()]
    assert collect_multiset(jaccard_components(spark, source)) == brute_force(texts)


def test_multi_block_buckets_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_groups, "_BLOCK_SHINGLES", 400)
    texts = [
        *make_edge_case_texts(),
        *(replace_words(prose("loose", 150), 3, n) for n in range(120)),
    ]
    result = with_components(make_documents(spark, texts))
    assert collect_multiset(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force(texts)


def test_avoids_all_pairs_comparison_for_near_duplicates_and_boilerplate(
    spark, monkeypatch
):
    tile_row_counts = []
    original_links_in_tiles = jaccard_groups._links_in_tiles

    def spy_links_in_tiles(df, tiles, *args):
        tile_row_counts.append(df.select(F.explode(tiles)).count())
        return original_links_in_tiles(df, tiles, *args)

    monkeypatch.setattr(jaccard_groups, "_BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(jaccard_groups, "_links_in_tiles", spy_links_in_tiles)
    texts = [replace_words(prose("crowd", 150), 1, n) for n in range(1000)]
    texts += [f"{prose('banner', 84)} {prose(n, 16)}" for n in range(1000)]
    component_sizes = collect_multiset(
        with_components(make_documents(spark, texts)), "component_id"
    )
    assert component_sizes[(0,)] == 1000 and len(component_sizes) == 1001
    assert sum(tile_row_counts) < 2 * len(texts)


def test_null_and_duplicate_ids(spark):
    text_a = prose(1, 60)
    text_b = prose(2, 60)
    text_c = prose(3, 60)
    rows = [
        (7, text_a),
        (7, text_a),
        (None, text_a + " x"),
        (7, text_b),
        (9, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c), (4, ""), (4, ""), (5, None)]
    docs = make_documents_from_rows(spark, [(*row, None, None) for row in rows])
    component_ids = [7, 7, 7, 7, 7, None, None, 4, 4, 5]
    expected = Counter(
        (*row, component_id) for row, component_id in zip(rows, component_ids)
    )
    assert (
        collect_multiset(with_components(docs), "doc_id", "text", "component_id")
        == expected
    )
    expected_deduped = [
        (7, text_a),
        (7, text_b),
        (None, text_c),
        (4, ""),
        (4, ""),
        (5, None),
    ]
    assert collect_multiset(drop_near_duplicates(docs), "doc_id", "text") == Counter(
        expected_deduped
    )


def test_empty_input_and_column_name_collisions(spark):
    assert with_components(make_documents(spark, [])).collect() == []
    docs = with_clashing_columns(
        make_documents(spark, ["a b", "A b"]), "component_id", "owner"
    )
    deduped = drop_near_duplicates(docs)
    assert (
        deduped.columns == docs.columns
        and deduped.count() == 1
        and preserves_passthrough_columns(deduped)
    )
