from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlytics.llm.mixing import (
    MixConfig,
    allocate_documents,
    allocate_capped_shares,
    mix_documents,
    allocate_sainte_lague,
)
from plantlytics.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    make_documents,
    prose,
    make_documents_from_rows,
    collect_multiset,
    with_clashing_columns,
    words_of,
)
from tests.support import get_sample_data_dir


def corpus(spark):
    """Build sources of 30,000, 20,000, 3,000 and 7,000 words, in code point order, null last."""
    doc_counts = {"B": 300, "a": 200, "é": 30, None: 70}
    rows = [
        (n, prose((source, n), 100), "en", source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    return make_documents_from_rows(spark, rows)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=8).filter(any),
    st.integers(0, 120),
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)), key=lambda i: Fraction(votes[i], 2 * expected[i] + 1)
            )
        ] += 1
    assert allocate_sainte_lague(votes, seats) == expected


def test_capped_shares_redistribute_excess_within_caps():
    assert allocate_capped_shares(120, [3, 1, 2], [30, 1000, 50]) == [30, 40, 50]
    assert allocate_capped_shares(120, [1, 0, 1], [10, 50, 20]) == [10, 0, 20]


def test_allocation_approximates_source_targets_in_every_shard(either_session):
    rows = allocate_documents(
        corpus(either_session), replace(TRAINING_MIX, shards=7)
    ).collect()
    targets = {"B": 52_500, "a": 17_500, "é": 6000, None: 14_000}
    assert {row.source: row.target for row in rows} == targets
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.003)
        # A document is repeated only after every other document in its source has been sampled.
        assert max(row.taken for row in source_rows) <= min(
            min(row.taken for row in source_rows) + 100, 200
        )
        for shard in range(7):
            word_count = sum(
                piece.words
                for row in source_rows
                for piece in row.pieces
                if piece.shard == shard
            )
            assert word_count == pytest.approx(target / 7, rel=0.03)


def test_allocation_depends_on_seed_not_partitioning(spark, pressed):
    def collect_allocation(docs, seed):
        return collect_multiset(
            allocate_documents(docs, replace(TRAINING_MIX, seed=seed)), "text", "taken"
        )

    baseline = collect_allocation(corpus(spark), 0)
    assert baseline == collect_allocation(corpus(pressed).repartition(5), 0)
    assert baseline != collect_allocation(corpus(spark), 1)


def test_mixed_documents_match_allocated_word_counts(spark):
    docs = corpus(spark)
    config = MixConfig({"a": 1, None: 1}, volume=0.4, max_repeats=2, shards=3)
    mixed_df = mix_documents(docs, config)
    assert mixed_df.columns == [*docs.columns, "shard"]
    texts = {(row.source, row.doc_id): row.text for row in docs.collect()}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert row.text in texts[row.source, row.doc_id]
        word_counts[row.source, row.doc_id] += len(words_of(row.text))
    assert word_counts == Counter(
        {
            (r.source, r.doc_id): r.taken
            for r in allocate_documents(docs, config).collect()
        }
    )
    assert {source for source, _ in word_counts} == {"a", None}


def test_whole_document_mix_is_within_one_document_of_target(spark):
    mixed_df = mix_documents(corpus(spark), replace(TRAINING_MIX, shards=5), whole=True)
    copies = collect_multiset(mixed_df, "source", "text")
    assert (
        set(copies) <= set(collect_multiset(corpus(spark), "source", "text"))
        and max(copies.values()) == 2
    )
    counts = Counter(source for source, _ in copies.elements())
    assert counts == pytest.approx({"B": 525, "a": 175, "é": 60, None: 140}, abs=1)


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [
        (doc_id, text, None, "odd")
        for doc_id in (None, 1, 1)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [(2, None, None, "empty"), (3, prose(0, 100_000), None, "long")]
    result = allocate_documents(
        make_documents_from_rows(spark, rows), TRAINING_MIX
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.size == len(words_of(row.text))
        assert row.taken == (
            pytest.approx(row.target, abs=1) if row.doc_id == 3 else 2 * row.size
        )


def test_handles_empty_input_column_collisions_and_source_limit(spark):
    assert allocate_documents(make_documents(spark, []), TRAINING_MIX).collect() == []
    assert (
        allocate_documents(make_documents(spark, [None]), TRAINING_MIX).first().taken
        == 0
    )
    docs = with_clashing_columns(
        make_documents(spark, ["a b"]), "size", "target", "words"
    )
    assert allocate_documents(docs, TRAINING_MIX).first().taken == 3
    assert preserves_passthrough_columns(mix_documents(docs, TRAINING_MIX))
    with pytest.raises(ValueError, match="max_sources"):
        allocate_documents(corpus(spark), replace(TRAINING_MIX, max_sources=3))


def test_source_mix_meets_targets_on_sample_corpus(spark):
    totals = source_mix(spark, get_sample_data_dir("sf0.001")).groupBy(
        "source", "source_size", "target"
    )
    totals = totals.sum("size", "taken").collect()
    assert sum(row.target for row in totals) == pytest.approx(
        1.5 * sum(row[3] for row in totals)
    )
    for _, source_size, target, total_words, allocated_words in totals:
        assert total_words == source_size and allocated_words == pytest.approx(
            target, rel=0.003
        )
