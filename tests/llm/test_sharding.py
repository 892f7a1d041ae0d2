import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantlytics.llm.queries import document_shards
from plantlytics.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    make_documents,
    prose,
    make_documents_from_rows,
    with_clashing_columns,
)


def assert_balanced_and_gapless(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_by_id(df, ring):
    return dict(assign_shards(df, ["id"], ring).select("id", "shard").collect())


@pytest.mark.parametrize("count", [1, 5, 16, 1003])
def test_shard_row_counts_differ_by_at_most_one(spark, count):
    assert_balanced_and_gapless(
        assign_shards(spark.range(count), ["id"], HashRing(16)).collect(), 16
    )


@pytest.mark.parametrize("slack", [0.02, 0.2, 100])
def test_clockwise_probing_skips_only_full_shards(either_session, slack):
    ring = HashRing(8, virtual_nodes=3, slack=slack)
    df = either_session.range(2000).withColumn("position", F.xxhash64("id"))
    rows = assign_shards(df, ["id"], ring).collect()
    remaining_capacity = ring.capacities(2000) - np.bincount(
        [row.shard for row in rows], minlength=8
    )
    positions, owners = ring.nodes()
    assert remaining_capacity.min() >= 0
    for row in rows:
        probe_order = np.roll(
            owners, -np.searchsorted(positions, row.position)
        ).tolist()
        assert not remaining_capacity[probe_order[: probe_order.index(row.shard)]].any()


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    before = shard_by_id(spark.range(20_000), HashRing(16))
    assert before == shard_by_id(spark.range(20_000).repartition(7), HashRing(16))
    for after, max_reassigned_fraction in [
        (shard_by_id(spark.range(20_000), HashRing(17)), 2 / 17),
        (shard_by_id(spark.range(20_200), HashRing(16)), 0.07),
    ]:
        assert (
            np.mean([after[key] != shard for key, shard in before.items()])
            < max_reassigned_fraction
        )


def test_shards_stay_balanced_with_skewed_key(spark):
    skewed_df = spark.range(900).selectExpr("if(id % 2 = 0, NULL, id) AS id")
    assert_balanced_and_gapless(
        assign_shards(skewed_df, ["id"], HashRing(7)).collect(), 7
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(300), ["id"], HashRing(3)), tmp_path / "out")
    for shard in range(3):
        slots = pq.read_table(tmp_path / "out" / f"shard={shard}")["slot"]
        assert slots.to_pylist() == list(range(100))


def test_handles_empty_input_and_column_collisions(spark):
    assert (
        assign_shards(make_documents(spark, []), ["doc_id"], HashRing(4)).collect()
        == []
    )
    docs = with_clashing_columns(make_documents(spark, ["a"]), "shard", "slot", "arc")
    result = assign_shards(docs, ["doc_id"], HashRing(4))
    assert preserves_passthrough_columns(result) and result.first().slot == 0


def test_document_shards_handles_edge_case_documents(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    rows = [(doc_id, text, None, None) for doc_id in (None, 1, 1, 2) for text in texts]
    make_documents_from_rows(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = document_shards(spark, tmp_path).collect()
    assert_balanced_and_gapless(report, 16)
    encoded = [(text or "").encode() for text in texts] * 4
    expected = sorted((len(text) + 1, zlib.crc32(text), "rows") for text in encoded)
    assert sorted((row.size, row.text_crc32, row.law) for row in report) == expected
