"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are shuffled with a seed and concatenated into a circular word sequence.
The mix consists of equal-sized blocks, allocated to sources by highest quotient. An allocation
never shrinks as the block count grows, so every shard gets integer quotas and is itself
proportionally mixed. Each source fills its quotas with consecutive blocks from a seeded start
block. Documents are therefore split only at quota boundaries, and none is repeated until all
others in its source have been sampled.
"""

import heapq
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.llm.frames import (
    WORD_PATTERN,
    hash_range_id,
    make_temp_column_names,
    sanitize_text,
    join_as_struct,
    with_offset,
)
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.sizing import broadcast_within_limit

Weights = Mapping[str | None, float] | Callable[[int], float]
"""Weights by source name (0 if missing), or by the source's index in code point order."""

# Shrink the block size until the smallest target has this many blocks, to bound rounding error.
_MIN_BLOCKS_PER_SOURCE = 512


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``volume`` times the corpus word count.

    No word is sampled more than ``max_repeats`` times. Quota planning collects one total per
    source, so inputs with more than ``max_sources`` sources are rejected.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 1
    shards: int = 1
    max_block_words: int = 2048
    seed: int = 0
    max_sources: int = 1_000_000


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    weights = list(map(Fraction, weights))
    shares = [0.0] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        share = min(caps[index], remaining * weights[index] / remaining_weight)
        shares[index] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - weights[index]
    return shares


def allocate_sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Allocate each seat to the highest quotient ``votes / (2 * allocated seats + 1)``.

    Ties go to the lowest index. An initial rounding pass with a slightly oversized divisor
    allocates all but a few seats.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    initial_seats = max(seats - len(votes), 0)
    allocated = [int(vote * initial_seats / total_votes + 0.5) for vote in votes]
    quotients = [
        (-vote / (2 * allocated[party] + 1), party) for party, vote in enumerate(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - sum(allocated)):
        party = quotients[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            quotients, (-votes[party] / (2 * allocated[party] + 1), party)
        )
    return allocated


def plan_quotas(sizes: Mapping[str | None, int], config: MixConfig) -> pa.Table:
    """Compute each source's ``target`` word count and its shard ``bounds`` as word offsets."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = [
        (
            config.weights(index)
            if callable(config.weights)
            else config.weights.get(source, 0)
        )
        for index, source in enumerate(sources)
    ]
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    caps = [config.max_repeats * sizes[source] for source in sources]
    targets = allocate_capped_shares(config.volume * sum(sizes.values()), weights, caps)
    min_target = min(filter(None, targets), default=0)
    block_size = int(
        min(max(min_target // _MIN_BLOCKS_PER_SOURCE, 1), config.max_block_words)
    )
    num_blocks = round(sum(targets) / block_size)
    cumulative_blocks = [
        allocate_sainte_lague(targets, num_blocks * shard // config.shards)
        for shard in range(config.shards + 1)
    ]

    bounds = []
    for source, cap, block_counts in zip(sources, caps, zip(*cumulative_blocks)):
        start_block = random.Random(repr((config.seed, source))).randrange(
            max(sizes[source] // block_size, 1)
        )
        bounds.append(
            [
                start_block * block_size + min(count * block_size, cap)
                for count in block_counts
            ]
        )
    return pa.table(
        {
            "key": pa.array(sources, pa.string()),
            "size": pa.array([sizes[source] for source in sources], pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "bounds": pa.array(bounds, pa.list_(pa.int64())),
        }
    )


def allocate_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``pieces``, all measured in words.

    ``pieces`` has one ``(shard, first_word, words)`` entry per full or partial sample of the
    document, and ``taken`` is their total word count. Null is treated as a regular source and
    sorts last. Documents without words are never sampled. Duplicate rows count as separate
    documents. The result is deterministic regardless of partitioning.
    """
    offset_col, quota_col = make_temp_column_names(docs, "place", "quota")
    source = F.col("source").cast("string")
    docs = docs.withColumn(
        "size", F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    )
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    range_key = F.struct(
        source.alias("source"), hash_range_id(docs, doc_hash).alias("slice")
    )

    ranges_df = checkpoint(
        docs.groupBy(range_key.alias("key")).agg(F.sum("size").alias("words"))
    )
    sizes = dict(
        ranges_df.groupBy("key.source").sum("words").take(config.max_sources + 1)
    )
    if len(sizes) > config.max_sources:
        raise ValueError(
            f"more than {config.max_sources} sources; group them or raise max_sources"
        )
    quotas_df = docs.sparkSession.createDataFrame(plan_quotas(sizes, config))
    quotas_df = broadcast_within_limit(quotas_df, len(sizes) * config.shards)
    running_total = F.sum("words").over(
        Window.partitionBy("key.source").orderBy("key.slice")
    )
    ranges_df = ranges_df.select("key", (running_total - F.col("words")).alias("start"))

    sort_keys = [doc_hash, F.col("doc_id")]
    offsets_df = with_offset(
        docs, range_key, sort_keys, F.col("size"), ranges_df, offset_col
    )
    sampled_words = F.aggregate(
        "pieces", F.lit(0).cast("long"), lambda acc, span: acc + span["words"]
    )
    return (
        join_as_struct(offsets_df, source, quotas_df, quota_col)
        .withColumn("source_size", F.col(quota_col)["size"])
        .withColumn("target", F.col(quota_col)["target"])
        .withColumn(
            "pieces",
            _compute_shard_spans(
                F.col(offset_col)["offset"], F.col(quota_col)["bounds"], config
            ),
        )
        .withColumn("taken", sampled_words)
        .drop(offset_col, quota_col)
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, *, whole: bool = False
) -> DataFrame:
    """Return one row of ``docs`` per sampled span, adding ``shard`` if there are multiple shards.

    If a quota boundary falls inside a document, ``text`` holds only the sampled span, with its
    original whitespace. With ``whole``, documents are never split: each is assigned by its
    middle word.
    """
    nested_df = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    spans_df = allocate_documents(nested_df, config).select(
        "document", "size", F.inline("pieces")
    )
    text = F.col("document.text")
    spaced_words = F.regexp_extract_all(
        text, F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    span_words = F.slice(
        spaced_words, F.col("first_word").cast("int") + 1, F.col("words").cast("int")
    )
    span_text = F.when(F.expr("words = size") | whole, text).otherwise(
        F.array_join(span_words, "")
    )
    if whole:
        spans_df = spans_df.filter("size div 2 - first_word BETWEEN 0 AND words - 1")
    document = F.col("document").withField("text", span_text)
    if config.shards > 1:
        document = document.withField("shard", F.col("shard"))
    return spans_df.select(document.alias("document")).select("document.*")


def _compute_shard_spans(offset: Column, bounds: Column, config: MixConfig) -> Column:
    """Intersect a document's word range with each shard's range, for each epoch of its source."""

    def get_epoch_spans(epoch: Column) -> Column:
        doc_start = offset + epoch * F.col("source_size")
        doc_end = doc_start + F.col("size")

        def get_overlap(shard: Column) -> Column:
            start = F.greatest(doc_start, bounds[shard])
            end = F.least(doc_end, bounds[shard + 1])
            return F.struct(
                shard.alias("shard"),
                (start - doc_start).alias("first_word"),
                (end - start).alias("words"),
            )

        overlaps = F.transform(
            F.sequence(F.lit(0), F.lit(config.shards - 1)), get_overlap
        )
        return F.filter(overlaps, lambda span: span["words"] > 0)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(config.max_repeats)), get_epoch_spans)
    )
