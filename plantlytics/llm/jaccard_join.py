"""Group near-duplicate documents using an exact Jaccard similarity join on parity sketches.

1. Most texts have too many unique sketch segments to be similar to any other text. A single
   shuffle of packed segment keys filters them out.
2. Each remaining distinct text is assigned to the buckets of its rarest segments, using only as
   many as the pigeonhole principle requires. Boilerplate segments rank last and are rarely used.
3. Bucket members are compared by sketch Hamming distance and then by shingle set, until their
   connected components are known. See ``jaccard_groups``.

No step can drop an edge that connects two components. Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.llm.arrays import (
    make_sliced_arrow_udf,
    coalesce_tables,
    build_list_array,
    release_memory,
    find_run_starts,
    iter_slices,
    is_run_start,
)
from plantlytics.llm.frames import (
    checkpoint_and_coalesce,
    map_buckets,
    get_shuffle_partitions,
    make_temp_column_names,
    count_text_bytes,
    sanitize_text,
    join_as_struct,
)
from plantlytics.llm.jaccard_groups import find_similar_groups
from plantlytics.llm.parity_sketch import SimilarityConfig
from plantlytics.operators.joins import join_lookup
from plantlytics.operators.ranking import first_per_group
from plantlytics.operators.sizing import broadcast_if_small

_TEXT_BYTES_PER_BUCKET = 16 << 20
_COALESCE_BYTES = 8 << 20
_MULTIPLE_OWNERS = 0
_PAYLOAD_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "keys": pa.binary(),
        "owners": pa.binary(),
        "spare": pa.binary(),
    }
)


def with_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Texts without words never match, even if identical. Matching is by text, so rows that only
    share an ID stay separate. Null IDs are ignored; a component with only null IDs gets null.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(similarity.shingle_sets(texts).sizes)

    [group_col] = make_temp_column_names(docs, "group")
    with_counts = docs.withColumn(
        "n_shingles", make_sliced_arrow_udf(count_shingles, "long")(sanitize_text())
    )
    return (
        join_as_struct(
            with_counts,
            _text_digest(),
            find_duplicate_groups(docs, similarity),
            group_col,
        )
        .withColumn("component_id", F.coalesce(F.col(group_col)["lowest_id"], "doc_id"))
        .drop(group_col)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each duplicate group, ordered by ``doc_id`` (nulls last), then text.

    Rows without words never match, so all of them are kept.
    """
    group_col, label_col = make_temp_column_names(docs, "group", "label")
    joined = join_as_struct(
        docs, _text_digest(), find_duplicate_groups(docs, similarity), group_col
    )
    min_id_rows = joined.filter(F.col(group_col).isNotNull())
    min_id_rows = min_id_rows.filter(
        F.col("doc_id").eqNullSafe(F.col(group_col)["lowest_id"])
    )
    deduplicated = first_per_group(
        min_id_rows.withColumn(label_col, F.col(group_col)["label"]),
        [label_col],
        ["text"],
    )
    return (
        joined.filter(F.col(group_col).isNull())
        .drop(group_col)
        .union(deduplicated.drop(group_col, label_col))
    )


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(key, label, lowest_id)`` for each distinct text in a group of two or more rows.

    ``key`` is the text's SHA-256 digest, and ``label`` identifies its group.
    """
    sketches = _build_candidate_sketches(docs, similarity)
    groups = find_similar_groups(_get_bucket_members(sketches), sketches, similarity)
    components = sketches.select("node", "digest").join(groups, "node")
    texts = docs.filter(sanitize_text().rlike(r"\S")).groupBy(
        _text_digest().alias("digest")
    )
    label = F.coalesce(F.col("component").cast("string").cast("binary"), "digest")
    texts, _ = checkpoint_and_coalesce(
        texts.agg(F.min("doc_id").alias("lowest_id"), F.count("*").alias("copies"))
        .join(components, "digest", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(F.col("digest").alias("key"), label.alias("label"), "lowest_id")
    )
    min_ids = texts.groupBy("label").agg(F.min("lowest_id").alias("lowest_id"))
    return broadcast_if_small(join_lookup(texts.drop("lowest_id"), min_ids, ["label"]))


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _owner_id() -> Column:
    """Hash the text to a compact ID, reserving the lowest bit to distinguish its two sketches."""
    return F.shiftleft(F.xxhash64("text"), 1)


def _find_candidates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``owner`` ID of each text that shares enough segments to be a possible match.

    A sketch's ``spare`` count is its number of keys beyond ``tolerance + 1``. If it shares no more
    keys than that, it differs from every other text in too many segments. Keys are truncated here
    to their bucket plus 32 bits, which can only add false positives.
    """
    num_buckets = max(
        ceil(count_text_bytes(docs) / _TEXT_BYTES_PER_BUCKET),
        get_shuffle_partitions(docs),
    )

    def extract_sketch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], least=128):
                sketch_batch = similarity.sketches(
                    similarity.shingle_sets(batch["text"][row_slice])
                )
                yield pa.table(
                    {
                        "owner": batch["owner"][row_slice].to_numpy()[
                            sketch_batch.set_number
                        ]
                        | sketch_batch.band % 2,
                        "spare": sketch_batch.keys.sizes - sketch_batch.tolerance - 1,
                        "keys": build_list_array(
                            sketch_batch.keys.offsets, sketch_batch.keys.values
                        ),
                    }
                )

    def pack_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sketches in coalesce_tables(extract_sketch_keys(batches), _COALESCE_BYTES):
            yield pa.RecordBatch.from_pylist(
                list(_build_key_payloads(sketches, num_buckets)), _PAYLOAD_SCHEMA
            )
        release_memory()

    texts = docs.select(_owner_id().alias("owner"), sanitize_text().alias("text"))
    payloads = texts.mapInArrow(
        pack_payloads, "bucket int, keys binary, owners binary, spare binary"
    )
    return (
        map_buckets(
            payloads,
            num_buckets,
            _count_shared_keys,
            "owner long, spare long, shared long",
        )
        .groupBy("owner")
        .agg(F.expr("sum(shared) > min(spare) AS is_suspect"))
        .filter("is_suspect")
        .selectExpr("owner & -2 AS owner")
    )


def _build_key_payloads(sketches: pa.Table, num_buckets: int) -> Iterator[dict]:
    """Yield shuffle payloads of distinct keys with their owners, and of remaining spare counts.

    Keys shared among these sketches are pre-aggregated here, so a hot key is sent to its
    bucket once per task.
    """
    owners, first_indices = np.unique(sketches["owner"].to_numpy(), return_index=True)
    sketches = sketches.take(first_indices)
    key_lists = sketches["keys"].combine_chunks()
    keys = key_lists.flatten().to_numpy()
    owner_indices = key_lists.value_parent_indices().to_numpy()
    keys = (keys >> 32) % num_buckets << 32 | keys & 0xFFFFFFFF
    order = np.argsort(keys)
    keys = keys[order]
    owner_indices = owner_indices[order]
    is_first = is_run_start(keys)
    is_shared = ~(is_first & np.roll(is_first, -1))

    spare = sketches["spare"].to_numpy() - np.bincount(
        owner_indices[is_shared], minlength=len(owners)
    )
    for row_slice in (
        slice(start, start + 1024) for start in range(0, len(owners), 1024)
    ):
        bucket = int(owners[row_slice].sum() >> 1) % num_buckets
        yield {
            "bucket": bucket,
            "owners": owners[row_slice].tobytes(),
            "spare": spare[row_slice].tobytes(),
        }

    owner_indices[is_shared] = len(owners)
    keys, owner_indices, owners = (
        keys[is_first],
        owner_indices[is_first],
        np.append(owners, _MULTIPLE_OWNERS),
    )
    starts = find_run_starts(keys >> 32)
    # Sort by owner index so repeated owner IDs form runs that compress well in the shuffle.
    entries = owner_indices.astype(np.uint64) << 32 | keys & 0xFFFFFFFF
    for bucket, bucket_entries in zip(
        (keys[starts] >> 32).tolist(), np.split(entries, starts[1:])
    ):
        bucket_entries.sort()
        yield {
            "bucket": bucket,
            "keys": bucket_entries.astype(np.uint32).tobytes(),
            "owners": owners[bucket_entries >> 32].tobytes(),
        }


def _count_shared_keys(parcels: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Count each owner's shared keys in one bucket's payloads, passing spare counts through."""
    keys, owners = [], []
    for payload in parcels:
        payload_owners = np.frombuffer(payload["owners"], np.int64)
        if payload["spare"]:
            spare = np.frombuffer(payload["spare"], np.int64)
            yield pa.record_batch(
                {"owner": payload_owners, "spare": spare, "shared": spare * 0}
            )
        else:
            keys.append(np.frombuffer(payload["keys"], np.uint32))
            owners.append(payload_owners)
    if keys:
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        keys = keys[order]
        owners = np.concatenate(owners)[order]
        starts = find_run_starts(keys)
        has_multiple_owners = np.minimum.reduceat(
            owners, starts
        ) != np.maximum.reduceat(owners, starts)
        is_shared = np.repeat(has_multiple_owners, np.diff(starts, append=len(keys)))
        keys, owners = keys[is_shared], owners[is_shared]
        order = np.lexsort([keys, owners])
        distinct_indices = order[is_run_start(owners[order], keys[order])]
        owners, shared_counts = np.unique(owners[distinct_indices], return_counts=True)
        spare = pa.nulls(len(owners), pa.int64())
        yield pa.record_batch(
            {"owner": owners, "spare": spare, "shared": shared_counts}
        )


def _build_candidate_sketches(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a ``node`` ID, shingles and one or two sketches for each distinct candidate text."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(texts)
        sketch_batch = similarity.sketches(sets)
        keys = build_list_array(
            sketch_batch.keys.offsets, sketch_batch.keys.values.view(np.int64)
        )
        bits = build_list_array(sketch_batch.folded.offsets, sketch_batch.folded.values)
        sketches = pa.StructArray.from_arrays(
            [sketch_batch.band, sketch_batch.tolerance, keys, bits],
            ["band", "tolerance", "keys", "bits"],
        )
        order = np.argsort(sketch_batch.set_number, kind="stable")
        sketch_offsets = np.searchsorted(
            sketch_batch.set_number[order], np.arange(len(texts) + 1)
        )
        shingles = build_list_array(sets.offsets, sets.values.view(np.int64))
        columns = [shingles, build_list_array(sketch_offsets, sketches.take(order))]
        return pa.StructArray.from_arrays(columns, ["shingles", "sketches"])

    sketch_type = (
        "struct<band: long, tolerance: long, keys: array<long>, bits: array<long>>"
    )
    sketch_udf = make_sliced_arrow_udf(
        compute_sketches,
        f"struct<shingles: array<long>, sketches: array<{sketch_type}>>",
        least=128,
    )
    candidates = broadcast_if_small(_find_candidates(docs, similarity))
    texts = (
        docs.select("text")
        .join(candidates, _owner_id() == F.col("owner"), "left_semi")
        .distinct()
    )
    texts = texts.select(
        _text_digest().alias("digest"), sketch_udf(sanitize_text()).alias("described")
    )
    nodes = texts.select(
        "digest", "described.*", F.monotonically_increasing_id().alias("node")
    )
    return checkpoint_and_coalesce(nodes, numbers=F.sum(F.size("shingles")))[0]


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(key, band, node, own)`` for the shared segments in each sketch's prefix.

    The prefix is the ``tolerance + 1`` rarest segments. All sketches use the same ordering, so the
    first segment that two similar sketches share is in both prefixes. Empty segments rank last, and
    a sketch includes only as many as it needs. Segments shared by exactly the same sketches are
    ranked together as one bucket. ``own`` is the number of unshared segments.
    """
    keys = sketches.select("node", F.inline("sketches")).selectExpr(
        "node", "band", "tolerance", "size(keys) AS held", "explode(keys) AS key"
    )
    key_stats = keys.groupBy("key").agg(
        F.count("*").alias("count"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node", "band")).alias("roster"),
    )
    buckets = key_stats.filter("count > 1").groupBy("count", "first", "roster")
    buckets = buckets.agg(F.min("key").alias("key"), F.count("*").alias("segments"))
    sketch_window = Window.partitionBy("node", "band")
    frequency_window = sketch_window.orderBy(F.desc("count"), F.desc("key"))
    return checkpoint_and_coalesce(
        join_lookup(
            keys, broadcast_if_small(buckets.drop("first", "roster")), ["key"], "inner"
        )
        .withColumn("so_far", F.sum("segments").over(frequency_window))
        .withColumn("own", F.col("held") - F.sum("segments").over(sketch_window))
        .filter("so_far >= held - tolerance")
        .select("key", "band", "node", "own")
    )[0]
