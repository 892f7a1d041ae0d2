"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the lowest hash among its short phrases (word n-grams). Identical windows
share a minimiser, as do most adjacent windows. Each run of such adjacent windows is shuffled as a
single string, a super-k-mer, to the minimiser's bucket. This shuffles about three times the input
text, instead of one copy per word in a window. Each bucket sorts its windows by hash and compares
the words of those with matching hashes
(Deorowicz, Kokot, Grabowski and Debudaj-Grabysz, "KMC 2", 2015).

Three measures limit bucket skew from heavily duplicated passages or phrases: each task
deduplicates its strings before the shuffle, frequent phrases are excluded as minimisers, and
windows containing only frequent phrases are partitioned by their full hash. Neither these measures
nor hash collisions affect the result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlytics.llm.arrays import (
    SpanHasher,
    Words,
    coalesce_tables,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    scrambled,
    iter_slices,
    is_run_start,
)
from plantlytics.llm.frames import (
    map_buckets,
    get_shuffle_partitions,
    make_temp_column_names,
    count_text_bytes,
    sanitize_text,
    join_as_struct,
)
from plantlytics.llm.packing import Packing

# Source location of a super-k-mer. A ``start`` of -1 marks a duplicate with spans already emitted.
_ORIGIN_DTYPE = np.dtype([("id_hash", "<i8"), ("text_hash", "<i8"), ("start", "<i4")])
# The range of words to remove from a document, from ``start`` to ``end`` (exclusive).
_SPAN_DTYPE = np.dtype([*_ORIGIN_DTYPE.descr, ("end", "<i4")])
_PAYLOAD_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "strings": pa.binary(),
        "origins": pa.binary(),
        "spans": pa.binary(),
    }
)
_NO_MINIMISER = np.uint64(2**64 - 1)
_MAX_WINDOWS_PER_STRING = 256
_COALESCE_BYTES = 24 << 20
_COMPARISON_BATCH_SIZE = 1 << 16
_SAMPLES_AT_THRESHOLD = 16


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for detecting duplicates of ``window`` consecutive words.

    The other fields only affect partitioning. Minimisers are phrases of ``phrase`` words, and one
    bucket is created per ``bucket_bytes`` of text. Up to ``most_frequent`` phrases are excluded as
    minimisers and broadcast to every task, at 8 bytes each.
    """

    window: int = 35
    phrase: int = 4
    bucket_bytes: int = 4 << 20
    most_frequent: int = 1 << 20

    def __post_init__(self):
        if not 1 <= self.phrase <= self.window:
            raise ValueError(
                "a phrase needs at least one word, and no more than a window has"
            )


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once.

    Adds ``n_words`` (before removal) and ``n_removed``. All occurrences are removed, including
    the first and those within a single document. Duplicates are detected on the original input,
    and duplicate rows count as occurrences. Each word is removed with its trailing whitespace;
    everything else is preserved. Null texts and texts shorter than a window are unchanged.
    """
    matches_col, result_col = make_temp_column_names(docs, "found", "edited")
    spans = find_duplicate_spans(docs, config)
    # A document has fewer distinct spans than words, so the set is bounded by its text size.
    spans = spans.groupBy(F.struct("id_hash", "text_hash").alias("key")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            for row_slice in iter_slices(texts):
                yield _remove_spans(texts[row_slice], batch_spans[row_slice])

    result = F.col(result_col)
    return (
        join_as_struct(docs, F.struct(*_document_key_columns()), spans, matches_col)
        .withColumn(
            result_col, remove_spans_udf(sanitize_text(), F.col(matches_col)["spans"])
        )
        .withColumn("text", F.coalesce(result["text"], F.col("text")))
        .withColumns({"n_words": result["n_words"], "n_removed": result["n_removed"]})
        .drop(matches_col, result_col)
    )


def find_duplicate_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return the word spans to remove as ``(id_hash, text_hash, start, end)``; they may overlap."""
    total_bytes = count_text_bytes(docs)
    num_buckets = max(
        ceil(total_bytes / config.bucket_bytes), get_shuffle_partitions(docs)
    )
    texts = docs.select(*_document_key_columns(), sanitize_text().alias("text"))
    frequent_hashes = _find_frequent_phrases(texts, config, total_bytes / num_buckets)
    broadcast_hashes = docs.sparkSession.sparkContext.broadcast(frequent_hashes)
    packing = Packing.fitted_to(texts, total_bytes)

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = packing.packer()
        super_kmers = (
            table
            for batch in batches
            for row_slice in iter_slices(batch["text"])
            for table in _iter_super_kmers(
                batch[row_slice], config, broadcast_hashes.value, num_buckets
            )
        )
        for combined in coalesce_tables(super_kmers, _COALESCE_BYTES):
            yield pa.RecordBatch.from_pylist(
                list(_build_bucket_payloads(combined, num_buckets, compress)),
                _PAYLOAD_SCHEMA,
            )

    def process_bucket(payloads: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        decompress = packing.unpacker()
        strings, origins = [], []
        for payload in payloads:
            if payload["spans"]:
                yield _to_record_batch(np.frombuffer(payload["spans"], _SPAN_DTYPE))
            else:
                strings += decompress(payload["strings"]).split(b"\n")
                origins.append(np.frombuffer(payload["origins"], _ORIGIN_DTYPE))
        if strings:
            strings = pa.array(strings, pa.large_binary()).view(pa.large_string())
            yield _to_record_batch(
                _find_duplicates_in_bucket(
                    strings, np.concatenate(origins), config.window
                )
            )

    payloads_df = texts.mapInArrow(
        emit_payloads, "bucket int, strings binary, origins binary, spans binary"
    )
    return map_buckets(
        payloads_df,
        num_buckets,
        process_bucket,
        "id_hash long, text_hash long, start int, end int",
    )


def _document_key_columns() -> list[Column]:
    """Return join keys that distinguish documents even when ids are null or duplicated.

    Rows with the same key have the same words removed.
    """
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _find_frequent_phrases(
    texts: DataFrame, config: SubstringDedupConfig, bucket_bytes: float
) -> np.ndarray:
    """Return sorted hashes of phrases frequent enough to add about 50% to a typical bucket."""
    threshold = max(bucket_bytes / (6 * config.window), _SAMPLES_AT_THRESHOLD)

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words = Words.of(batch["text"][row_slice])
                starts = _get_window_starts(words, config.phrase)
                hashes = SpanHasher(words.hashes())(starts, config.phrase)
                yield pa.record_batch({"phrase": hashes.view(np.int64)})

    sample = texts.select("text").sample(_SAMPLES_AT_THRESHOLD / threshold, seed=0)
    counts = sample.mapInArrow(hash_phrases, "phrase long").groupBy("phrase").count()
    frequent_phrases = counts.filter(F.col("count") >= _SAMPLES_AT_THRESHOLD).orderBy(
        F.desc("count")
    )
    hashes = (
        frequent_phrases.limit(config.most_frequent)
        .select("phrase")
        .toArrow()["phrase"]
    )
    return np.sort(hashes.to_numpy().view(np.uint64))


def _get_window_starts(words: Words, length: int) -> np.ndarray:
    return concat_ranges(words.offsets[:-1], np.maximum(words.counts - length + 1, 0))


def _compute_minimisers(
    words: Words,
    starts: np.ndarray,
    config: SubstringDedupConfig,
    frequent_hashes: np.ndarray,
) -> np.ndarray:
    """Compute each window's minimiser, which depends only on the words in that window."""
    hasher = SpanHasher(words.hashes())
    min_hashes = hasher(np.arange(len(words.values) - config.phrase + 1), config.phrase)
    if len(frequent_hashes):
        nearest = frequent_hashes[
            np.searchsorted(frequent_hashes, min_hashes) % len(frequent_hashes)
        ]
        min_hashes[nearest == min_hashes] = _NO_MINIMISER
    num_covered = 1
    num_phrases = config.window - config.phrase + 1
    while step := min(num_covered, num_phrases - num_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    minimisers = min_hashes[starts]
    is_missing = minimisers == _NO_MINIMISER
    minimisers[is_missing] = hasher(starts[is_missing], config.window)
    return minimisers


def _iter_super_kmers(
    docs: pa.RecordBatch,
    config: SubstringDedupConfig,
    frequent_hashes: np.ndarray,
    num_buckets: int,
) -> Iterator[pa.Table]:
    """Yield tables with the bucket, text and span of each run of windows sharing a minimiser."""
    words = Words.of(docs["text"])
    starts = _get_window_starts(words, config.window)
    if not len(starts):
        return
    minimisers = _compute_minimisers(words, starts, config, frequent_hashes)
    indices = np.arange(len(starts))
    run_starts = find_run_starts(
        minimisers, starts - indices, indices // _MAX_WINDOWS_PER_STRING
    )
    span_starts = starts[run_starts]
    span_ends = (
        span_starts + np.diff(run_starts, append=len(starts)) + config.window - 1
    )
    doc_indices = np.searchsorted(words.offsets, span_starts, side="right") - 1
    spans = pa.table(
        {
            "bucket": (scrambled(minimisers[run_starts]) % num_buckets).astype(
                np.int32
            ),
            "id_hash": docs["id_hash"].take(doc_indices),
            "text_hash": docs["text_hash"].take(doc_indices),
            "start": span_starts - words.offsets[doc_indices],
            "end": span_ends - words.offsets[doc_indices],
        }
    )
    joined_text = (
        Words(words.values, words.offsets[[0, -1]]).joined()[0].as_buffer().to_pybytes()
    )
    byte_offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    for row_slice in (
        slice(row, row + 16384) for row in range(0, len(run_starts), 16384)
    ):
        byte_ranges = zip(
            byte_offsets[span_starts[row_slice]].tolist(),
            (byte_offsets[span_ends[row_slice]] - 1).tolist(),
        )
        strings = pa.array(
            [joined_text[start:end] for start, end in byte_ranges], pa.large_binary()
        )
        yield spans[row_slice].append_column("string", strings)


def _build_bucket_payloads(
    super_kmers: pa.Table, num_buckets: int, compress: Callable[[bytes], bytes]
) -> Iterator[dict]:
    """Yield one compressed payload of distinct strings per bucket.

    A string that occurs more than once within the task is already a known duplicate. Its spans
    are emitted in separate payloads, which the buckets pass through unchanged.
    """
    spans = np.empty(len(super_kmers), _SPAN_DTYPE)
    for field in _SPAN_DTYPE.names:
        spans[field] = super_kmers[field].to_numpy()
    strings = super_kmers["string"].chunk(0).dictionary_encode()
    codes = strings.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)

    duplicate_spans = _merged(spans[counts[codes] > 1])
    for row in range(0, len(duplicate_spans), 256):
        bucket = (
            int(duplicate_spans["id_hash"][row] ^ duplicate_spans["text_hash"][row])
            % num_buckets
        )
        yield {"bucket": bucket, "spans": duplicate_spans[row : row + 256].tobytes()}

    origins = spans[first_rows][list(_ORIGIN_DTYPE.names)].astype(_ORIGIN_DTYPE)
    origins["start"][counts > 1] = -1
    bucket_ids = super_kmers["bucket"].to_numpy()[first_rows]
    order = np.argsort(bucket_ids, kind="stable")
    newline = pa.scalar(b"\n", pa.large_binary())
    for rows in np.split(order, find_run_starts(bucket_ids[order])[1:]):
        lines = build_list_array(
            np.array([0, len(rows)]), strings.dictionary.take(rows)
        )
        yield {
            "bucket": int(bucket_ids[rows[0]]),
            "strings": compress(pc.binary_join(lines, newline)[0].as_buffer()),
            "origins": origins[rows].tobytes(),
        }


def _find_duplicates_in_bucket(
    strings: pa.Array, origins: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the spans of windows that occur more than once in the bucket."""
    words = Words.of(strings)
    codes = words.values.dictionary_encode().indices.to_numpy()
    starts = np.sort(
        _find_duplicate_windows(
            codes, _get_window_starts(words, window_size), window_size
        )
    )
    string_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    run_starts = find_run_starts(starts - np.arange(len(starts)), string_indices)
    run_string_indices = string_indices[run_starts]
    spans = np.empty(len(run_starts), _SPAN_DTYPE)
    spans[list(_ORIGIN_DTYPE.names)] = origins[run_string_indices]
    spans["start"] += starts[run_starts] - words.offsets[run_string_indices]
    spans["end"] = (
        spans["start"] + np.diff(run_starts, append=len(starts)) + window_size - 1
    )
    return spans[origins["start"][run_string_indices] >= 0]


def _find_duplicate_windows(
    codes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the start offsets of duplicate windows in the dictionary-encoded words.

    Sorting by hash filters out the many unique windows. The rest are sorted by content.
    """
    hashes = SpanHasher(scrambled(codes.astype(np.uint64) + 1))(starts, window_size)
    order = np.argsort(hashes)
    order = order[_is_duplicated(hashes[order])]
    hashes, starts = hashes[order], starts[order]
    windows = sliding_window_view(codes, window_size)
    duplicate_starts = [starts[:0]]
    batch_starts = np.unique(np.searchsorted(hashes, hashes[::_COMPARISON_BATCH_SIZE]))
    for start, end in pairwise([*batch_starts, len(starts)]):
        contents = (
            windows[starts[start:end]].view(f"S{window_size * codes.itemsize}").ravel()
        )
        order = np.argsort(contents)
        duplicate_starts.append(
            starts[start:end][order[_is_duplicated(contents[order])]]
        )
    return np.concatenate(duplicate_starts)


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    is_first = is_run_start(sorted_values)
    return ~(is_first & np.roll(is_first, -1))


def _merged(spans: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if it starts within or directly after that span."""
    is_group_start = is_run_start(spans["id_hash"], spans["text_hash"])
    starts, previous = spans["start"][1:], spans[:-1]
    is_group_start[1:] |= (starts < previous["start"]) | (starts > previous["end"])
    merged = spans[is_group_start]
    merged["end"] = np.maximum.reduceat(spans["end"], np.flatnonzero(is_group_start))
    return merged


def _to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {field: np.ascontiguousarray(spans[field]) for field in _SPAN_DTYPE.names}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if unchanged), along with its word counts."""
    results = []
    for text, doc_spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
    ):
        data = np.frombuffer(text, np.uint8)
        is_word_start = (data != 32) & (data - 9 > 4)
        is_word_start[1:] &= ~is_word_start[:-1]
        byte_offsets = np.flatnonzero(is_word_start)
        chunks = []
        num_removed = 0
        chunk_start = 0
        next_word = 0
        for start, end in sorted(
            (span["start"], span["end"]) for span in doc_spans or ()
        ):
            if end > next_word:
                chunks.append(text[chunk_start : byte_offsets[start]])
                num_removed += end - max(start, next_word)
                chunk_start = (
                    byte_offsets[end] if end < len(byte_offsets) else len(text)
                )
                next_word = end
        deduplicated_text = (
            b"".join([*chunks, text[chunk_start:]]) if num_removed else None
        )
        results.append((deduplicated_text, len(byte_offsets), num_removed))
    fields = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(results, pa.struct(fields))
