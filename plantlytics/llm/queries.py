"""Queries that run each operator on a full table with production settings and summarize the result.

``source`` is a directory containing the ``documents``, ``pages`` and ``embeddings`` Parquet tables.
Tokenizer files are loaded from the ``tokenizers`` directory, which defaults to ``$TOKENIZER_DIR``.
"""

import os
import zlib
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.arrays import make_sliced_arrow_udf, flatten_lists
from plantlytics.llm.bpe import BytePairCodec
from plantlytics.llm.embedding_dedup import cluster_embeddings
from plantlytics.llm.frames import sanitize_text
from plantlytics.llm.html_templates import extract_main_text
from plantlytics.llm.jaccard_join import with_components
from plantlytics.llm.language_id import fit_language_model
from plantlytics.llm.mixing import MixConfig, allocate_documents
from plantlytics.llm.quality import apply_quality_rules, with_quality_metrics
from plantlytics.llm.sharding import HashRing, assign_shards
from plantlytics.llm.substring_dedup import remove_duplicate_substrings
from plantlytics.llm.token_store import read_tokens, write_tokens
from plantlytics.operators.lineage import checkpoint
from plantlytics.sources.folders import Folder
from plantlytics.sources.tables import Location, table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
TRAINING_MIX = MixConfig(
    weights=lambda index: (3, 1, 2)[index % 3], volume=1.5, max_repeats=2
)


def read_corpus(
    spark: SparkSession, source: Location, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(source, table_name))


def get_tokenizer_path(filename: str, tokenizers: Location | None = None) -> Path:
    """Return the path to a tokenizer file."""
    return Path(tokenizers or os.environ["TOKENIZER_DIR"]) / filename


def bpe_round_trip(
    spark: SparkSession, source: Location, tokenizers: Location | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded bytes."""
    codec = BytePairCodec(spark, get_tokenizer_path(RANK_FILE, tokenizers))
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return codec.decode(codec.encode(read_corpus(spark, source))).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, source).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def jaccard_components(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's connected component at 5-word shingle Jaccard similarity >= 0.75."""
    components_df = with_components(read_corpus(spark, source))
    return components_df.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(read_corpus(spark, source, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, source: Location, shards: int = 16) -> DataFrame:
    """Return each document's sampled word count for a mix sized at 150% of the corpus.

    No word is sampled more than twice. Source weights cycle through 3, 1, 2 in code point order.
    """
    allocated_df = allocate_documents(
        read_corpus(spark, source), replace(TRAINING_MIX, shards=shards)
    )
    shard_ids = F.array_join(F.col("pieces.shard").cast("array<string>"), " ").alias(
        "shards"
    )
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shard_ids
    )


def repeated_passages(spark: SparkSession, source: Location) -> DataFrame:
    """Deduplicate 35-word windows; return removed word counts and digests of the remaining text."""
    normalized_text = F.regexp_replace(
        sanitize_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_duplicate_substrings(read_corpus(spark, source)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def stored_token_ids(
    spark: SparkSession,
    source: Location,
    folder: Location | None = None,
    tokenizers: Location | None = None,
) -> DataFrame:
    """Write and read back the tokenized corpus, returning each document's offset and checksum."""
    folder = Folder.given_or_new(spark, folder, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizers)
    write_tokens(read_corpus(spark, source), tokenizer_path, folder, END_ID)

    def compute_checksums(token_lists: pa.Array) -> pa.Array:
        offsets, ids = flatten_lists(token_lists)
        ids = ids.astype("<u4")
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    return read_tokens(spark, folder).select(
        "doc_id",
        "start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        make_sliced_arrow_udf(compute_checksums, "long")("token_ids").alias(
            "ids_crc32"
        ),
    )


def document_shards(
    spark: SparkSession, source: Location, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot so that shard row counts differ by at most one.

    ``law`` names the balancing strategy, ``rows``. ``size`` is the text's byte length plus one.
    ``grown_shard`` is null because, with bounded loads, a document's shard on a larger ring also
    depends on the other documents.
    """
    docs = read_corpus(spark, source).select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
    )
    return assign_shards(
        checkpoint(docs), ["doc_id", "text_crc32"], HashRing(shards)
    ).select(
        *docs.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and failed adaptive rules."""
    results_df = apply_quality_rules(
        with_quality_metrics(read_corpus(spark, source)).drop("text")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_signals = F.array_join("failed_signals", ", ").alias("failed_signals")
    return results_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_signals
    )


def embedding_components(spark: SparkSession, source: Location) -> DataFrame:
    """Return each embedding's edge count and connected component at cosine similarity >= 0.95."""
    components_df = cluster_embeddings(read_corpus(spark, source, "embeddings"))
    return components_df.select("vec_id", "n_links", "component_id", "kept")
