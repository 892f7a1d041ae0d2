"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the columns of ``docs``. Handling of nulls, empty texts and
duplicate rows is defined by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.bpe import BytePairCodec
from plantlytics.llm.jaccard_join import drop_near_duplicates
from plantlytics.llm.mixing import mix_documents
from plantlytics.llm.quality import drop_low_quality
from plantlytics.llm.queries import (
    RANK_FILE,
    TRAINING_MIX,
    read_corpus,
    get_tokenizer_path,
)
from plantlytics.llm.substring_dedup import remove_duplicate_substrings
from plantlytics.operators.lineage import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents that lose all their words."""
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, text_length).otherwise(
            F.col("document.n_chars")
        )
        updated_doc = updated_doc.withField("n_chars", n_chars)
    return remaining_df.select(updated_doc.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting each zero, one or two times.

    Documents are never truncated, so a source may miss its target by up to one document's length.
    """
    return mix_documents(docs, TRAINING_MIX, whole=True)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and an ``n_tokens`` count."""
    encoded_df = BytePairCodec(spark, get_tokenizer_path(RANK_FILE)).encode(docs)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediates as Parquet in the shared folder."""
    docs = read_corpus(spark, sf_dir)
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize_to_parquet(docs) if index else docs, sf_dir)
    return docs
