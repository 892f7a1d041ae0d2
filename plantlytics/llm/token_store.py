"""On-disk token storage: a concatenated id array with Elias-Fano encoded document boundaries.

The array is split at document boundaries into segments of a few megabytes. A store folder contains:

- ``segments``: each segment's ``part`` and ``number``, token ids (unsigned little-endian integers),
  document ids, and document boundaries (about 2 + log2(mean length) bits each);
- ``parts``: the starting token offset of each partition, i.e. the output of one task.

Parquet is only a container for the segments. Writes go through Spark's commit protocol, so a lost
executor leaves no partial files, and any storage system that Spark supports can be used.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from plantlytics.llm.arrays import (
    coalesce_tables,
    build_list_array,
    lengths_to_offsets,
    iter_slices,
)
from plantlytics.llm.elias_fano import EliasFano
from plantlytics.llm.frames import sanitize_text
from plantlytics.llm.word_tokenizer import get_id_width, pack_ids, make_text_encoder
from plantlytics.sources.folders import Folder
from plantlytics.sources.tables import Location

_BOUNDARIES_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "low_width": pa.int32(),
        "low_bits": pa.binary(),
        "high_bits": pa.binary(),
        "select_samples": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "boundaries": _BOUNDARIES_TYPE,
        "id_width": pa.int32(),
        "ids": pa.binary(),
    }
)
# Parquet's defaults are tuned for small rows and would buffer hundreds of segments.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 32 << 20,
}


def write_tokens(
    docs: DataFrame,
    tokenizer_file: Location,
    folder: Location,
    end_id: int,
    segment_bytes: int = 2 << 20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new folder.

    Documents are sorted by ``doc_id`` (ascending, nulls first), then by text. A null or empty
    text is encoded as just ``end_id``. The folder is published only after the write completes.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_width = get_id_width(Tokenizer.from_str(tokenizer_json), end_id)
    # The broadcast is vocabulary-sized. Workers reuse it, and its cached encoder, across tasks.
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        state = broadcast_state.value
        end_token = pack_ids([end_id], id_width)
        for batch in batches:
            if "encode" not in state:
                state["encode"] = make_text_encoder(state["definition"], id_width)
            for row_slice in iter_slices(batch["text"], max(segment_bytes // 2, 1)):
                ids = [
                    state["encode"](text) + end_token
                    for text in batch["text"][row_slice].to_pylist()
                ]
                yield pa.table(batch[row_slice].drop_columns("text")).append_column(
                    "ids", [ids]
                )

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for index, documents in enumerate(
            coalesce_tables(tokenize_batches(batches), segment_bytes)
        ):
            segment = _build_segment(documents, id_width) | {
                "number": index,
                "start_in_part": offset,
            }
            offset += segment["n_tokens"]
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)

    segments = (
        docs.select(
            F.col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
        )
        .repartitionByRange("doc_id", F.substring("text", 1, 256))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    with Folder(spark, folder).publishing() as staging:
        segments.write.options(**_WRITE_OPTIONS).parquet(f"{staging}/segments")
        part_sizes = (
            read_segments(spark, staging)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{staging}/parts"
        )


def read_segments(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the raw segments of a token store."""
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{folder}/segments"
    )


def read_tokens(
    spark: SparkSession, folder: Location, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, token_ids)`` for all documents, or for an inclusive range of ids.

    ``start`` is the document's offset in the full token array. With ``doc_id_range``, files outside
    the range are skipped and only the required boundaries in each segment are decoded.
    """
    segments = read_segments(spark, folder)
    if doc_id_range:
        min_id, max_id = doc_id_range
        segments = segments.where(
            (F.col("max_doc_id") >= min_id) & (F.col("min_doc_id") <= max_id)
        )
    # Small enough to broadcast: one row per task that wrote the store.
    part_offsets = F.broadcast(
        spark.read.schema("part int, part_start long").parquet(f"{folder}/parts")
    )

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _documents(batch.slice(row, 1).to_pylist()[0], doc_id_range)

    schema = "doc_id long, start long, token_ids array<int>"
    return segments.join(part_offsets, "part").mapInArrow(decode_segments, schema)


def _build_segment(documents: pa.Table, id_width: int) -> dict:
    boundaries = (
        lengths_to_offsets(pc.binary_length(documents["ids"]).to_numpy()) // id_width
    )
    return {
        "part": documents["part"][0].as_py(),
        "n_tokens": int(boundaries[-1]),
        "min_doc_id": pc.min(documents["doc_id"]).as_py(),
        "max_doc_id": pc.max(documents["doc_id"]).as_py(),
        "doc_ids": documents["doc_id"].to_pylist(),
        "boundaries": EliasFano.of(boundaries)._asdict(),
        "id_width": id_width,
        "ids": b"".join(documents["ids"].to_pylist()),
    }


def _documents(
    segment: dict, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = segment["doc_ids"]
    doc_indices = [
        index
        for index, doc_id in enumerate(doc_ids)
        if not doc_id_range
        or (doc_id is not None and doc_id_range[0] <= doc_id <= doc_id_range[1])
    ]
    if doc_indices:
        offsets = EliasFano(**segment["boundaries"]).select(
            doc_indices[0], len(doc_indices) + 1
        )
        ids = np.frombuffer(segment["ids"], f"<u{segment['id_width']}")[
            offsets[0] : offsets[-1]
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_ids[doc_indices[0] : doc_indices[-1] + 1], pa.int64()
                ),
                "start": segment["part_start"]
                + segment["start_in_part"]
                + offsets[:-1],
                "token_ids": build_list_array(
                    offsets - offsets[0], ids.astype(np.int32)
                ),
            }
        )
