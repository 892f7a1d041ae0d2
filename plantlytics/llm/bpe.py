"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.arrays import (
    make_sliced_arrow_udf,
    flatten_lists,
    build_list_array,
)
from plantlytics.llm.frames import sanitize_text
from plantlytics.sources.tables import Location

# The split pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode White_Space characters, which is what \s matches in tiktoken.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# ASCII punctuation, CJK commas and full stop. Excludes the apostrophe, which can start a contraction.
_PUNCTUATION = r"!-&(-/:-@\[-`{-~\u3001\u3002\uff0c"
# ASCII letters, kana and common ideographs, which are letters in every Unicode version.
_LETTER = r"A-Za-z\u3041-\u3093\u30a1-\u30f6\u4e00-\u9fa5"

# Positions where a SPLIT_PATTERN match always ends, whether or not the text is truncated there.
_SAFE_BOUNDARY = re.compile(
    f"(?<=[^{_SPACE}])(?=[{_SPACE}])"
    f"|(?<=[{_LETTER}])(?=[0-9{_PUNCTUATION}])"
    f"|(?<=[0-9])(?=[{_LETTER}{_PUNCTUATION}])"
)
# The lookahead in SPLIT_PATTERN backtracks and overflows tiktoken's stack on long whitespace runs.
_LONG_WHITESPACE_RUN = re.compile(
    f"(?<![{_SPACE}])([{_SPACE}]{{4096,}})(?![^{_SPACE}])"
)


def read_ranks(path: Location) -> dict[bytes, int]:
    """Read a token-to-id mapping from a rank file with one base64 token and its id per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_at_safe_boundaries(text: str, chunk_length: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_length`` characters.

    Encoding the chunks separately produces the same token ids as encoding the whole text.
    """
    start = 0
    while len(text) - start > chunk_length and (
        boundary := _SAFE_BOUNDARY.search(text, start + chunk_length)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_chunk(
    encoding: tiktoken.Encoding, chunk: str, target_length: int
) -> list[int]:
    if len(chunk) <= 2 * target_length:
        return encoding.encode_ordinary(chunk)
    ids = []
    for i, part in enumerate(_LONG_WHITESPACE_RUN.split(chunk)):
        ids += (
            encoding._encode_single_piece(part)
            if i % 2
            else encoding.encode_ordinary(part)
        )
    return ids


class BytePairCodec:
    """Encodes text to token ids and decodes them back, without a shuffle.

    The rank file is read once and broadcast; its size scales with the vocabulary. No special
    tokens are defined, so text that looks like one is encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, rank_file: Location, piece_length: int = 32_768
    ):
        encoding = tiktoken.Encoding(
            Path(rank_file).name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=read_ranks(rank_file),
            special_tokens={},
        )
        self._encoding = spark.sparkContext.broadcast(encoding)
        self._piece_length = piece_length

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` for ``text`` without truncation. Null or empty text gives an empty list."""
        broadcast_encoding = self._encoding
        chunk_length = self._piece_length

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids, offsets = array("i"), [0]
            for text in texts.to_pylist():
                for chunk in split_at_safe_boundaries(text, chunk_length):
                    ids.fromlist(
                        _encode_chunk(broadcast_encoding.value, chunk, chunk_length)
                    )
                offsets.append(len(ids))
            return build_list_array(np.array(offsets), np.frombuffer(ids, np.int32))

        return docs.withColumn(
            "token_ids",
            make_sliced_arrow_udf(encode_texts, "array<int>")(sanitize_text()),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column. A null list gives empty bytes.

        The output is binary because a slice of a document's ids may end mid-character. Null ids are
        skipped, and an out-of-vocabulary id raises an error.
        """
        broadcast_encoding = self._encoding

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            offsets, ids = flatten_lists(id_lists)
            decode = broadcast_encoding.value.decode_bytes
            return pa.array(
                [decode(ids[start:end].tolist()) for start, end in pairwise(offsets)],
                pa.binary(),
            )

        ids = F.col("token_ids")
        has_nulls = F.array_contains(ids, -1).isNull()
        non_null_ids = F.when(has_nulls, F.array_compact(ids)).otherwise(ids)
        return df.withColumn(
            "decoded", make_sliced_arrow_udf(decode_ids, "binary")(non_null_ids)
        )
