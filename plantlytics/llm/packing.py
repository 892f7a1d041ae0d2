"""Compress short chunks of a corpus for a shuffle.

More shuffle buckets mean smaller payloads, which compress poorly on their own. A dictionary shared
by all tasks compensates for this. It affects only the compressed size, never the content.
"""

from collections.abc import Callable
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COMPRESSION_LEVEL = 5
_DICTIONARY_BYTES = 256 << 10
_NUM_SAMPLES = 10_000
_SAMPLE_CHARACTERS = 300


@dataclass(frozen=True)
class Packing:
    """Zstandard codec with an optional dictionary trained on the corpus."""

    dictionary: bytes = b""

    @classmethod
    def fitted_to(cls, df: DataFrame, text_bytes: int) -> "Packing":
        """Train the dictionary on up to 10,000 short samples from the ``text`` column."""
        target_size = _NUM_SAMPLES * _SAMPLE_CHARACTERS
        chunks = F.regexp_extract_all(
            "text", F.lit(f"(?s).{{{_SAMPLE_CHARACTERS}}}"), 0
        )
        sample_df = df.select("text").sample(
            target_size / max(text_bytes, target_size), seed=0
        )
        samples = [
            chunk.encode()
            for (chunk,) in sample_df.select(F.explode(chunks)).take(_NUM_SAMPLES)
        ]
        try:
            dictionary = zstandard.train_dictionary(
                _DICTIONARY_BYTES, samples, k=200, d=6, level=_COMPRESSION_LEVEL
            )
        except zstandard.ZstdError:
            # Too little text to train a dictionary, so the compression ratio does not matter.
            return cls()
        return cls(dictionary.as_bytes())

    def packer(self) -> Callable[[bytes], bytes]:
        """Return a compression function. Create it once and reuse it across payloads."""
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, self._loaded(), write_dict_id=False
        ).compress

    def unpacker(self) -> Callable[[bytes], bytes]:
        """Return the decompression function that matches ``packer``."""
        return zstandard.ZstdDecompressor(self._loaded()).decompress

    def _loaded(self) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(self.dictionary)
