"""Parity sketches of shingle sets, and pigeonhole blocking keys for similarity joins.

Each shingle flips one bit of its set's sketch. Shared shingles cancel out, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. If that size is at most
d, the sketches match in at least one of any d + 1 segments.

Segments are wide enough that bit collisions are negligible, and each is represented by the XOR of
its shingle hashes. A copy folded to 16 bits per segment is used to compute Hamming distances.
Sets are grouped into size bands that determine the segment count, and each pair is compared in
the band of the larger set.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantlytics.llm.arrays import (
    SpanHasher,
    Words,
    lengths_to_offsets,
    concat_ranges,
    scrambled,
    is_run_start,
)

_FIRST_BAND = 128
_SHINGLES_PER_SEGMENT = 2


class HashSets(NamedTuple):
    """Flattened sets of hashes: set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)


class Sketches(NamedTuple):
    """One sketch for each set and each size band it is compared in.

    ``tolerance`` is the maximum number of segments in which a similar set can differ. ``keys``
    covers at least ``tolerance + 1`` segments, encoding each one's band, index and content.
    """

    set_number: np.ndarray
    band: np.ndarray
    tolerance: np.ndarray
    keys: HashSets
    folded: HashSets


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words (``shingle``) and minimum Jaccard similarity (``percent``)."""

    shingle: int = 5
    percent: int = 75

    def __post_init__(self):
        # Below 50%, the symmetric difference can exceed the size of the smaller set.
        if self.shingle < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "expected a shingle of 1 or more words, and 50 to 100 percent"
            )

    def most_different(self, size, other_size):
        """Return the maximum symmetric difference for similar sets of these sizes, unrounded."""
        return (size + other_size) * (100 - self.percent) / (100 + self.percent)

    def shingle_sets(self, texts: pa.Array) -> HashSets:
        """Return sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A non-empty text shorter than the shingle length is treated as a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, self.shingle)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = SpanHasher(words.hashes())(starts, np.repeat(lengths, counts))
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = is_run_start(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return HashSets(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    def sketches(self, sets: HashSets) -> Sketches:
        """Sketch each non-empty set in its size band, and in the next if that may hold a match."""
        band_limits = _FIRST_BAND << np.arange(32)
        max_match_size = sets.sizes * 100 // self.percent
        base_band = np.searchsorted(band_limits, sets.sizes)
        max_band = np.searchsorted(band_limits, max_match_size)
        non_empty_ids = np.flatnonzero(sets.sizes)
        cross_band_ids = np.flatnonzero(max_band > base_band)
        set_ids = np.concatenate([non_empty_ids, cross_band_ids])
        band = np.concatenate([base_band[non_empty_ids], max_band[cross_band_ids]])
        size = sets.sizes[set_ids]
        band_limit = band_limits[band]
        tolerance = self.most_different(
            size, np.minimum(max_match_size[set_ids], band_limit)
        ).astype(int)
        # High thresholds need few segments; lower ones need more to exceed their larger tolerance.
        num_segments = (
            band_limit // _SHINGLES_PER_SEGMENT
            if self.percent >= 75
            else band_limit * 2
        )

        hashes = sets.values[concat_ranges(sets.offsets[set_ids], size)]
        offsets = lengths_to_offsets(num_segments)
        segment_index = (hashes >> 32).astype(np.int64) & np.repeat(
            num_segments - 1, size
        )
        segment_index += np.repeat(offsets[:-1], size)
        segment_hashes = np.zeros(offsets[-1], np.uint64)
        folded = np.zeros(offsets[-1], np.uint16)
        np.bitwise_xor.at(segment_hashes, segment_index, hashes)
        np.bitwise_xor.at(
            folded, segment_index, np.uint16(1) << (hashes & 15).astype(np.uint16)
        )

        # Empty segments yield too many candidates, so use them only if a sketch has too few keys.
        is_key = segment_hashes != 0
        num_missing = tolerance + 1 - np.diff(lengths_to_offsets(is_key)[offsets])
        for sketch_index in np.flatnonzero(num_missing > 0):
            key_mask = is_key[offsets[sketch_index] : offsets[sketch_index + 1]]
            key_mask[np.flatnonzero(~key_mask)[: num_missing[sketch_index]]] = True
        key_offsets = lengths_to_offsets(is_key)[offsets]
        label_base = np.repeat((band << 40) - offsets[:-1], np.diff(key_offsets))
        segment_label = label_base + np.flatnonzero(is_key)
        keys = segment_hashes[is_key] ^ scrambled(segment_label.astype(np.uint64))
        folded = HashSets(folded.view(np.int64), offsets // 4)
        return Sketches(set_ids, band, tolerance, HashSets(keys, key_offsets), folded)
