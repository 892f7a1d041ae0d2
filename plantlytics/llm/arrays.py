"""Array helpers for task code: batches of bounded size, words, and hashes of word windows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_SLICE_SIZE = 1 << 20
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def iter_slices(
    values: pa.Array, size: int = _SLICE_SIZE, least: int = 16
) -> Iterator[slice]:
    """Cut texts or lists into runs of about ``size`` bytes or elements, never within a value.

    Each value counts as ``least`` at least, which bounds the number of values in a run.
    """
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = np.maximum(measure(values).fill_null(0).to_numpy(), least)
    starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // size).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def make_sliced_arrow_udf(
    function: Callable[[pa.Array], pa.Array], returns: str, least: int = 16
) -> Callable[[Column], Column]:
    """An Arrow UDF that hands its column to ``function`` in slices of bounded size."""

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for part in iter_slices(values, least=least):
                yield function(values[part])
        release_memory()

    in_slices.__name__ = function.__name__
    return F.arrow_udf(in_slices, returns)


def release_memory() -> None:
    """Hand freed memory back at the end of a task; an idle worker would keep its peak otherwise."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def coalesce_tables(tables: Iterable[pa.Table], size: int) -> Iterator[pa.Table]:
    """Combine small tables into ones of about ``size`` bytes; empty ones vanish."""
    waiting, held = [], 0
    for table in filter(len, tables):
        waiting.append(table)
        held += table.nbytes
        if held >= size:
            combined = pa.concat_tables(waiting).combine_chunks()
            waiting = []
            held = 0
            yield combined
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs from the one before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position of each run of equal values."""
    return np.flatnonzero(is_run_start(*columns))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length`` one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """The lists ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and values of lists of numbers; a null list counts as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy()


def scrambled(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers; the constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The words of several texts: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of them null, at ASCII white space."""
        split = pc.ascii_split_whitespace(texts)
        values = split.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(split).to_numpy())
        is_word = pc.binary_length(values).to_numpy() > 0
        if is_word.all():
            return cls(values, offsets)
        return cls(values.filter(is_word), lengths_to_offsets(is_word)[offsets])

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        coded = self.values.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[coded.indices.to_numpy()]

    def joined(self) -> pa.Array:
        """Each text with one space between its words."""
        space = pa.scalar(" ", self.values.type)
        return pc.binary_join(build_list_array(self.offsets, self.values), space)


class SpanHasher:
    """Hashes any run of words in constant time, from polynomial prefix sums of their hashes."""

    def __init__(self, word_hashes: np.ndarray):
        count = len(word_hashes)
        powers = np.cumprod(np.full(count, _ROLLING_HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(count, pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return scrambled(sums * self._inverses[starts])
