import struct
import zlib
from itertools import accumulate
from math import log2

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plantlytics.llm.elias_fano import EliasFano
from plantlytics.llm.queries import (
    WORD_TOKENIZER_FILE,
    read_corpus,
    stored_token_ids,
    get_tokenizer_path,
)
from plantlytics.llm.token_store import read_segments, read_tokens, write_tokens
from plantlytics.llm.word_tokenizer import pack_ids, make_text_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_documents_from_rows,
    with_clashing_columns,
)
from tests.support import get_sample_data_dir

WORD_FILE = get_tokenizer_path(WORD_TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(WORD_FILE))
ENCODE = make_text_encoder(WORD_FILE.read_text(encoding="utf-8"), 2)


def expected_token_rows(pairs, tokenizer=REFERENCE_TOKENIZER, end_id=2):
    """Return the expected ``(doc_id, start, ids)`` rows in token store order."""
    pairs = sorted(
        pairs, key=lambda pair: (pair[0] is not None, pair[0], (pair[1] or "").encode())
    )
    sequences = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for _, text in pairs
    ]
    return list(
        zip(
            [doc_id for doc_id, _ in pairs],
            accumulate(map(len, sequences), initial=0),
            sequences,
        )
    )


def read_token_rows(spark, store_dir, doc_id_range=None):
    return sorted(
        map(tuple, read_tokens(spark, store_dir, doc_id_range).collect()),
        key=lambda row: row[1],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**45), min_size=1),
    st.integers(1, 40),
    st.data(),
)
def test_elias_fano_select_decodes_any_slice(gaps, repeats, data):
    values = np.cumsum(gaps * repeats)
    start = data.draw(st.integers(0, len(values) - 1))
    count = data.draw(st.integers(1, len(values) - start))
    assert (
        EliasFano.of(values).select(start, count).tolist()
        == values[start:][:count].tolist()
    )


def test_elias_fano_size_is_near_theoretical_minimum():
    encoded = EliasFano.of(
        np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    )
    total_bits = 8 * (
        len(encoded.low_bits) + len(encoded.high_bits) + len(encoded.select_samples)
    )
    assert total_bits / encoded.length < log2(1000) + 2.2


def test_elias_fano_rejects_unsorted_values_and_out_of_range_index():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).select(2)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.text("aAsStÉéßÿÀàíÍ×'9.,;!? \n\x0b\xa0\x1c\u0301Σİ漢<|>", max_size=20)
    | st.text()
)
def test_cached_encoder_matches_reference_tokenizer(text):
    ids = REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    assert ENCODE(text.encode()) == pack_ids(ids, 2)


def test_round_trip_across_multiple_parts_and_segments(pressed, tmp_path):
    pairs = [(n * 7919 % 1000 - 300, prose(n, n % 30)) for n in range(900)]
    pairs += [(doc_id, text) for doc_id in (None, 5, 5) for text in EDGE_CASE_TEXTS]
    pairs += [(2**62, prose("long", 180_000, 500)), (2**62 + 1, "last")]
    docs = make_documents_from_rows(pressed, [(*pair, None, None) for pair in pairs])
    write_tokens(with_clashing_columns(docs, "part"), WORD_FILE, tmp_path / "s", 2, 900)

    expected = expected_token_rows(pairs)
    assert read_token_rows(pressed, tmp_path / "s") == expected
    assert (
        read_segments(pressed, tmp_path / "s").filter("part > 0 AND number > 0").count()
    )
    in_range = [row for row in expected if row[0] is not None and 3 <= row[0] <= 290]
    assert read_token_rows(pressed, tmp_path / "s", (3, 290)) == in_range


def test_round_trip_with_bpe_tokenizer_and_ids_above_uint16(spark, tmp_path):
    path = get_tokenizer_path("byte_bpe_50k.json")
    write_tokens(
        make_documents(spark, EDGE_CASE_TEXTS), path, tmp_path / "s", end_id=70_000
    )
    expected = expected_token_rows(
        enumerate(EDGE_CASE_TEXTS), Tokenizer.from_file(str(path)), 70_000
    )
    assert read_token_rows(spark, tmp_path / "s") == expected


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_tokens(make_documents(spark, []), WORD_FILE, tmp_path / "s", 2)
    assert read_token_rows(spark, tmp_path / "s") == []
    with pytest.raises(FileExistsError):
        write_tokens(make_documents(spark, ["a"]), WORD_FILE, tmp_path / "s", 2)


def test_stored_token_ids_match_reference_on_sample_corpus(spark):
    source = get_sample_data_dir("sf0.001")
    pairs = read_corpus(spark, source).select("doc_id", "text").collect()
    assert sorted(map(tuple, stored_token_ids(spark, source).collect())) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in expected_token_rows(pairs)
    ]
