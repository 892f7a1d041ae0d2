from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlytics.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    read_ranks,
    split_at_safe_boundaries,
)
from plantlytics.llm.queries import (
    RANK_FILE,
    bpe_round_trip,
    read_corpus,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_by_key, get_sample_data_dir

REFERENCE_ENCODING = tiktoken.Encoding(
    "plain",
    pat_str=SPLIT_PATTERN,
    mergeable_ranks=read_ranks(get_tokenizer_path(RANK_FILE)),
    special_tokens={},
)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, get_tokenizer_path(RANK_FILE), piece_length=50)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.text("ab sStlrev'9.,_\n\t\xa0\x1c\x85\u2003é漢。\u0301😀", max_size=30),
    st.integers(1, 4),
)
def test_chunked_encoding_matches_full_text_encoding(text, chunk_length):
    chunks = list(split_at_safe_boundaries(text, chunk_length))
    assert "".join(chunks) == text
    assert sum(
        map(REFERENCE_ENCODING.encode_ordinary, chunks), []
    ) == REFERENCE_ENCODING.encode_ordinary(text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 200_000),
        "x" * 20_000,
        "a" + " \n" * 3000 + " b  ",
    ]
    rows = collect_by_key(
        codec.decode(codec.encode(make_documents(spark, texts))), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == REFERENCE_ENCODING.encode_ordinary(text or "")
        assert rows[doc_id].decoded == (text or "").encode()


def test_long_whitespace_run_does_not_overflow_regex(spark, codec):
    [row] = codec.decode(
        codec.encode(make_documents(spark, [" " * 1_500_000 + "end"]))
    ).collect()
    assert row.decoded == row.text.encode()
    assert row.token_ids[-1:] == REFERENCE_ENCODING.encode_ordinary(" end")


def test_decode_returns_raw_bytes_for_partial_characters(spark, codec):
    first, *rest = REFERENCE_ENCODING.encode_ordinary("😀")
    token_rows = [([first],), (rest,), (None,), ([None, first],)]
    rows = codec.decode(
        spark.createDataFrame(token_rows, "token_ids array<int>")
    ).collect()
    assert rows[0].decoded + rows[1].decoded == "😀".encode()
    assert [row.decoded for row in rows[2:]] == [b"", rows[0].decoded]


def test_invalid_utf8_bytes_become_replacement_characters(spark, codec):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT string(unhex('61FF62')) AS text")
    assert codec.decode(codec.encode(docs)).first().decoded == "a\ufffdb".encode()


def test_empty_input_and_column_name_collisions(spark, codec):
    assert codec.decode(codec.encode(make_documents(spark, []))).collect() == []
    docs = with_clashing_columns(make_documents(spark, ["hi"]), "token_ids", "decoded")
    result = codec.decode(codec.encode(docs))
    assert preserves_passthrough_columns(result) and result.first().decoded == b"hi"


def test_report_contains_token_counts_and_digests(spark):
    report = collect_by_key(
        bpe_round_trip(spark, get_sample_data_dir("sf0.001")), "doc_id"
    )
    for doc in read_corpus(spark, get_sample_data_dir("sf0.001")).collect():
        token_ids = REFERENCE_ENCODING.encode_ordinary(doc.text)
        texts = " ".join(map(str, token_ids)), doc.text
        digests = [sha256(text.encode()).hexdigest() for text in texts]
        assert tuple(report[doc.doc_id]) == (doc.doc_id, len(token_ids), *digests)
