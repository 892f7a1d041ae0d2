"""Test that queries return one well-defined row per input row when every input value is null."""

from hashlib import sha256

import pytest

from plantlytics.llm import queries
from tests.llm.corpus import DOCUMENT_SCHEMA

EMPTY_SHA256 = sha256(b"").hexdigest()
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("nulls")
    for table_name, schema in TABLE_SCHEMAS.items():
        null_row = (None,) * len(schema.split(","))
        spark.createDataFrame([null_row], schema).write.parquet(
            str(source_dir / f"{table_name}.parquet")
        )
    return source_dir


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.bpe_round_trip, (0, EMPTY_SHA256, EMPTY_SHA256)),
        (queries.language_predictions, (False, "und", 0, True)),
        (queries.jaccard_components, (0, None)),
        (queries.page_texts, (None, "", 0)),
        (queries.source_mix, (0, 0, 0, 0, None, "")),
        (queries.repeated_passages, (0, 0, EMPTY_SHA256)),
        (queries.stored_token_ids, (0, 1, 0x8B4D1797)),
        (queries.document_shards, (1, 0, "rows", 0, 0, None)),
        (queries.quality_verdicts, (0, 0, 0, 0, 0, True, False, "")),
        (queries.embedding_components, (0, None, True)),
    ],
)
def test_handles_all_null_row(spark, source, query, expected):
    assert list(map(tuple, query(spark, source).collect())) == [(None, *expected)]
