import pytest

import corpus_pipeline
from plantlytics.llm.bpe import BytePairCodec
from plantlytics.llm.queries import RANK_FILE, get_tokenizer_path
from plantlytics.operators.lineage import materialize_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    make_documents,
    replace_words,
    prose,
    make_documents_from_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_by_key


def test_each_stage_produces_expected_output(spark):
    clean_texts = {n: prose(n, 200) for n in range(60)}
    passage = prose("passage", 55)
    dirty_texts = {
        100: clean_texts[1],
        101: replace_words(clean_texts[2], 2, 0),
        102: prose("junk", 100).replace(" ", "### "),
        103: None,
        104: f"{prose('before', 100)}\n{passage}",
        105: f"{passage} {prose('after', 100)}",
        106: passage,
    }
    rows = [
        (n, text, "en", f"s{n % 3}") for n, text in (clean_texts | dirty_texts).items()
    ]
    docs = make_documents_from_rows(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_to_parquet(stage(spark, results[-1], "unused")))
    _, filtered, deduped, substring_deduped, mixed, encoded = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert set(collect_by_key(filtered, "doc_id")) == {
        *clean_texts,
        100,
        101,
        104,
        105,
        106,
    }
    assert set(collect_by_key(deduped, "doc_id")) == {*clean_texts, 104, 105, 106}
    expected_texts = clean_texts | {
        104: prose("before", 100) + "\n",
        105: prose("after", 100),
    }
    assert {
        row.doc_id: row.text for row in substring_deduped.collect()
    } == expected_texts
    mixed = mixed.collect()
    assert sum(len(words_of(row.text)) for row in mixed) == pytest.approx(
        1.5 * 12_200, abs=600
    )
    assert all(
        row.text == expected_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    decoded = (
        BytePairCodec(spark, get_tokenizer_path(RANK_FILE)).decode(encoded).collect()
    )
    assert sorted(row.decoded.decode() for row in decoded) == sorted(
        row.text for row in mixed
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_column_collisions(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(1, 50)]
    rows = [(doc_id, text, None, None) for doc_id in (None, 1, 1) for text in texts]
    docs = make_documents_from_rows(spark, [*rows, (2, prose(2, 50_000), None, None)])
    docs = with_clashing_columns(
        docs, "kept", "size", "n_words", "component_id", "shard"
    )
    result = materialize_to_parquet(
        dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    )
    assert preserves_passthrough_columns(result)
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes


def test_empty_input_produces_no_tokens(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns
