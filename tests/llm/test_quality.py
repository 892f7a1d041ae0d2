import re

import numpy as np
import pytest

from plantlytics.llm.quality import (
    QualityRules,
    QualitySignal,
    apply_quality_rules,
    drop_low_quality,
    with_quality_metrics,
    build_signal_sketch,
    compute_thresholds,
)
from plantlytics.llm.queries import quality_verdicts, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    make_documents,
    prose,
    find_repeated_positions,
    make_documents_from_rows,
    collect_multiset,
    with_clashing_columns,
    words_of,
)
from tests.support import (
    collect_by_key,
    get_physical_plan,
    get_sample_data_dir,
    get_column_values,
)

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_repeat_words = len(find_repeated_positions([text], 8)[0])
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def make_text_with_symbols(seed):
    return prose(seed, 60).replace(" ", "* ")


def test_metrics_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "x\nx\n \n \nx \nx\r\ny\nx"]
    texts += [prose(1, 19), prose(1, 20)]
    texts += [
        f"{prose(2, 15)} {prose(3, n_filler_words)} {prose(2, 15)}"
        for n_filler_words in (69, 70)
    ]
    texts += [prose(n, 40 * n, vocabulary=2 + n % 2) for n in range(12)] + [
        prose(5, 150_000, 6)
    ]
    rows = collect_by_key(
        apply_quality_rules(with_quality_metrics(make_documents(spark, texts))),
        "doc_id",
    )
    actual = [get_column_values(rows[n], METRIC_COLUMNS) for n in range(len(texts))]
    assert actual == list(map(brute_force, texts))
    assert not any(row.kept for row in rows.values() if row.base_failed)


def test_thresholds_depend_on_language_and_source(either_session):
    rows = [(n, prose(n, 60), "en", "news") for n in range(400)]
    rows += [(n, make_text_with_symbols(n), "en", None) for n in range(400, 510)]
    rows += [
        (n, make_text_with_symbols(n), "xx", f"small{n % 3}") for n in range(510, 630)
    ]
    group_by_doc_id = {
        1000: ("en", "news"),
        1001: ("en", "rare"),
        1002: ("en", None),
        1003: ("xx", "rare"),
    }
    rows += [
        (doc_id, make_text_with_symbols(0), *group)
        for doc_id, group in group_by_doc_id.items()
    ]
    result = apply_quality_rules(
        with_quality_metrics(make_documents_from_rows(either_session, rows))
    )
    rejected = {
        row.doc_id: row.failed_signals for row in result.where("NOT kept").collect()
    }
    assert rejected == {1000: ["symbols"], 1001: ["symbols"]}


def test_low_quality_texts_fail_expected_signals(spark):
    bad_text_by_signal = {
        "word_length": " ".join(prose(n, 4).replace(" ", "") for n in range(30)),
        "letterless_words": " ".join(map(str, range(10_000, 10_040))),
        "repeated_lines": "\n".join(prose(n, 1, 20) + "word" for n in range(60)),
        "vocabulary": " ".join(f"cheap{prose(n, 1, 6)}" for n in range(80)),
    }
    docs = make_documents(
        spark, [*bad_text_by_signal.values(), *(prose(n, 80) for n in range(100))]
    )
    rejected = (
        apply_quality_rules(with_quality_metrics(docs))
        .where("NOT kept")
        .orderBy("doc_id")
        .collect()
    )
    assert len(rejected) == len(bad_text_by_signal)
    assert all(
        name in row.failed_signals for name, row in zip(bad_text_by_signal, rejected)
    )


def test_sketches_merge_and_estimate_quartiles_within_tolerance(spark):
    rules = QualityRules(
        signals=[QualitySignal("size", "id", 0.0, too_low=True)], reach=0.0
    )
    df = spark.range(1, 4001).selectExpr("id", "'en' AS lang", "'web' AS source")
    sketches = [
        build_signal_sketch(df.where(predicate), rules.signals)
        for predicate in ("id % 3 = 0", "id % 3 > 0")
    ]
    thresholds_df = compute_thresholds(sketches[0].union(sketches[1]), rules)
    assert collect_multiset(thresholds_df) == collect_multiset(
        compute_thresholds(build_signal_sketch(df, rules.signals), rules)
    )
    assert get_column_values(thresholds_df.first(), "low high") == pytest.approx(
        (1000, 3000), rel=0.01
    )


def test_quality_verdicts_match_labels_on_sample_corpus(spark):
    source = get_sample_data_dir("sf0.01")
    verdicts = collect_by_key(quality_verdicts(spark, source), "doc_id")
    for doc in read_corpus(spark, source).collect():
        assert get_column_values(verdicts[doc.doc_id], METRIC_COLUMNS) == brute_force(
            doc.text
        )
    label_rows = read_corpus(spark, source, "labels").collect()
    labelled_verdicts = [(row.quality, verdicts[row.doc_id]) for row in label_rows]
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labelled_verdicts
                if is_good and not row.base_failed
            ]
        )
        >= 0.99
    )
    assert (
        np.mean([row.kept for is_good, row in labelled_verdicts if not is_good]) <= 0.05
    )


def test_physical_plans_contain_no_python_udfs(spark):
    metrics_df = with_quality_metrics(
        read_corpus(spark, get_sample_data_dir("sf0.001"))
    )
    for df in (
        metrics_df,
        build_signal_sketch(metrics_df),
        apply_quality_rules(metrics_df),
    ):
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def test_handles_empty_input_duplicate_rows_and_column_collisions(spark):
    assert drop_low_quality(make_documents(spark, [])).collect() == []
    assert drop_low_quality(make_documents(spark, [None, ""])).collect() == []
    duplicates_df = make_documents_from_rows(
        spark, [(None, prose(1, 50), None, None)] * 2
    )
    docs = with_clashing_columns(duplicates_df, "kept", "n_words")
    assert drop_low_quality(docs).collect() == docs.collect()
    assert preserves_passthrough_columns(
        apply_quality_rules(with_quality_metrics(docs))
    )
