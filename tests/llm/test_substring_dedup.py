import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from plantlytics.llm import substring_dedup
from plantlytics.llm.frames import MAX_BUCKET_TASKS
from plantlytics.llm.queries import read_corpus, repeated_passages
from plantlytics.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    make_documents,
    replace_words,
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
    create_session_with_settings,
)


def brute_force(texts, window_size=35):
    """Return ``(word count, removed word count, remaining words)`` for each text."""
    return [
        (
            len(words),
            len(removed_positions),
            [word for i, word in enumerate(words) if i not in removed_positions],
        )
        for words, removed_positions in zip(
            map(words_of, texts), find_repeated_positions(texts, window_size)
        )
    ]


def make_edge_case_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 35,
        "b " * 36,
        "c d " * 700,
        prose(0, 3000, vocabulary=2),
    ]
    for length in (34, 35, 36, 200):
        shared = prose(("shared", length), length)
        texts += [
            shared,
            f"{prose(length, 20)}\n{shared.replace(' ', '\t ')} {prose(-length, 9)}",
        ]
    texts += [prose("case", 40), prose("case", 40).upper()]
    texts += [f"{prose('self', 50)} between {prose('self', 50)}"]
    texts += [
        f"{prose(n, n)} {prose('banner', 60)} {prose(n + 99, 40)}" for n in range(40)
    ]
    texts += [replace_words(prose("long", 60_000), 300, n) for n in range(2)]
    return texts


@pytest.mark.parametrize(
    "passages",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(bucket_bytes=60_000, most_frequent=20),
        SubstringDedupConfig(8, 8),
        SubstringDedupConfig(3, 1),
    ],
)
def test_matches_brute_force(spark, passages):
    texts = make_edge_case_texts()
    rows = (
        remove_duplicate_substrings(make_documents(spark, texts), passages)
        .orderBy("doc_id")
        .collect()
    )
    actual = [(row.n_words, row.n_removed, words_of(row.text)) for row in rows]
    assert actual == brute_force(texts, passages.window)
    assert all(row.text == text for row, text in zip(rows, texts) if not row.n_removed)


def test_handles_multiple_buckets_per_task(spark):
    texts = make_edge_case_texts()
    two_task_session = create_session_with_settings(
        spark, {MAX_BUCKET_TASKS.setting: 2}
    )
    result = remove_duplicate_substrings(
        make_documents(two_task_session, texts),
        SubstringDedupConfig(bucket_bytes=2_000),
    )
    expected = Counter(
        (n, n_removed) for n, (_, n_removed, _) in enumerate(brute_force(texts))
    )
    assert collect_multiset(result, "doc_id", "n_removed") == expected
    assert re.search(r"Exchange \w+\(\w+\(bucket#\d+\), 2\)", get_physical_plan(result))


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(substring_dedup, "scrambled", np.zeros_like)
    codes = np.array([1, 2, 0, 1, 2, 0, 0, 2, 1], np.int32)
    assert sorted(substring_dedup._find_duplicate_windows(codes, np.arange(7), 3)) == [
        0,
        3,
    ]


def test_frequent_phrase_does_not_cause_bucket_skew(spark):
    texts = [
        f"{prose(n, 20)} {prose('line', 25)} {prose(-n - 1, 20)}" for n in range(3000)
    ]
    batch = pa.record_batch(
        {"id_hash": range(3000), "text_hash": range(3000), "text": texts}
    )
    frequent_phrases = substring_dedup._find_frequent_phrases(
        make_documents(spark, texts), SubstringDedupConfig(), 20_000
    )

    def get_max_bucket_share(phrases):
        super_kmers = pa.concat_tables(
            substring_dedup._iter_super_kmers(
                batch, SubstringDedupConfig(), phrases, 100
            )
        )
        return np.bincount(super_kmers["bucket"]).max() / len(super_kmers)

    assert (
        get_max_bucket_share(frequent_phrases)
        < 0.02
        < 0.1
        < get_max_bucket_share(frequent_phrases[:0])
    )


def test_preserves_whitespace_in_remaining_text(spark):
    shared = prose(1, 35)
    docs = make_documents(
        spark, [f" First  line.\n{shared}\n\nLast\tline. ", f"{shared} end"]
    )
    expected = [(" First  line.\nLast\tline. ",), ("end",)]
    assert collect_multiset(remove_duplicate_substrings(docs), "text") == Counter(
        expected
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = prose(1, 40)
    text_b = prose(2, 40)
    text_c = prose(3, 40)
    pairs = [
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c + " x"),
        (None, "y"),
    ]
    result = remove_duplicate_substrings(
        make_documents_from_rows(spark, [(*pair, None, None) for pair in pairs])
    )
    expected = [(7, ""), (7, ""), (7, text_b), (None, ""), (None, "x"), (None, "y")]
    assert collect_multiset(result, "doc_id", "text") == Counter(expected)


def test_handles_empty_input_and_column_collisions(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
    result = remove_duplicate_substrings(
        with_clashing_columns(make_documents(spark, ["a b"]), "n_words", "id_hash")
    )
    assert preserves_passthrough_columns(result) and result.first().n_words == 2


def test_repeated_passages_matches_brute_force_on_sample_corpus(spark):
    source = get_sample_data_dir("sf0.01")
    docs = read_corpus(spark, source).collect()
    report = collect_by_key(repeated_passages(spark, source), "doc_id")
    for doc, (n_words, n_removed, remaining_words) in zip(
        docs, brute_force([doc.text for doc in docs])
    ):
        digest = sha256(" ".join(remaining_words).encode()).hexdigest()
        assert tuple(report[doc.doc_id]) == (doc.doc_id, n_words, n_removed, digest)
