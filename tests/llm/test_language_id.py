import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantlytics.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    _sample_examples,
    generate_codewords,
    fit_language_model,
)
from plantlytics.llm.queries import language_predictions, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    make_documents,
    make_documents_from_rows,
    with_clashing_columns,
)
from tests.support import get_sample_data_dir

FAST_TRAINING = TrainingConfig(steps=40)


def make_synthetic_text(language_id: int, seed: int, num_words: int = 30) -> str:
    """Generate text in a synthetic language. Languages share an alphabet but vary in syllables."""
    language_rng = random.Random(language_id)
    text_rng = random.Random(f"{language_id} {seed}")
    syllables = [
        "".join(language_rng.choices("abcdefghiklmnoprstu", k=2)) for _ in range(15)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


def make_labelled_documents(spark, num_languages: int, seeds: range):
    rows = [
        (s, make_synthetic_text(n, s), f"l{n}", None)
        for n in range(num_languages)
        for s in seeds
    ]
    return make_documents_from_rows(spark, rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_documents(spark, 4, range(30)), FAST_TRAINING
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codewords = generate_codewords(languages)
    distances = (codewords[:, None] != codewords[None]).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors(model):
    for language, codeword in enumerate(model.code):
        flipped_margins = 3 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.decode(flipped_margins).argmax(axis=1) == language).all()


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[2.0, -3.0]])
    predictions = [
        LanguageModel(["a", "b"], codewords, None, np.array([accuracy] * 2))
        .decode(margins)
        .argmax()
        for accuracy in ([1.0, 1.0], [1.0, 0.5])
    ]
    assert predictions == [1, 0]


def test_accuracy_on_held_out_documents(spark):
    source = get_sample_data_dir("sf0.01")
    rows = (
        language_predictions(spark, source)
        .join(read_corpus(spark, source), "doc_id")
        .collect()
    )
    held_out_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == 1000 and 200 < len(held_out_correct) < 300
    assert np.mean(held_out_correct) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_classifies_many_languages_with_random_codewords(spark):
    model = fit_language_model(
        make_labelled_documents(spark, 12, range(15)), FAST_TRAINING
    )
    predictions = model.predict(make_labelled_documents(spark, 12, range(100, 110)))
    assert predictions.filter("lang <> lang_pred").count() <= 1


def test_mixed_language_text_is_flagged_as_ambiguous(spark, model):
    texts = [
        make_synthetic_text(0, 99, 100 - percent)
        + " "
        + make_synthetic_text(1, 99, percent)
        for percent in range(101)
    ]
    rows = model.predict(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.ambiguous) for row in rows[::100]] == [
        ("l0", False),
        ("l1", False),
    ]
    assert any(row.ambiguous for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    for row in model.predict(make_documents(spark, EDGE_CASE_TEXTS)).collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in model.languages
        else:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)


def test_predict_does_not_truncate_long_text(spark, model):
    text = make_synthetic_text(0, 1, 20_000) + " " + make_synthetic_text(2, 1, 400_000)
    assert model.predict(make_documents(spark, [text])).first().lang_pred == "l2"


def test_training_ignores_invalid_and_duplicate_rows(spark, model):
    docs = make_labelled_documents(spark, 4, range(30))
    invalid_docs = make_documents_from_rows(
        spark, [(None, None, "l9", None), (1, "abc", None, None)]
    )
    retrained = fit_language_model(
        docs.union(docs).union(invalid_docs).repartition(5), FAST_TRAINING
    )
    assert retrained.languages == model.languages and np.allclose(
        retrained.weights, model.weights
    )


def test_sampling_caps_examples_per_language(spark):
    rows = [
        (n, make_synthetic_text(n % 50 == 0, n, 3), f"l{n % 50 == 0:d}", None)
        for n in range(1000)
    ]
    examples, _, _ = _sample_examples(
        make_documents_from_rows(spark, rows), TrainingConfig(examples_per_language=30)
    )
    assert dict(examples.groupBy("lang").count().collect()) == {"l0": 30, "l1": 20}


def test_single_language_and_empty_training_sets(spark):
    docs = make_documents(spark, ["some words"])
    assert (
        fit_language_model(docs, FAST_TRAINING).predict(docs).first().lang_pred == "en"
    )
    empty_model = fit_language_model(docs.filter(F.lit(False)), FAST_TRAINING)
    assert empty_model.predict(docs).first().lang_pred == "und"
    assert empty_model.predict(make_documents(spark, [])).collect() == []


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, tmp_path / "model")
    docs = with_clashing_columns(
        make_documents(spark, [make_synthetic_text(3, 77, 2)]), "score", "lang_pred"
    )
    predictions = LanguageModel.load(spark, tmp_path / "model").predict(docs)
    assert preserves_passthrough_columns(predictions)
    assert predictions.first().score == pytest.approx(model.predict(docs).first().score)
