"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 values. For each bit, a logistic classifier over hashed
byte n-grams separates the +1 languages from the -1 languages. Codewords differ in many bits, so
decoding tolerates some classifier errors (Dietterich and Bakiri, 1995). The prediction is the
language with the lowest codeword loss, weighting bits by reliability for that language (Escalera,
Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.arrays import (
    make_sliced_arrow_udf,
    lengths_to_offsets,
    iter_slices,
)
from plantlytics.llm.frames import (
    checkpoint_and_coalesce,
    make_temp_column_names,
    sanitize_text,
)
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.ranking import top_per_group
from plantlytics.operators.sizing import broadcast_within_limit
from plantlytics.sources.tables import Location

UNDETERMINED = "und"

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_EXAMPLES_PER_TASK = 500
_MINIBATCH_SIZE = 16
_LEARNING_RATE = 0.5
_SNIPPET_BYTES = (8, 24, 80)
# Feature vectors are dense, so even a short text counts as this size when slicing batches.
_MIN_TEXT_SIZE = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the language identification model.

    Training uses at most ``examples_per_language`` distinct full texts per language, sampled by
    a seeded hash. To bound model size, more than ``max_languages`` labels raises an error.
    """

    examples_per_language: int = 1000
    steps: int = 250
    seed: int = 0
    max_languages: int = 1000


def generate_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Return a code matrix with one row of +1 and -1 values per language.

    Small language sets use an exhaustive code, with one bit per binary split. Larger sets use
    whichever of several random codes has the greatest minimum Hamming distance.
    """
    if num_languages < 2:
        return np.ones((num_languages, 1), np.float32)
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << (num_languages - 1))
        return ((splits >> np.arange(num_languages)[:, None]) % 2 * 2 - 1).astype(
            np.float32
        )
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1, ceil(10 * log2(num_languages))
    )
    candidates = (
        rng.permuted(balanced_code, axis=0).astype(np.float32) for _ in range(100)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def extract_ngram_features(texts: list[bytes]) -> np.ndarray:
    """Return a unit vector per text: square roots of hashed 1- to 4-byte n-gram frequencies."""
    features = np.empty((len(texts), _NUM_FEATURES), np.float32)
    for row, text in zip(features, texts):
        padded = b" " + text + b"    "
        four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
        row[:] = 0
        for start in range(0, len(four_grams), 1 << 20):
            chunk = four_grams[start : start + (1 << 20)].copy()
            ngrams = np.concatenate(
                [chunk & 0xFF, chunk & 0xFFFF, chunk & 0xFFFFFF, chunk]
            )
            row += np.bincount(
                ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS, minlength=_NUM_FEATURES
            )
        row /= 4 * len(four_grams)
    return np.sqrt(features, out=features)


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model: one classifier per bit, plus each language's codeword and per-bit accuracy."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    accuracy: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins into language probabilities for each text."""
        reliability = self.accuracy / self.accuracy.mean(axis=1, keepdims=True)
        loss = sum(
            np.logaddexp(0, -bit * margins) @ (reliability * (self.code == bit)).T
            for bit in (1.0, -1.0)
        )
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, docs: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, using only the full ``text``.

        A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Ties are
        broken by language sort order. Null texts and texts without letters get ``und`` with score 0
        and are marked ambiguous. The same applies to every text if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def predict_batch(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_model.value)
            # Two padding columns make "und" the default for all-zero scores and ensure a runner-up.
            scores = np.zeros((len(texts), 2 + len(model.languages)))
            if model.languages:
                scores[:, 2:] = model.decode(
                    extract_ngram_features(_to_lowercase_bytes(texts)) @ model.weights
                )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            scores[~has_letter] = 0
            second_best, best = np.sort(scores, axis=1)[:, -2:].T
            labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages])
            columns = [
                labels.take(scores.argmax(axis=1)),
                best,
                best - second_best < min_score_gap,
            ]
            return pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "ambiguous"]
            )

        return_type = "struct<lang_pred: string, score: double, ambiguous: boolean>"
        [prediction_col] = make_temp_column_names(docs, "found")
        return (
            docs.withColumn(
                prediction_col,
                make_sliced_arrow_udf(predict_batch, return_type, _MIN_TEXT_SIZE)(
                    sanitize_text()
                ),
            )
            .withColumns(
                {
                    name: F.col(prediction_col)[name]
                    for name in ("lang_pred", "score", "ambiguous")
                }
            )
            .drop(prediction_col)
        )

    def save(self, spark: SparkSession, folder: Location) -> None:
        """Write the model to a new folder as Parquet, with one row per bit."""
        columns = zip(
            self.code.T.tolist(), self.weights.T.tolist(), self.accuracy.T.tolist()
        )
        rows = [(bit, self.languages, *values) for bit, values in enumerate(columns)]
        array_fields = "code array<float>, weights array<float>, accuracy array<double>"
        schema = f"bit int, languages array<string>, {array_fields}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> "LanguageModel":
        """Load a model written by ``save``."""
        rows = sorted(spark.read.parquet(str(folder)).collect())
        _, languages, code, weights, accuracy = zip(*rows)
        return cls(
            languages[0],
            np.float32(code).T,
            np.float32(weights).T,
            np.array(accuracy).T,
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Examples are split evenly across tasks, each task fits all bits, and the weights are averaged.
    """
    examples, languages, num_tasks = _sample_examples(docs, config)
    code = generate_codewords(len(languages), config.seed)
    num_bits = code.shape[1]

    def encode_labels(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()

    def fit_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])
        flat_weights = _fit_bit_classifiers(
            _to_lowercase_bytes(rows["text"]), encode_labels(rows), code, config
        ).ravel()
        return pa.table(
            {
                "cell": np.flatnonzero(flat_weights),
                "weight": flat_weights[flat_weights != 0],
            }
        )

    shard_weights = examples.groupBy(F.col("rank") % num_tasks).applyInArrow(
        fit_shard, "cell long, weight float"
    )
    flat_indices, weight_sums = (
        shard_weights.groupBy("cell").sum("weight").toArrow().columns
    )
    weights = np.zeros((_NUM_FEATURES, num_bits), np.float32)
    weights.flat[flat_indices.to_numpy()] = weight_sums.to_numpy() / num_tasks

    def evaluate_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], least=_MIN_TEXT_SIZE):
                labels = encode_labels(batch[row_slice])
                margins = (
                    extract_ngram_features(
                        _to_lowercase_bytes(batch["text"][row_slice])
                    )
                    @ weights
                )
                flat_index = labels[:, None] * num_bits + np.arange(num_bits)
                is_correct = margins * code[labels] > 0
                yield pa.record_batch(
                    {"cell": flat_index.ravel(), "correct": is_correct.ravel()}
                )

    smoothed_accuracy = (F.count_if("correct") + 1) / (F.count("*") + 2)
    bit_results = examples.mapInArrow(evaluate_bits, "cell long, correct boolean")
    accuracy = np.ones(code.shape)
    for flat_index, bit_accuracy in (
        bit_results.groupBy("cell").agg(smoothed_accuracy).collect()
    ):
        accuracy.flat[flat_index] = bit_accuracy
    return LanguageModel(languages, code, weights, accuracy)


def _sample_examples(
    docs: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, list[str], int]:
    """Return sampled ``(lang, rank, text)`` rows, their languages and the training task count."""
    labelled = (
        docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "text"))
    )
    hashes, _ = checkpoint_and_coalesce(labelled.select("lang", "draw").distinct())
    counts, _ = checkpoint_and_coalesce(hashes.groupBy("lang").count())
    languages = sorted(row.lang for row in counts.take(config.max_languages + 1))
    if len(languages) > config.max_languages:
        raise ValueError(
            f"more than {config.max_languages} languages; raise max_languages"
        )
    # Hashes are uniform over 64 bits, so prefilter to about twice the sample size before ranking.
    sample_size = config.examples_per_language
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 2 * sample_size + 100
    candidates = hashes.join(F.broadcast(counts), "lang").filter(is_candidate)
    sampled, stats = checkpoint_and_coalesce(
        top_per_group(candidates, ["lang"], ["draw"], sample_size, "rank")
    )
    num_tasks = max(ceil(stats["rows"] / _EXAMPLES_PER_TASK), 1)
    num_tasks = min(num_tasks, ceil(config.examples_per_language / 100))
    examples = labelled.join(
        broadcast_within_limit(sampled, stats["rows"]), ["lang", "draw"]
    )
    deduplicated = examples.select("lang", "rank", "text").distinct()
    return checkpoint(deduplicated.coalesce(num_tasks)), languages, num_tasks


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _fit_bit_classifiers(
    texts: list[bytes], labels: np.ndarray, code: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Fit logistic regression for all bits at once using AdaGrad.

    Languages are sampled uniformly. Each text is augmented with short snippets, because full texts
    are so easy to classify that training on them alone would not generalize to short ones.
    """
    rng = np.random.default_rng(config.seed)
    sampling_offsets = lengths_to_offsets((1 << 40) // np.bincount(labels)[labels])
    weights = np.zeros((_NUM_FEATURES, code.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 0.01)
    for _ in range(config.steps * ceil(len(code) / 4)):
        draws = rng.integers(sampling_offsets[-1], size=_MINIBATCH_SIZE)
        batch_indices = np.searchsorted(sampling_offsets, draws, side="right") - 1
        batch = [texts[row] for row in batch_indices]
        for length in _SNIPPET_BYTES:
            starts = rng.integers(
                [max(len(texts[row]) - length, 0) + 1 for row in batch_indices]
            )
            batch += [
                texts[row][start : start + length]
                for row, start in zip(batch_indices, starts)
            ]
        features = extract_ngram_features(batch)
        targets = np.tile(code[labels[batch_indices]], (1 + len(_SNIPPET_BYTES), 1))
        gradient = features.T @ ((np.tanh(features @ weights / 2) - targets) / 2)
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights
