"""Quality filters with adaptive thresholds per language and source, using only SQL functions.

Typical values vary: German words are long, and source code is full of symbols. Each signal's
distribution is therefore tracked in a quantile sketch per language and source, and a document
fails a rule if it lies far outside its group's interquartile range (IQR). Unlike a percentile
cutoff, this rejects nothing from a clean source.

The sketch counts values in logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019). Sketches
merge by adding counts, so the thresholds do not depend on how the rows are partitioned.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.llm.frames import (
    WORD_PATTERN,
    make_temp_column_names,
    sanitize_text,
    join_as_struct,
)
from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import checkpoint, checkpoint_with_metrics
from plantlytics.operators.sizing import broadcast_within_limit

# Characters that are rare in prose but common in markup, tables and spam.
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Adjacent buckets differ by this factor; values below the minimum are clamped to it.
_BUCKET_RATIO = 1.02
_MIN_VALUE = 1e-4


@dataclass(frozen=True)
class QualitySignal:
    """A SQL expression over the quality metrics, and which tails to check for outliers.

    ``least_spread`` is a lower bound on the IQR, so that a document is not rejected for a single
    symbol just because most documents in its group have none.
    """

    name: str
    expression: str
    least_spread: float
    too_low: bool = False
    too_high: bool = True


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.75, too_low=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.05),
    QualitySignal("letterless_words", "n_letterless_words / n_words", 0.08),
    QualitySignal("repeated_lines", "n_dup_lines / n_lines", 0.2),
    QualitySignal("repeated_words", "n_repeat_words / n_words", 0.1),
    # Herdan's C, which unlike the type-token ratio is nearly independent of document length.
    QualitySignal(
        "vocabulary", "ln(n_distinct_words + 1) / ln(n_words + 1)", 0.05, True, False
    ),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two base rules and the adaptive thresholds.

    A signal may lie up to ``reach`` times the IQR outside the quartiles. A language and source
    group with fewer than ``min_peers`` documents falls back to the language-level sketch, or to
    the corpus-level sketch if the language also has too few.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    signals: Sequence[QualitySignal] = SIGNALS
    reach: float = 3.0
    min_peers: int = 100


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full ``text``; all are 0 if it has no words.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines containing a word), ``n_dup_lines`` (duplicates of an earlier line), ``n_repeat_words``
    (words in a repeated 8-gram), ``n_distinct_words`` and ``n_letterless_words``.
    """
    words_col, lines_col = make_temp_column_names(docs, "words", "lines")
    temp_columns = {
        words_col: F.regexp_extract_all(sanitize_text(), F.lit(WORD_PATTERN), 0),
        lines_col: F.filter(
            F.split(sanitize_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    }
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": F.regexp_count(sanitize_text(), F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(F.col(words_col)),
        "n_distinct_words": F.size(F.array_distinct(words_col)),
        "n_letterless_words": F.size(F.filter(words_col, _has_no_letter)),
    }
    metric_columns = {name: count.cast("long") for name, count in counts.items()}
    return (
        docs.withColumns(temp_columns)
        .withColumns(metric_columns)
        .drop(words_col, lines_col)
    )


def apply_quality_rules(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``failed_signals`` and ``kept`` to documents with quality metrics.

    A null ``lang`` or ``source`` is treated as a regular value, and duplicate rows count
    separately. Texts without words fail the base rules. Documents that fail the base rules are
    excluded when computing thresholds. The input is checkpointed, so drop ``text`` first if only
    the rule results are needed.
    """
    is_too_short = F.col("n_words") < max(rules.min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = checkpoint(
        metrics_df.withColumn("base_failed", is_too_short | is_repetitive)
    )
    sketches_df = checkpoint(
        build_signal_sketch(metrics_df.filter("NOT base_failed"), rules.signals)
    )

    bounds_by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    thresholds = compute_thresholds(sketches_df, rules).groupBy(
        _peer_group().alias("key")
    )
    thresholds, stats = checkpoint_with_metrics(
        thresholds.agg(bounds_by_signal.alias("ranges"))
    )
    thresholds = broadcast_within_limit(thresholds, stats["rows"] * len(rules.signals))
    [thresholds_col] = make_temp_column_names(metrics_df, "limits")

    def flag_outlier(signal: QualitySignal) -> Column:
        value = F.expr(signal.expression)
        bounds = F.col(thresholds_col)["ranges"][signal.name]
        return F.when((value < bounds["low"]) | (value > bounds["high"]), signal.name)

    failures = F.array_compact(F.array(*map(flag_outlier, rules.signals)))
    return (
        join_as_struct(metrics_df, _peer_group(), thresholds, thresholds_col)
        .withColumn(
            "failed_signals",
            F.when(F.col("base_failed"), F.array()).otherwise(failures),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_signals) = 0"))
        .drop(thresholds_col)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass all rules, with their columns unchanged."""
    nested_df = docs.select("text", "lang", "source", F.struct("*").alias("document"))
    return (
        apply_quality_rules(with_quality_metrics(nested_df).drop("text"), rules)
        .filter("kept")
        .select("document.*")
    )


def build_signal_sketch(
    metrics_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Return bucket counts as ``(lang, source, signal, bucket, documents)`` rows.

    Every input document must contain a word. Sketches of two corpora can be merged with a union.
    """

    def bucketize(signal: QualitySignal) -> Column:
        value = F.greatest(F.expr(signal.expression), F.lit(_MIN_VALUE))
        bucket = F.round(F.ln(value) / math.log(_BUCKET_RATIO)).cast("int")
        return F.struct(F.lit(signal.name).alias("signal"), bucket.alias("bucket"))

    buckets_df = metrics_df.select(
        "lang", "source", F.inline(F.array(*map(bucketize, signals)))
    )
    return buckets_df.groupBy(*buckets_df.columns).agg(F.count("*").alias("documents"))


def compute_thresholds(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``(lang, source, signal, low, high)`` thresholds; an unchecked bound is null."""
    quartiles_df = checkpoint(_compute_quartiles(sketches_df))
    groups_df = (
        quartiles_df.filter("level = 0")
        .withColumnRenamed("summary", "own")
        .drop("level")
    )
    languages_df = quartiles_df.filter("level = 1").selectExpr(
        "lang", "signal", "summary AS language"
    )
    corpus_df = quartiles_df.filter("level = 3").selectExpr(
        "signal", "summary AS corpus"
    )
    baseline = (
        F.when(F.col("own.documents") >= rules.min_peers, F.col("own"))
        .when(F.col("language.documents") >= rules.min_peers, F.col("language"))
        .otherwise(F.col("corpus"))
    )

    def get_setting(field: str) -> Column:
        pairs = ((signal.name, getattr(signal, field)) for signal in rules.signals)
        return F.create_map(*(F.lit(item) for pair in pairs for item in pair))[
            F.col("signal")
        ]

    margin = rules.reach * F.greatest(
        baseline["upper"] - baseline["lower"], get_setting("least_spread")
    )
    # The corpus summary has only one row per signal, so it is safe to broadcast.
    return (
        join_lookup(groups_df, languages_df, ["lang", "signal"])
        .join(F.broadcast(corpus_df), "signal")
        .select(
            "lang",
            "source",
            "signal",
            F.when(get_setting("too_low"), baseline["lower"] - margin).alias("low"),
            F.when(get_setting("too_high"), baseline["upper"] + margin).alias("high"),
        )
    )


def _compute_quartiles(sketches_df: DataFrame) -> DataFrame:
    """Compute quartiles by language and source (level 0), by language (1) and corpus-wide (3)."""
    levels = [["lang", "source"], ["lang"], []]
    merged_df = sketches_df.groupingSets(
        [["signal", "bucket", *level] for level in levels],
        "signal",
        "bucket",
        "lang",
        "source",
    ).agg(F.sum("documents").alias("documents"), F.grouping_id().alias("level"))
    group_keys = ["level", "lang", "source", "signal"]
    sketch_window = Window.partitionBy(*group_keys)
    running_count = F.sum("documents").over(sketch_window.orderBy("bucket"))

    def estimate_quantile(fraction: float) -> Column:
        return F.pow(
            _BUCKET_RATIO, F.min(F.when(F.col("share") >= fraction, F.col("bucket")))
        )

    summary = F.struct(
        F.sum("documents").alias("documents"),
        estimate_quantile(0.25).alias("lower"),
        estimate_quantile(0.75).alias("upper"),
    )
    cdf_df = merged_df.withColumn(
        "share", running_count / F.sum("documents").over(sketch_window)
    )
    return cdf_df.groupBy(*group_keys).agg(summary.alias("summary"))


def _peer_group() -> Column:
    return F.struct("lang", "source")


def _has_no_letter(word: Column) -> Column:
    # Fast path: most words start with a-z, and a range comparison is cheaper than a regex match.
    return ~((word >= "a") & (word < "{")) & ~word.rlike(r"\p{L}")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if reused or used in a lambda."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    If all n-gram hashes are distinct, there are no duplicates. Otherwise the n-grams themselves
    are sorted so that duplicates are adjacent.
    """
    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), num_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def make_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(ngrams, index - 1)
            next_ngram = F.get(ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(duplicate_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    sorted_ngrams = F.sort_array(F.transform(starts, make_ngram_struct))
    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(sorted_ngrams, find_duplicate_starts),
                count_covered_words,
            )
        )
    )
