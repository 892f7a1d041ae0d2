"""Rank candidate sales orders for batches that cannot be traced to an order.

Several weak signals each suggest one order: the traced batches created immediately before and after
the batch (for the same product and for any product), the orders placed immediately before and after
it, and the two rule-based estimates. Traced batches, whose order is known, provide the labels for
learning each signal's weight.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.functions.columns import is_not_true, all_not_null
from plantlytics.functions.numbers import or_zero
from plantlytics.functions.times import (
    MICROSECOND,
    MINUTE,
    timestamp_literal,
    to_epoch_micros,
)
from plantlytics.models.evaluation import report_evaluation
from plantlytics.operators.joins import union_all
from plantlytics.operators.lineage import checkpoint, checkpoint_with_metrics
from plantlytics.operators.running import max_before, min_after, with_running_aggregates
from plantlytics.plans.production.attribution import (
    OWN_ITEM,
    STANDARD_LIMITS,
    Attribution,
    SearchLimits,
    select_best_candidates,
)
from plantlytics.sources.folders import Folder
from plantlytics.sources.tables import Location, Source, read_table

TRAINING_END = date(YEAR, 10, 1)

RULE_SIGNALS = ("plan_number", "nearest_batch")
RANKING_SIGNALS = (
    "product_before",
    "product_after",
    "batch_before",
    "batch_after",
    "order_before",
    "order_after",
    *RULE_SIGNALS,
)


def order_attribution_model(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    training_end: date = TRAINING_END,
    limits: SearchLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Rank candidate orders for each batch whose order is estimated or missing.

    Returns one row per candidate order, with its ``order_rank``, ``probability`` and supporting
    signals (``clues``). A logistic regression is trained on traced batches created before
    ``training_end``. It is saved as a new version in ``folder``, along with its accuracy and that
    of the rule-based baseline on later traced batches. Without both positive and negative training
    examples, candidates are ranked by signal count and ``probability`` is null.

    A batch with no signals, such as one without a timestamp, gets a single row with a null order.
    """
    batches, candidates = _build_candidates(spark, source, limits)
    # Exclude batches made for an order item: each is its own nearest ordered batch (label leakage).
    is_example = F.col("priority") > OWN_ITEM
    is_holdout = F.col("time") >= to_epoch_micros(timestamp_literal(training_end))
    train_df, metrics = checkpoint_with_metrics(
        candidates.filter(is_example & is_not_true(is_holdout)).select(
            "features", "label"
        ),
        right=F.sum("label"),
    )

    scored_df = candidates.withColumn("probability", F.lit(None).cast("double"))
    if 0 < (metrics["right"] or 0) < metrics["rows"]:
        model_folder = Folder.given_or_new(spark, folder, "order-model").next_version()
        model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(train_df)
        with model_folder.publishing() as staging:
            model.save(staging.path)
        scored_df = LogisticRegressionModel.load(model_folder.path).transform(
            candidates
        )
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
        report_evaluation(
            model_folder,
            _compute_accuracy(
                _rank_candidates(scored_df.filter(is_example & is_holdout))
            ),
        )

    ranked_df = _rank_candidates(scored_df.filter(F.col("priority").isNull()))
    untraced_batches = batches.filter(F.col("priority").isNull()).select("batch_id")
    signals = F.coalesce("clues", F.array()).alias("clues")
    return untraced_batches.join(ranked_df, "batch_id", "left").select(
        "batch_id", "sales_order_id", "order_rank", "probability", signals
    )


def _build_candidates(
    spark: SparkSession, source: Source, limits: SearchLimits
) -> tuple[DataFrame, DataFrame]:
    """Return all batches and their candidate orders, with features and (if traced) a ``label``."""
    *traces, by_plan_number, by_nearest_batch = Attribution(
        spark, source, limits
    ).contenders()
    traced_batches = select_best_candidates(union_all(*traces)).selectExpr(
        "batch_id", "priority", "sales_order_id AS known_order"
    )
    created_time = to_epoch_micros("created_at").alias("time")
    batches = checkpoint(
        read_table(spark, source, "batches")
        .select(F.col("id").alias("batch_id"), "goods_id", created_time)
        .join(traced_batches, "batch_id", "left")
    )
    orders = read_table(spark, source, "sales_orders").select(
        F.expr("id AS known_order"), created_time
    )
    signals = union_all(
        _get_neighbour_signals("product", batches, F.col("goods_id")),
        _get_neighbour_signals("batch", batches, F.lit(0)),
        _get_neighbour_signals(
            "order", union_all(batches.drop("known_order"), orders), F.lit(0)
        ),
        select_best_candidates(by_plan_number).withColumn("clue", F.lit("plan_number")),
        select_best_candidates(by_nearest_batch).withColumn(
            "clue", F.lit("nearest_batch")
        ),
    )

    # Two features per signal: whether it suggests the order, and the log-scaled time distance.
    log_distance = F.log1p(F.col("distance") / (MINUTE / MICROSECOND))
    features = [
        or_zero(F.max(F.when(F.col("clue") == signal, value)))
        for signal in RANKING_SIGNALS
        for value in (F.lit(1.0), log_distance)
    ]
    return batches, checkpoint(
        signals.groupBy("batch_id", "sales_order_id")
        .agg(
            array_to_vector(F.array(*features)).alias("features"),
            F.sort_array(F.collect_set("clue")).alias("clues"),
        )
        .join(batches, "batch_id")
        .withColumn("label", F.expr("int(sales_order_id = known_order)"))
    )


def _get_neighbour_signals(prefix: str, df: DataFrame, group_key: Column) -> DataFrame:
    """Return the nearest preceding and following ``known_order`` for each batch in its group."""
    df = df.select(group_key.alias("group"), "time", "batch_id", "known_order")
    order_struct = F.when(
        all_not_null("known_order"), F.struct("time", "batch_id", "known_order")
    )
    neighbours = with_running_aggregates(
        df.filter(all_not_null("group", "time")),
        ["group"],
        ["time", "batch_id", "known_order"],
        before=max_before(order_struct),
        after=min_after(order_struct),
    )
    return (
        neighbours.selectExpr(
            "batch_id",
            "time",
            f"stack(2, '{prefix}_before', before, '{prefix}_after', after) AS (clue, neighbour)",
        )
        .filter(all_not_null("batch_id", "neighbour"))
        .selectExpr(
            "batch_id",
            "neighbour.known_order AS sales_order_id",
            "clue",
            "abs(neighbour.time - time) AS distance",
        )
    )


def _rank_candidates(scored_df: DataFrame) -> DataFrame:
    # A batch has at most one candidate per signal, which bounds the window partition size.
    rank_window = Window.partitionBy("batch_id").orderBy(
        F.desc("probability"), F.size("clues").desc(), F.desc("sales_order_id")
    )
    return scored_df.withColumn("order_rank", F.row_number().over(rank_window))


def _compute_accuracy(ranked_df: DataFrame) -> dict[str, float | None]:
    def is_correct(is_selected: Column) -> Column:
        return F.max(F.when(is_selected, F.col("label")))

    rule_outcomes = (
        is_correct(F.array_contains("clues", signal)) for signal in RULE_SIGNALS
    )
    outcomes = ranked_df.groupBy("batch_id").agg(
        is_correct(F.col("order_rank") == 1).alias("model"),
        or_zero(F.coalesce(*rule_outcomes)).alias("estimate"),
    )
    metrics = outcomes.selectExpr(
        "count(*) AS batches",
        "avg(model) AS model_accuracy",
        "avg(estimate) AS estimate_accuracy",
    )
    return metrics.first().asDict()
