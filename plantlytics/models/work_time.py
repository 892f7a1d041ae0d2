"""Work duration models: a setup time plus a time per piece for each stage."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.functions.columns import all_not_null
from plantlytics.functions.times import timestamp_literal
from plantlytics.models.evaluation import report_evaluation
from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import checkpoint_with_metrics
from plantlytics.operators.sizing import broadcast_if_small
from plantlytics.sources.folders import Folder
from plantlytics.sources.tables import Location, Source, read_work

TRAINING_END = date(YEAR, 10, 1)

# Prior strength: each stage is smoothed with this many plant-wide average records.
_PRIOR_RECORDS = 0.5
_FALLBACK_FILE = "_fallback.json"


def standard_time_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each stage's setup time and time per piece by least squares, as a basis for standards.

    Residuals are computed in a second pass because deriving them from the sums of squares causes
    catastrophic cancellation when the fit is good.
    """
    records = _load_timed_work_records(spark, source).filter(all_not_null("stage_id"))
    coefficients = (
        records.groupBy("stage_id")
        .agg(
            F.regr_intercept("minutes", "pieces").alias("setup_minutes"),
            F.regr_slope("minutes", "pieces").alias("minutes_per_piece"),
            (F.min("quantity") < F.max("quantity")).alias("has_slope"),
        )
        .filter("has_slope")
    )
    residual = F.expr("minutes - setup_minutes - minutes_per_piece * pieces")
    return (
        join_lookup(records, broadcast_if_small(coefficients), ["stage_id"], "inner")
        .groupBy("stage_id", "setup_minutes", "minutes_per_piece")
        .agg(
            F.count("*").alias("record_count"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .select(
            "stage_id", "record_count", "setup_minutes", "minutes_per_piece", "rmse"
        )
    )


@dataclass(frozen=True)
class WorkMinutesModel:
    """Per-stage linear regression of minutes on pieces, with a plant-wide fallback.

    Records are weighted by the inverse of their minutes, because errors grow with job duration and
    an outlier such as a timer left running overnight would otherwise distort the fit. Stages with
    few records are shrunk towards the plant-wide fit, which is also used for unseen stages.
    """

    lines: DataFrame
    fallback: dict[str, float | None]

    @classmethod
    def fit(cls, records: DataFrame) -> "WorkMinutesModel":
        """Fit the model to ``(stage_id, pieces, minutes)`` in a single pass of weighted sums."""
        terms = {
            "records": "1",
            "weight": "1 / minutes",
            "x": "pieces / minutes",
            "xx": "pieces * pieces / minutes",
            "xy": "pieces",
        }
        stage_sums, plant_sums = checkpoint_with_metrics(
            records.groupBy("stage_id").agg(
                *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
            ),
            **{name: F.sum(name) for name in terms},
        )
        prior = {
            name: F.lit(plant_sums[name]).cast("double")
            * _PRIOR_RECORDS
            / (plant_sums["records"] or 1)
            for name in terms
        }
        smoothed_sums = {name: prior[name] + F.col(name) for name in terms}
        coefficients = stage_sums.select(
            "stage_id", *_fit_weighted_line(**smoothed_sums)
        )
        fallback = records.sparkSession.range(1, numPartitions=1).select(
            *_fit_weighted_line(**prior)
        )
        return cls(coefficients, fallback.first().asDict())

    @classmethod
    def load(cls, folder: Folder) -> "WorkMinutesModel":
        """Load a model written by ``save``."""
        return cls(
            folder.spark.read.parquet(folder.path), folder.read_json(_FALLBACK_FILE)
        )

    def save(self, folder: Folder) -> None:
        """Publish the model as a new folder."""
        with folder.publishing() as staging:
            self.lines.write.parquet(staging.path)
            staging.write_json(_FALLBACK_FILE, self.fallback)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, using ``standard_minutes`` if there was no training data."""
        setup, per_piece = (
            F.coalesce(name, F.lit(self.fallback[name]))
            for name in ("setup", "per_piece")
        )
        minutes = F.coalesce(setup + per_piece * F.col("quantity"), "standard_minutes")
        return join_lookup(records, self.lines, ["stage_id"]).select(
            *records.columns, F.greatest(minutes, F.lit(0.0)).alias("predicted_minutes")
        )


def work_minutes_prediction(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train on work started before ``training_end`` and predict the minutes of later work.

    The model is saved as a new version in ``folder``, along with its mean absolute error and that
    of the standard minutes baseline.
    """
    records = _load_timed_work_records(spark, source)
    is_training = F.col("started_at") < timestamp_literal(training_end)
    model_folder = Folder.given_or_new(
        spark, folder, "work-minutes-model"
    ).next_version()
    WorkMinutesModel.fit(records.filter(is_training)).save(model_folder)

    scored = WorkMinutesModel.load(model_folder).predict(records.filter(~is_training))
    errors = scored.filter(all_not_null("standard_minutes")).selectExpr(
        "count(*) AS records",
        "avg(abs(predicted_minutes - minutes)) AS model_error",
        "avg(abs(standard_minutes - minutes)) AS standard_error",
    )
    report_evaluation(model_folder, errors.first().asDict())
    return scored.selectExpr(
        "id AS record_id", "worker_minutes", "standard_minutes", "predicted_minutes"
    )


def _load_timed_work_records(spark: SparkSession, source: Source) -> DataFrame:
    records = read_work(spark, source).filter("quantity > 0 AND worker_minutes > 0")
    return records.selectExpr(
        "*", "double(quantity) AS pieces", "double(worker_minutes) AS minutes"
    )


def _fit_weighted_line(
    records: Column, weight: Column, x: Column, xx: Column, xy: Column
) -> list[Column]:
    """Return the weighted least-squares intercept and slope (0 if the piece count is constant)."""
    mean_pieces = x / weight
    mean_minutes = records / weight
    centered_xx = xx - x * mean_pieces
    slope = F.when(
        centered_xx > xx * 1e-9, (xy - x * mean_minutes) / centered_xx
    ).otherwise(0.0)
    # Round off floating-point noise, which depends on the summation order.
    return [
        F.round(mean_minutes - slope * mean_pieces, 6).alias("setup"),
        F.round(slope, 8).alias("per_piece"),
    ]
