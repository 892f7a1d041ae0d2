"""Classify postings into expense account groups based on their text."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.functions.text import get_translation
from plantlytics.functions.times import timestamp_literal
from plantlytics.models.evaluation import report_evaluation
from plantlytics.operators.lineage import checkpoint_with_metrics
from plantlytics.plans.finance.dimensions import EXPENSE_PREFIX, read_accounts
from plantlytics.plans.finance.ledger import read_postings
from plantlytics.sources.folders import Folder
from plantlytics.sources.tables import Location, Source

TRAINING_END = date(YEAR, 7, 1)
GROUP_DIGITS = 3

_WORD_BUCKETS = 2**14
# Most hash buckets are empty, so the default add-one smoothing would dominate small classes.
_SMOOTHING = 0.01
_GROUPS_FILE = "_groups.json"


@dataclass(frozen=True)
class AccountGroupModel:
    """Naive Bayes classifier on hashed words, with single-pass training and fixed size per group."""

    groups: list[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def fit(cls, postings: DataFrame) -> "AccountGroupModel":
        """Train the model on ``(detail, booked_group)`` rows."""
        train_df, metrics = checkpoint_with_metrics(
            postings.select("detail", "booked_group"),
            groups=F.to_json(F.sort_array(F.collect_set("booked_group"))),
        )
        groups = json.loads(metrics["groups"])
        if not groups:
            return cls([], None)
        label = F.array_position(F.lit(groups), F.col("booked_group")) - 1
        labelled_df = _with_features(train_df).withColumn("label", label)
        return cls(groups, NaiveBayes(smoothing=_SMOOTHING).fit(labelled_df))

    @classmethod
    def load(cls, folder: Folder) -> "AccountGroupModel":
        """Load a model written by ``save``."""
        groups = folder.read_json(_GROUPS_FILE)
        return cls(
            groups,
            NaiveBayesModel.load((folder / "classifier").path) if groups else None,
        )

    def save(self, folder: Folder) -> None:
        """Publish the model as a new folder."""
        with folder.publishing() as staging:
            staging.write_json(_GROUPS_FILE, self.groups)
            if self.classifier is not None:
                self.classifier.save((staging / "classifier").path)

    def suggest(self, postings: DataFrame) -> DataFrame:
        """Add ``suggested_group``, predicted from ``detail``; null if there was no training data."""
        if self.classifier is None:
            return postings.withColumn("suggested_group", F.lit(None).cast("string"))
        group = F.lit(self.groups)[F.col("prediction").cast("int")]
        predictions = self.classifier.transform(_with_features(postings))
        return predictions.select(*postings.columns, group.alias("suggested_group"))


def expense_account_suggestion(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Predict an account group from the text of each expense posting on or after ``training_end``.

    ``differs`` flags potentially misbooked postings. The model is trained on earlier postings
    and saved as a new version in ``folder``, along with its accuracy against the booked groups.
    """
    postings = (
        read_postings(spark, source)
        .join(read_accounts(spark, source, EXPENSE_PREFIX), "account_id")
        .select(
            "accounting_document_id",
            "time",
            get_translation("text").alias("detail"),
            F.substring("account_number", 1, GROUP_DIGITS).alias("booked_group"),
        )
        .filter("detail <> ''")
    )
    is_training = F.col("time") < timestamp_literal(training_end)
    model_folder = Folder.given_or_new(
        spark, folder, "account-group-model"
    ).next_version()
    AccountGroupModel.fit(postings.filter(is_training)).save(model_folder)

    predictions = AccountGroupModel.load(model_folder).suggest(
        postings.filter(~is_training)
    )
    scored_df, metrics = checkpoint_with_metrics(
        predictions.withColumn(
            "differs", F.expr("NOT suggested_group <=> booked_group")
        ),
        agreeing_share=F.expr("avg(if(differs, 0, 1))"),
    )
    report_evaluation(model_folder, metrics)
    return scored_df


def _with_features(postings: DataFrame) -> DataFrame:
    # Case-folding letters like the German sharp s needs both lower and upper. Spark optimizes
    # away the inner call if they are directly nested, so trim separates them.
    case_folded = F.upper(F.trim(F.lower("detail")))
    words = F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}]+"), 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS
    )
    return hashing_tf.transform(postings.withColumn("words", words))
