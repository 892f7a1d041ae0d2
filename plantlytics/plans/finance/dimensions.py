"""Cost center and account dimensions for the finance reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.text import contains_any, get_translation
from plantlytics.sources.tables import Source, read_code_list

# Chart of accounts codes: the expense class, its personnel cost group, and the two subsidy
# accounts.
EXPENSE_PREFIX = "5"
WAGE_PREFIX = "52"
SUBSIDY_ACCOUNTS = ("648200", "346100")

# Matches the leading code and optional dash found in many cost center names.
_CODE_PREFIX_PATTERN = r"^[0-9]+\s*[-–—]?\s*"


@dataclass(frozen=True)
class CenterSelection:
    """Criteria for selecting cost centers by exact code or by a substring of the name."""

    codes: Sequence[str] = ()
    name_words: Sequence[str] = ()


# Departments tracked by management. Names are matched by substring, so "it" matches "Kvalita".
MANAGED_CENTERS = CenterSelection(
    codes=("510", "512", "515", "520", "530", "536", "540", "550", "553", "560", "570"),
    name_words=(
        "montáž",
        "výroba",
        "konstrukce",
        "servis",
        "obchod",
        "ekonomika",
        "provoz",
        "vedení",
        "it",
    ),
)


def select_cost_centers(centers: DataFrame, selection: CenterSelection) -> DataFrame:
    """Return the matching cost centers as ``(center_id, code, title)``.

    ``title`` is the name with its code prefix removed.
    """
    name = get_translation("name")
    is_selected = F.col("code").isin(*selection.codes) | contains_any(
        name, selection.name_words
    )
    return centers.filter(is_selected).select(
        F.col("id").alias("center_id"),
        "code",
        F.regexp_replace(name, _CODE_PREFIX_PATTERN, "").alias("title"),
    )


def classify_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts eligible for a budget, categorized as WAGES, SUBSIDIES or OTHER."""
    code = F.col("code")
    category = (
        F.when(code.isin(*SUBSIDY_ACCOUNTS), "SUBSIDIES")
        .when(code.startswith(WAGE_PREFIX), "WAGES")
        .when(code.startswith(EXPENSE_PREFIX), "OTHER")
    )
    return accounts.filter(category.isNotNull()).select(
        F.col("id").alias("account_id"),
        code.alias("account_number"),
        get_translation("name").alias("account_name"),
        category.alias("category"),
        "free_attributes",
    )


def read_accounts(spark: SparkSession, source: Source, prefix: str = "") -> DataFrame:
    """Read ``(account_id, account_number)`` for accounts whose number starts with ``prefix``."""
    accounts = read_code_list(spark, source, "ACCOUNT").filter(
        F.col("code").startswith(prefix)
    )
    return accounts.selectExpr("id AS account_id", "code AS account_number")
