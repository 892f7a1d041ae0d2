"""Incrementally update budget spend from a stream of ledger postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantlytics.defaults import YEAR
from plantlytics.functions.times import in_year
from plantlytics.operators.lineage import checkpoint
from plantlytics.plans.finance.budgets import (
    BUDGET_LINE_KEYS,
    BudgetScope,
    budget_vs_actual,
    find_invalid_budgets,
)
from plantlytics.plans.finance.currency import (
    CURRENCY,
    aggregate_converted_totals,
    with_rates,
)
from plantlytics.plans.finance.dimensions import MANAGED_CENTERS, CenterSelection
from plantlytics.plans.finance.ledger import get_active_postings
from plantlytics.plans.quality.findings import FindingsHandler, log_findings
from plantlytics.sources.folders import Folder
from plantlytics.sources.stored import KeyedTable
from plantlytics.sources.tables import Location, Source, read_code_list
from plantlytics.streaming.runner import REPLAY_BATCHES, replay, start_stream


class BudgetSpend:
    """Tracks spend and status per budget line. Code lists are loaded once from ``source``.

    The state holds one unrounded total per line, so rounding errors do not accumulate over batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        source: Source,
        year: int = YEAR,
        centers: CenterSelection = MANAGED_CENTERS,
        currency: str = CURRENCY,
    ):
        self._folder = Folder(spark, folder)
        self._year = year
        self._currency = currency
        self._rates = read_code_list(spark, source, "RATE")
        self._scope = BudgetScope.read(spark, source, centers)
        self._budgets = checkpoint(self._scope.budgets(year))
        self.lines = KeyedTable(self._folder / "lines", BUDGET_LINE_KEYS)

    def start(
        self, accounting_moves: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts the budget lines affected by new postings."""
        postings = self._scope.covered(
            get_active_postings(accounting_moves).filter(in_year("time", self._year))
        )
        totals = aggregate_converted_totals(
            with_rates(postings, self._rates, self._currency), BUDGET_LINE_KEYS
        )
        return start_stream(
            totals, self._folder, self._store, aggregated=True, every=every
        )

    def _store(self, label: str, totals: DataFrame) -> None:
        # Use a full outer join on the first batch to include budgets with no postings yet.
        budget_lines = budget_vs_actual(
            self._budgets, totals, "right" if self.lines.exists() else "full"
        )
        self.lines.upsert(label, budget_lines.drop("spent_percent"))


def stream_budget_spend(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    batches: int = REPLAY_BATCHES,
    year: int = YEAR,
    centers: CenterSelection = MANAGED_CENTERS,
    currency: str = CURRENCY,
    on_unreadable: FindingsHandler = log_findings,
) -> DataFrame:
    """Replay ledger postings as a stream and return the spend and status of each budget line."""
    on_unreadable(find_invalid_budgets(read_code_list(spark, source, "ACCOUNT")))
    root = Folder.given_or_new(spark, folder, "budget-spend")
    job = BudgetSpend(spark, root, source, year, centers, currency)
    job.start(replay(source, "accounting_moves", root, batches)).awaitTermination()
    return job.lines.read()
