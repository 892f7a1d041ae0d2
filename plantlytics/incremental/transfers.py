"""Incremental updates of transfers and their monthly counts as stock moves arrive.

A late-arriving move or a reversal can balance or unbalance a transfer in any earlier month.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.incremental.deliveries import iter_delivery_batches
from plantlytics.operators.joins import union_all
from plantlytics.operators.lineage import checkpoint_with_metrics
from plantlytics.operators.sizing import broadcast_if_small, broadcast_within_limit
from plantlytics.plans.warehouse.transfers import (
    TRANSFER_GROUP_KEYS,
    PERIOD_END,
    PERIOD_START,
    TOLERANCE,
    find_balanced_groups,
    get_cancelled_ids,
    count_transfers,
    is_transfer_move,
    get_active_transfer_moves,
)
from plantlytics.sources.folders import Folder
from plantlytics.sources.stored import KeyedTable, StoredTable
from plantlytics.sources.tables import Location, Source, read_table

CUTOFFS = (date(YEAR, 1, 1), date(YEAR, 7, 1))

_COUNT_COLUMNS = ("outgoing_moves", "documents", "items")


class TransferStore:
    """Store for the balanced ``transfers`` across all moves applied so far.

    Both transfer moves and reversals are persisted because they can arrive out of order. Only
    documents with new or newly cancelled moves are recomputed. This requires three lookups, each
    backed by its own table sorted by the lookup key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        start: date = PERIOD_START,
        end: date = PERIOD_END,
        tolerance: Decimal = TOLERANCE,
    ):
        self.folder = Folder(spark, folder)
        self.transfers = KeyedTable(
            self.folder / "transfers",
            TRANSFER_GROUP_KEYS,
            sorted_by="stock_document_id",
        )
        self._moves = StoredTable(self.folder / "moves", sorted_by="stock_document_id")
        self._documents = StoredTable(self.folder / "documents", sorted_by="id")
        self._cancelled = StoredTable(self.folder / "cancelled", sorted_by="id")
        self._period = (start, end)
        self._tolerance = tolerance

    def apply(self, label: str, moves_df: DataFrame) -> None:
        """Insert, update or delete the transfers affected by the new moves."""
        if self.transfers.has(label):
            return
        self._moves.append(label, moves_df.filter(is_transfer_move(*self._period)))
        self._cancelled.append(label, get_cancelled_ids(moves_df))
        new_moves_df = self._moves.changed_by(label).select("id", "stock_document_id")
        self._documents.append(label, new_moves_df)

        newly_cancelled_df = self._documents.read(self._cancelled.changed_by(label))
        document_ids_df = broadcast_if_small(
            new_moves_df.union(newly_cancelled_df).drop("id").distinct()
        )
        affected_moves_df, metrics = checkpoint_with_metrics(
            self._moves.read(document_ids_df)
        )
        move_ids_df = broadcast_within_limit(
            affected_moves_df.select("id"), metrics["rows"]
        )
        active_moves_df = get_active_transfer_moves(
            affected_moves_df, self._cancelled.read(move_ids_df), *self._period
        )
        self.transfers.restate(
            label,
            find_balanced_groups(active_moves_df, self._tolerance),
            document_ids_df,
        )


class TransferReport:
    """The stored ``position_transfers`` counts. Every published state stays readable.

    All three counts, even that of distinct documents, are sums over documents. So a delivery
    restates the report by what its documents count now, less what they counted before.
    """

    def __init__(self, store: TransferStore):
        self._store = store
        self.counts = KeyedTable(store.folder / "counts", ["year", "month"])

    def apply(self, label: str, moves_df: DataFrame) -> None:
        """Apply a delivery of moves and restate the affected monthly and yearly totals."""
        if self.counts.has(label):
            return
        self._store.apply(label, moves_df)

        transfers = self._store.transfers
        document_ids_df = transfers.changed_by(label).select("stock_document_id")
        current_df = count_transfers(transfers.read(document_ids_df, after=label))
        previous_df = count_transfers(transfers.read_before(label, document_ids_df))
        count_dfs = [
            current_df,
            previous_df.withColumns({name: -F.col(name) for name in _COUNT_COLUMNS}),
        ]
        if self.counts.exists():
            count_dfs.append(self.counts.read())
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        restated_df = union_all(*count_dfs).groupBy("year", "month").agg(*sum_exprs)
        self.counts.restate(label, restated_df.filter("items > 0"))


def position_transfers_refresh(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    cutoffs: Sequence[date] = CUTOFFS,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Backfill a ``TransferReport``, splitting history into deliveries by ``moved_at``.

    Returns a snapshot of the report after each delivery, showing how much past months are
    restated. A rerun with the same ``folder`` resumes where it stopped and applies new moves
    as an additional delivery.
    """
    root = Folder.given_or_new(spark, folder, "transfer-report")
    report = TransferReport(TransferStore(spark, root, start, end, tolerance))
    history = {"stock_moves": read_table(spark, source, "stock_moves")}
    snapshots = []
    for delivery_id, batch in iter_delivery_batches(history, "moved_at", cutoffs, root):
        report.apply(str(delivery_id), batch["stock_moves"])
        snapshot_df = report.counts.read(after=str(delivery_id))
        snapshots.append(snapshot_df.select(F.lit(delivery_id).alias("delivery"), "*"))
    return union_all(*snapshots)
