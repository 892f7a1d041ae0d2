"""Incrementally maintain balanced transfers from a stream of stock moves."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantlytics.incremental.transfers import TransferStore
from plantlytics.plans.warehouse.transfers import PERIOD_END, PERIOD_START, TOLERANCE
from plantlytics.sources.folders import Folder
from plantlytics.sources.tables import Location, Source
from plantlytics.streaming.runner import REPLAY_BATCHES, replay, start_stream


class TransferStream(TransferStore):
    """A ``TransferStore`` updated from streaming micro-batches."""

    def start(self, moves: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that detects transfers and retracts them on a reversal or further move."""
        return start_stream(moves, self.folder, self.apply, every=every)


def stream_balanced_transfers(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    batches: int = REPLAY_BATCHES,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Stream the stock moves and return the balanced transfers."""
    root = Folder.given_or_new(spark, folder, "balanced-transfers")
    job = TransferStream(spark, root, start, end, tolerance)
    job.start(replay(source, "stock_moves", root, batches)).awaitTermination()
    return job.transfers.read()
