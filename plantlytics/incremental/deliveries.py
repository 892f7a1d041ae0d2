"""Split historical data into delivery batches for incremental backfills."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlytics.functions.columns import all_of
from plantlytics.functions.times import timestamp_literal
from plantlytics.operators.joins import union_all
from plantlytics.sources.changes import get_added_rows, row_hash
from plantlytics.sources.folders import Folder
from plantlytics.sources.stored import StoredTable

Tables = Mapping[str, DataFrame]


def iter_delivery_batches(
    tables: Tables, time_col: str, cutoffs: Sequence[date], folder: Folder
) -> Iterator[tuple[int, Tables]]:
    """Yield each delivery's id and tables, splitting rows by ``time_col`` at the ``cutoffs``.

    A manifest in ``folder`` tracks the rows in each delivery. A rerun replays those deliveries,
    then yields newly added rows, regardless of timestamp, as an additional delivery. Raises
    ``InputError`` if a previously delivered row was modified or deleted.
    """
    manifest = StoredTable(folder / "delivered")
    num_recorded = len(manifest.labels())
    if num_recorded:
        pending_df = get_added_rows(
            _build_manifest(tables), manifest.read(), " or ".join(tables)
        )
        for delivery_id in range(1, num_recorded + 1):
            yield delivery_id, _filter_by_manifest(
                tables, manifest.changed_by(str(delivery_id))
            )
        tables = _filter_by_manifest(tables, pending_df)
        if num_recorded > len(cutoffs) and pending_df.isEmpty():
            return
    for delivery_id, period_filter in enumerate(
        _periods(time_col, sorted(cutoffs)[num_recorded:]), num_recorded + 1
    ):
        batch = {name: df.filter(period_filter) for name, df in tables.items()}
        manifest.append(str(delivery_id), _build_manifest(batch))
        yield delivery_id, batch


def _build_manifest(tables: Tables) -> DataFrame:
    manifest_dfs = (
        df.select(F.lit(name), "id", row_hash()) for name, df in tables.items()
    )
    return union_all(*(df.toDF("table", "id", "digest") for df in manifest_dfs))


def _filter_by_manifest(tables: Tables, manifest_df: DataFrame) -> Tables:
    return {
        name: df.withColumn("digest", row_hash())
        .join(manifest_df.filter(F.col("table") == name), ["id", "digest"], "left_semi")
        .select(*df.columns)
        for name, df in tables.items()
    }


def _periods(time_col: str, cutoffs: Sequence[date]) -> Iterator[Column]:
    """Yield a filter condition for each period. Null timestamps fall in the first period."""
    bounds = [None, *cutoffs, None]
    for start, end in zip(bounds, bounds[1:]):
        conditions = []
        if start is not None:
            conditions.append(F.col(time_col) >= timestamp_literal(start))
        if end is not None:
            conditions.append(
                (F.col(time_col) < timestamp_literal(end)) | F.col(time_col).isNull()
            )
        yield all_of(conditions)
