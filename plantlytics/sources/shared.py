"""Cache intermediate results so that jobs in the same run can reuse them."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from plantlytics.operators.lineage import checkpoint
from plantlytics.sources.schemas import SCHEMAS
from plantlytics.sources.tables import Source, read_table


class SharedSource(Mapping[str, DataFrame]):
    """A source that caches ``compute_once`` results. Create a new instance for each run."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._names = list(source if isinstance(source, Mapping) else SCHEMAS)
        self._locks: dict[Hashable, Lock] = {}
        self._results: dict[Hashable, DataFrame] = {}

    def __getitem__(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._source, table_name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def remembered(self, key: Hashable, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached result for ``key``. The first caller computes it while others block."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def compute_once(
    step: Callable[..., DataFrame],
    spark: SparkSession,
    source: Source,
    *args: Hashable,
    is_stored: bool = False,
) -> DataFrame:
    """Return ``step(spark, source, *args)``, checkpointed and reused if given a ``SharedSource``.

    Set ``is_stored`` if the step already returns a checkpointed DataFrame.
    """
    if not isinstance(source, SharedSource):
        return step(spark, source, *args)

    def compute() -> DataFrame:
        df = step(spark, source, *args)
        return df if is_stored else checkpoint(df)

    return source.remembered((step, *args), compute)
