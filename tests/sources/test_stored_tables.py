from datetime import date

import pytest
from pyspark.sql import functions as F

from plantlytics.sources.folders import Folder, store_version
from plantlytics.sources.stored import KeyedTable, StoredTable
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "a table")


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value string").coalesce(
        1
    )


def test_append_is_idempotent_per_label(folder, pairs):
    table = StoredTable(folder)
    for label in ("2026-03", "b", "2026-03"):
        table.append(label, pairs((1, label)))
    assert table.labels() == ["2026-03", "b"]
    assert collect_sorted_rows(table.read()) == [(1, "2026-03"), (1, "b")]


def test_rejects_path_traversal_in_label(folder, pairs):
    with pytest.raises(ValueError, match="may hold only"):
        StoredTable(folder).append("../up", pairs())


def test_all_snapshots_remain_readable_after_compaction(folder, pairs):
    table = KeyedTable(folder, ["key"], compact_after=2)
    snapshots = {
        "a": [(None, "x"), (1, "x"), (2, "x")],
        "b": [(None, None), (2, "x")],
        "c": [(1, "back"), (2, "x")],
        "d": [(1, "back"), (2, "y")],
        "e": [(2, "y")],
        "f": [(2, "y"), (3, "x")],
    }
    for label, rows in snapshots.items():
        table.restate(label, pairs(*rows))
    assert {
        label: collect_sorted_rows(table.read(after=label)) for label in snapshots
    } == snapshots
    assert collect_sorted_rows(table.changed_by("d")) == [(2, "y")]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_compaction_rewrites_only_recent_commits(folder, pairs):
    table = StoredTable(folder, compact_after=3)
    for key in range(7):
        table.append(str(key), pairs((key, "x")))
    assert collect_sorted_rows(table.read(), "key") == [(key,) for key in range(7)]
    commit_col = F.regexp_extract(F.input_file_name(), "commit=([^/]+)", 1)
    assert collect_sorted_rows(table.read().groupBy(commit_col).count(), "count") == [
        (1,),
        (3,),
        (3,),
    ]


def test_restate_preserves_rows_outside_scope(folder, pairs):
    table = KeyedTable(folder, ["key"])
    table.upsert("a", pairs((1, "x"), (2, "x"), (3, "x")))
    table.restate("b", pairs((1, "y")), pairs((1, ""), (2, "")).select("key"))
    assert collect_sorted_rows(table.read()) == [(1, "y"), (3, "x")]


def test_failed_write_preserves_previous_snapshot(folder, pairs):
    table = KeyedTable(folder, ["key"])
    table.upsert("a", pairs((1, "x")))
    failing_col = F.when(F.col("key") == 2, F.raise_error("stopped")).otherwise("y")
    with pytest.raises(Exception, match="stopped"):
        table.upsert("b", pairs((1, ""), (2, "")).withColumn("value", failing_col))
    assert table.labels() == ["a"]
    assert collect_sorted_rows(table.read()) == [(1, "x")]


def test_scoped_read_prunes_month_partitions(spark, folder):
    days_df = spark.createDataFrame(
        [(date(2026, month, 5),) for month in (1, 2, 3)], "day date"
    )
    table = StoredTable(folder, by_month_of="day")
    table.append("a", days_df)
    february_df = table.read(days_df.filter("month(day) = 2"))
    assert collect_sorted_rows(february_df) == [(date(2026, 2, 5),)]
    assert (
        "2026-02-01" in get_physical_plan(february_df).partition("PartitionFilters")[2]
    )


def test_versions_are_never_overwritten(folder, pairs):
    first_df, second_df = (store_version(pairs((key, "x")), folder) for key in (1, 2))
    assert collect_sorted_rows(first_df.union(second_df), "key") == [(1,), (2,)]
    with pytest.raises(FileExistsError), folder.latest_version().publishing():
        pass


def test_scoped_read_of_large_table_pushes_down_id_range_filters(pressed, tmp_path):
    table = StoredTable(Folder(pressed, tmp_path / "table"))
    table.append("a", pressed.range(-5000, 5000).selectExpr("nullif(id, 0) AS id"))
    lookup_keys = [(None,), (-4000,), (4990,), (4992,)]
    matched_df = table.read(pressed.createDataFrame(lookup_keys, "id bigint"))
    assert collect_sorted_rows(matched_df) == lookup_keys
    assert (
        "GreaterThanOrEqual(id,"
        in get_physical_plan(matched_df).partition("PushedFilters")[2]
    )


def test_append_metadata_io_is_independent_of_commit_count(folder, pairs, monkeypatch):
    table, io_counts = StoredTable(folder), []
    for method_name in ("exists", "read_json", "names"):

        def count_io(*args, original_method=getattr(Folder, method_name)):
            result = original_method(*args)
            io_counts[-1] += 1 + (len(result) if isinstance(result, list) else 0)
            return result

        monkeypatch.setattr(Folder, method_name, count_io)
    for key in range(12):
        io_counts.append(0)
        table.append(str(key), pairs((key, "x")))
    assert len(set(io_counts)) == 1
    assert StoredTable(folder).read().count() == 12


def test_failed_append_can_be_retried_after_another_commit(folder, pairs):
    table = StoredTable(folder)
    with pytest.raises(Exception, match="stopped"):
        table.append("a", pairs((1, "")).filter(F.raise_error("stopped").isNull()))
    for label in ("b", "a", "a"):
        StoredTable(folder).append(label, pairs((1, label)))
    assert table.labels() == ["b", "a"] and collect_sorted_rows(
        table.changed_by("a")
    ) == [(1, "a")]
