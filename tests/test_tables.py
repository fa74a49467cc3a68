"""Test versioned table storage and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from revtide.sources import tables
from revtide.sources.inputs import MissingStoreError, read_store
from revtide.sources.tables import RevenueStore, StoredTable
from revtide.sources.versions import VersionedFolder
from revtide.sources.workspace import make_temp_path, get_checkpoint_root
from tests.support import (
    SimulatedJobFailure,
    get_revenue_by_key,
    fail_before_publishing,
    table,
)


def facts(spark, **revenue_by_year):
    """Build a DataFrame of one company's January revenue per year, from keyword arguments such as ``y2020=1``."""
    rows = [
        {"code": "1001", "date": f"{year[1:]}-01", "revenue": revenue}
        for year, revenue in revenue_by_year.items()
    ]
    return table(spark, "revenue_history", rows)


def revenues(spark, path):
    return [
        revenue
        for _, revenue in sorted(get_revenue_by_key(read_store(spark, path)).items())
    ]


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a store")


@pytest.fixture
def store(spark, path):
    store = RevenueStore(spark, path)
    store.replace(facts(spark, y2020=1, y2021=2))
    return store


def test_missing_store_raises_unless_missing_ok(spark, path):
    with pytest.raises(MissingStoreError, match="no revenue store"):
        read_store(spark, path)
    assert (
        read_store(spark, path, missing_ok=True).select("code", "revenue").collect()
        == []
    )


def test_initial_rows_are_included_only_in_first_write(spark, path):
    RevenueStore(spark, path, initial=facts(spark, y2020=1)).append(
        facts(spark, y2021=2)
    )
    RevenueStore(spark, path, initial=facts(spark, y2019=9)).append(
        facts(spark, y2022=3)
    )
    assert revenues(spark, path) == [1, 2, 3]


def test_upsert_rewrites_only_affected_partitions(spark, path, store):
    original_parts = store.parts
    store.upsert(facts(spark, y2021=5, y2022=6))
    assert revenues(spark, path) == [1, 5, 6]
    assert (
        store.parts["2020-01"] == original_parts["2020-01"]
        and store.parts["2021-01"] != original_parts["2021-01"]
    )


def test_reads_have_snapshot_isolation(spark, store):
    snapshot_df = store.read()
    store.replace(facts(spark, y2020=7))
    assert get_revenue_by_key(snapshot_df) == {
        ("1001", "2020-01"): 1,
        ("1001", "2021-01"): 2,
    }


def test_no_op_write_does_not_publish_new_version(spark, store):
    store.upsert(facts(spark))
    store.insert_unseen(facts(spark, y2020=9))
    assert store.version == 1


def test_failed_write_leaves_rows_and_progress_unchanged(spark, path, store):
    failing_expr = expr("IF(revenue = 9, raise_error('lost'), revenue)")
    with pytest.raises(Exception, match="lost"):
        store.replace(
            facts(spark, y2020=8, y2021=9).withColumn("revenue", failing_expr),
            last_run_id=5,
        )
    assert revenues(spark, path) == [1, 2]
    assert RevenueStore(spark, path).progress == {}


def test_unpublished_first_write_does_not_create_store(spark, path):
    with fail_before_publishing("a store", 1), pytest.raises(SimulatedJobFailure):
        RevenueStore(spark, path).replace(facts(spark, y2020=1))
    with pytest.raises(MissingStoreError):
        read_store(spark, path)


def test_creating_table_over_unversioned_files_raises(spark, path):
    facts(spark, y2020=1).write.parquet(path)
    with pytest.raises(FileExistsError):
        RevenueStore(spark, path)
    assert revenues(spark, path) == [1]


def test_concurrent_write_is_rejected(spark, path, store):
    RevenueStore(spark, path).append(facts(spark, y2022=3))
    with pytest.raises(RuntimeError, match="Another job"):
        store.append(facts(spark, y2023=4))
    assert revenues(spark, path) == [1, 2, 3]


def test_repeated_appends_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PART", 2)
    for code in ("2001", "2002"):
        store.append(facts(spark, y2020=1).withColumn("code", lit(code)))
    assert len(store.parts["2020-01"]) == 1
    assert store.read().count() == 4


def test_only_superseded_folders_are_listed_as_unused(spark, path, store):
    first_subfolder = store.parts["2020-01"][0].split("/")[0]
    store.upsert(facts(spark, y2021=5))
    assert VersionedFolder(spark, path).unused_subfolders() == []
    store.upsert(facts(spark, y2020=5))
    assert VersionedFolder(spark, path).unused_subfolders() == [
        f"{path}/{first_subfolder}"
    ]


def test_long_running_job_expires_only_its_own_superseded_files(spark, path, store):
    snapshot_df = store.read()
    job_store = RevenueStore(spark, path)
    file_counts = []
    for revenue in range(10, 16):
        job_store.upsert(facts(spark, y2021=revenue))
        file_counts.append(len(list(Path(path).rglob("*"))))
    assert file_counts[2] == file_counts[-1]
    assert revenues(spark, path) == [1, 15]
    assert sorted(get_revenue_by_key(snapshot_df).values()) == [1, 2]
    with pytest.raises(RuntimeError, match="Another job"):
        store.append(facts(spark, y2023=4))


def test_partitioning_change_rewrites_table_on_next_write(spark, path):
    schema = RevenueStore(spark, path).schema.toDDL()
    StoredTable(spark, path, schema, ["code", "date"], part="left(date, 4)").replace(
        facts(spark, y2020=1, y2021=2)
    )
    RevenueStore(spark, path).upsert(facts(spark, y2021=5))
    assert revenues(spark, path) == [1, 5]
    assert RevenueStore(spark, path).parts.keys() == {"2020-01", "2021-01"}


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_temp_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert make_temp_path(spark, "x") != make_temp_path(spark, "x")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
