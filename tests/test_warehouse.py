"""Tests that warehouse commits are atomic and data files are immutable."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    make_table_df,
    get_physical_plan,
    rows_moved,
    collect_sorted_rows,
)
from tillmark import Warehouse
from tillmark.scratch import materialize, create_scratch_dir, scratch_scope
from tillmark.session import map_concurrently
from tillmark.sources.tables import BUCKETS_CONFIG_KEY, Append, Replace, Upsert
from tillmark.sources.warehouse import ConflictError


def make_peers_df(spark, *names):
    return make_table_df(spark, "peers", [(name,) for name in names])


def read_nicknames(warehouse):
    return [name for name, _ in collect_sorted_rows(warehouse["peers"])]


def get_input_dirs(df):
    return {Path(file).parent for file in df.inputFiles()}


def test_append_does_not_modify_source(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of(peers=[("ann",)])
    warehouse.commit({"peers": Append(make_peers_df(spark, "bob"))})
    assert read_nicknames(Warehouse(spark, tmp_path / "warehouse")) == ["ann", "bob"]
    assert read_nicknames(Warehouse(spark, tmp_path / "source")) == ["ann"]


def test_reader_has_snapshot_isolation(spark, warehouse_of):
    reader = warehouse_of(peers=[("ann",)])
    reader.reopened().publish("peers", make_peers_df(spark, "bob"))
    assert read_nicknames(reader) == ["ann"]
    assert read_nicknames(reader.reopened()) == ["bob"]


def test_failure_before_commit_leaves_tables_unchanged(
    spark, warehouse_of, stopped_before_commit
):
    warehouse = warehouse_of(peers=[("ann",)])
    with stopped_before_commit():
        warehouse.commit(
            {
                "peers": Append(make_peers_df(spark, "bob")),
                "more": Replace(spark.range(1)),
            }
        )
    assert read_nicknames(warehouse.reopened()) == ["ann"]
    assert "more" not in warehouse.reopened()


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse_of):
    first = warehouse_of(peers=[("ann",)])
    second, third = first.reopened(), first.reopened()
    first.commit({"peers": Append(make_peers_df(spark, "bob"))})
    second.publish("numbers", spark.range(2))
    with pytest.raises(ConflictError):
        third.commit({"peers": Append(make_peers_df(spark, "bob"))})
    assert read_nicknames(first.reopened()) == ["ann", "bob"]
    assert first.reopened()["numbers"].count() == 2


def test_writes_to_different_table_parts_do_not_conflict(spark, warehouse_of):
    first = warehouse_of()
    for i, (job, writer) in enumerate(
        [("a", first), ("b", first.reopened()), ("a", first)]
    ):
        writer.commit({f"log/{job}": Append(spark.range(i, i + 1))})
    first.rewrite(["log"])
    assert collect_sorted_rows(first.reopened()["log"]) == [(0,), (1,), (2,)]


def test_upserts_match_null_keys_and_leave_one_directory_per_bucket(
    spark, warehouse_of
):
    warehouse, expected = warehouse_of(), {}
    for step, keys in enumerate([[1, None], [None, 2], [2, 3], [1], [None], []]):
        updates_df = make_table_df(
            spark, "peer_links", [(key, str(step)) for key in keys]
        )["link_id", "kind"]
        warehouse.commit({"latest": Upsert(updates_df, ["link_id"])})
        expected |= dict.fromkeys(keys, str(step))
        actual = collect_sorted_rows(warehouse.reopened()["latest"])
        assert dict(actual) == expected and len(actual) == len(expected)
    buckets = [directory.name for directory in get_input_dirs(warehouse["latest"])]
    assert len(buckets) == len(set(buckets))
    assert not re.search(
        "Join|Window|Exchange|Union", get_physical_plan(warehouse["latest"])
    )


def test_unbucketed_table_is_bucketed_on_first_upsert(spark, warehouse_of):
    warehouse = warehouse_of()
    warehouse.publish(
        "large", spark.range(50_000).selectExpr("id", "hash(id) AS value")
    )
    for key in range(3):
        updates_df = spark.range(key, key + 1).selectExpr("id", "0 AS value")
        warehouse.commit(
            {"large": Upsert(updates_df, ["id"], removed=spark.range(key + 1, key + 2))}
        )
    assert collect_sorted_rows(warehouse["large"].where("id <= 3")) == [
        (key, 0) for key in range(3)
    ]
    assert warehouse["large"].count() == 49_999


@pytest.fixture(scope="module")
def numbers_dir(spark, tmp_path_factory):
    """Create a warehouse with a 200,000-row table in 20 buckets and return its path."""
    session = spark.newSession()
    session.conf.set(BUCKETS_CONFIG_KEY, 20)
    warehouse = Warehouse(session, tmp_path_factory.mktemp("numbers"))
    numbers_df = session.range(200_000).selectExpr("id", "0 AS v")
    warehouse.commit({"numbers": Replace(numbers_df, ["id"])})
    return warehouse.folder.path


@pytest.mark.parametrize("size", [1, 257, 5000])
def test_batch_reads_and_rewrites_only_affected_buckets(
    spark, numbers_dir, tmp_path, size
):
    warehouse = Warehouse(spark, tmp_path, numbers_dir)
    warehouse.commit(
        {"numbers": Append(spark.range(200_000, 200_100).selectExpr("id", "0 AS v"))}
    )
    two_buckets_df = spark.range(210_000).where("pmod(hash(id), 20) IN (3, 11)")
    batch_df = materialize(two_buckets_df.orderBy(F.xxhash64("id")).limit(size))
    keys = {key for (key,) in collect_sorted_rows(batch_df)}
    expected = dict.fromkeys(range(200_100), 0)
    affected_buckets = {
        f"_bucket={bucket}"
        for (bucket,) in collect_sorted_rows(batch_df.selectExpr("pmod(hash(id), 20)"))
    }
    max_affected_rows = 10_500 * len(affected_buckets)
    dirs_before = get_input_dirs(warehouse["numbers"])

    with rows_moved(spark) as metrics:
        matched_rows = collect_sorted_rows(warehouse.matching("numbers", batch_df))
    assert matched_rows == [(key, 0) for key in sorted(keys & expected.keys())]
    assert metrics.read < max_affected_rows + 2 * size

    with rows_moved(spark) as metrics:
        warehouse.commit(
            {"numbers": Upsert(batch_df.selectExpr("id", "1 AS v"), ["id"])}
        )
    assert (
        metrics.read < max_affected_rows + 3 * size
        and metrics.wrote < max_affected_rows + 2 * size
    )
    assert collect_sorted_rows(warehouse["numbers"]) == sorted(
        (expected | dict.fromkeys(keys, 1)).items()
    )
    unaffected_dirs = {
        directory for directory in dirs_before if directory.name not in affected_buckets
    }
    assert dirs_before & get_input_dirs(warehouse["numbers"]) == unaffected_dirs


def test_rewrite_compacts_batches_and_preserves_bookmarks(
    spark, warehouse_of, configure
):
    warehouse = warehouse_of()
    for name in "abcde":
        downstream_write = (
            {"copy": Replace(spark.range(1), follows=["peers"], note=7)}
            if name == "b"
            else {}
        )
        warehouse.commit(
            {"peers": Append(make_peers_df(spark, name)), **downstream_write}
        )
    warehouse.rewrite(["copy"])
    assert read_nicknames(warehouse.appended_since("copy")) == list("cde")
    configure({BUCKETS_CONFIG_KEY: 1})
    warehouse.rewrite(["peers"])
    assert len(get_input_dirs(warehouse["peers"])) == 1 and read_nicknames(
        warehouse
    ) == list("abcde")
    assert warehouse.appended_since("copy") is None and warehouse.note_on("copy") == 7


def test_bookmarks_return_appended_rows_until_input_is_replaced(spark, warehouse_of):
    warehouse = warehouse_of(peers=[("ann",)])
    assert warehouse.appended_since("copy") is None
    warehouse.commit({"copy": Replace(warehouse["peers"], follows=["peers"])})
    assert warehouse.appended_since("copy")["peers"].isEmpty()
    warehouse.commit({"peers": Append(make_peers_df(spark, "bob"))})
    assert read_nicknames(warehouse.reopened().appended_since("copy")) == ["bob"]
    warehouse.publish("peers", make_peers_df(spark, "cy"))
    assert warehouse.appended_since("copy") is None


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's 100%, a=b")
    for key in (1, 2):
        df = make_table_df(spark, "card_transactions", [(key,)])
        warehouse.commit(
            {
                "card_transactions": Append(df),
                "peers": Append(make_peers_df(spark, "a")),
            }
        )
    assert warehouse["card_transactions"].count() == warehouse["peers"].count() == 2


def test_partitioned_table_supports_append_and_partition_filter(spark, tmp_path):
    swipes_df = make_table_df(
        spark, "time_tracking", [(day, "ann", date(2023, 3, day)) for day in (1, 2)]
    )
    swipes_df.write.partitionBy("visit_date").parquet(
        f"{tmp_path}/time_tracking.parquet"
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit({"time_tracking": Append(swipes_df)})
    first_day_df = warehouse["time_tracking"].where("visit_date = '2023-03-01'")
    assert (
        collect_sorted_rows(first_day_df)
        == [(1, "ann", date(2023, 3, 1), None, None)] * 2
    )


def test_register_views_exposes_tables_to_sql(spark, warehouse_of):
    warehouse = warehouse_of(peers=[("ann",)])
    warehouse.publish("numbers", spark.range(3))
    warehouse.register_views()
    count_query = "SELECT (SELECT count(*) FROM peers), (SELECT count(*) FROM numbers)"
    assert tuple(spark.sql(count_query).first()) == (1, 3)


def test_missing_table_raises_key_error(spark, tmp_path):
    with pytest.raises(KeyError, match="cards"):
        Warehouse(spark, tmp_path)["cards"]


def test_scratch_dir_is_under_checkpoint_dir(spark):
    scratch_dir = Path(urlparse(create_scratch_dir(spark, "step")).path)
    assert scratch_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def files_exist(df):
        return [Path(urlparse(file).path).exists() for file in df.inputFiles()]

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = map_concurrently(spark, materialize, [spark.range(3)])
        assert all(files_exist(scoped_df))
    assert all(files_exist(unscoped_df)) and not any(files_exist(scoped_df))
