"""Tests that stores commit batches and versions atomically and lose no data on failed writes."""

import csv
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from partdemand.sources import schemas, upserts
from partdemand.sources.inventory_csv import InventoryCsv
from partdemand.sources.scratch import (
    drop_materialized,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from partdemand.sources.store import SUCCESS_MARKER, Store, publish
from partdemand.sources.tables import Tables
from tests.support import (
    TODAY,
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    settings,
)

SCHEMA = "key string, value int"


def test_append_accumulates_batches_and_is_idempotent_on_retry(spark, tmp_path):
    store = Store(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(store.read()) == []
    store.append(make_df(spark, SCHEMA, [("a", 1)]), batch=0)
    assert collect_sorted_rows(
        store.append(make_df(spark, SCHEMA, [("x", 9)]), batch=0)
    ) == [("a", 1)]
    assert collect_sorted_rows(store.append(make_df(spark, SCHEMA, [("a", 2)]))) == [
        ("a", 2)
    ]
    assert collect_sorted_rows(store.read()) == [("a", 1), ("a", 2)]
    assert spark.read.parquet(store.current_folder()).count() == 2


@pytest.mark.parametrize("write", [Store.append, Store.replace])
def test_failed_write_preserves_previous_state(spark, tmp_path, write):
    store = Store(spark, str(tmp_path), SCHEMA).seed(make_df(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'b' AS key", "if(id = 3, raise_error('stopped'), int(id)) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        write(store, failing_df)
    assert collect_sorted_rows(store.read()) == [("a", 1)]
    assert collect_sorted_rows(
        store.replace(store.read().withColumn("value", F.lit(2)))
    ) == [("a", 2)]


@pytest.mark.parametrize("folder", ["version=0/batch=1", "version=1/batch=0"])
def test_uncommitted_batch_or_version_is_ignored(spark, tmp_path, folder):
    store = Store(spark, str(tmp_path), SCHEMA).seed(make_df(spark, SCHEMA, [("a", 1)]))
    uncommitted_dir = tmp_path / folder / "attempt=0"
    shutil.copytree(
        store.batches()[0],
        uncommitted_dir,
        ignore=shutil.ignore_patterns(f"*{SUCCESS_MARKER}*"),
    )
    (uncommitted_dir / "part-1.parquet").write_text("Cut off for the test.")
    orphan_files = set(uncommitted_dir.iterdir())

    assert collect_sorted_rows(store.read()) == [("a", 1)] and store.last_batch() == 0
    store.append(make_df(spark, SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(store.read_batches()) == [("a", 1, 0), ("b", 2, 1)]
    assert collect_sorted_rows(store.replace(store.read().filter("value = 2"))) == [
        ("b", 2)
    ]
    assert set(uncommitted_dir.iterdir()) == orphan_files


def test_uncommitted_first_batch_is_invisible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path), schemas.MANUFACTURERS)
    store.write_attempt(make_df(spark, "manufacturers", [("A",)]), 0)
    tables = Tables(spark, "", {"manufacturers": str(tmp_path)})
    assert collect_sorted_rows(tables.read("manufacturers")) == []


def test_publish_allows_columns_named_like_partition_directories(spark, tmp_path):
    df = make_df(spark, "batch string, attempt string", [("first", "second")])
    assert collect_sorted_rows(publish(df, str(tmp_path))) == [("first", "second")]


def test_store_deletes_only_superseded_directories_it_wrote(spark, tmp_path):
    df = make_df(spark, SCHEMA, [("a", 1)])
    Store(spark, str(tmp_path), SCHEMA).append(df)
    store = Store(spark, str(tmp_path), SCHEMA)
    store.append(df)
    store.replace(df)
    store.free_superseded()
    assert sorted(path.parts[-4:-2] for path in tmp_path.rglob(SUCCESS_MARKER)) == [
        ("version=0", "batch=0"),
        ("version=1", "batch=1"),
    ]


def test_carry_over_retains_retry_state_and_batches_from_other_runs(spark, tmp_path):
    Store(spark, str(tmp_path), SCHEMA).carry_over(
        make_df(spark, SCHEMA, [("a", 0)]), 0
    )
    store = Store(spark, str(tmp_path), SCHEMA)
    for batch_id in (1, 2, 3, 3):
        store.carry_over(
            store.read_batch(batch_id - 1).selectExpr("key", "value + 1 AS value"),
            batch_id,
        )
    assert collect_sorted_rows(store.read_batches()) == [
        ("a", 0, 0),
        ("a", 2, 2),
        ("a", 3, 3),
    ]


def test_upsert_replaces_all_rows_for_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_BATCHES", 3)
    store = upserts.sharded_store(spark, str(tmp_path), SCHEMA)
    batches = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [("c", 1)],
        [("b", 2), ("b", 3)],
    ]
    for batch_id, rows in [*enumerate(batches), (3, [("a", 9)])]:
        upserts.upsert(store, make_df(spark, SCHEMA, rows), ["key"], batch_id)
    assert store.current_folder().endswith("version=1") and store.read().count() == 5
    latest_df = upserts.latest(store.read_batches(), ["key"])
    assert collect_sorted_rows(latest_df) == [("a", 3), ("b", 2), ("b", 3), ("c", 1)]
    keys_df = make_df(spark, SCHEMA, [("a", 0)] * 2)
    assert collect_sorted_rows(
        upserts.read_latest_for_keys(store, keys_df, ["key"])
    ) == [("a", 3)]


def test_key_lookup_prunes_partitions_and_supports_increased_shard_count(
    spark, tmp_path
):
    store = upserts.sharded_store(spark, str(tmp_path), SCHEMA)
    df = spark.range(400).selectExpr("string(id) AS key", "int(id) AS value")
    upserts.upsert(store, df, ["key"])
    keys_df = make_df(spark, SCHEMA, [("7", 0)])

    def count_scanned_files() -> int:
        filtered_df = upserts.filter_by_keys(store.read_batches(), keys_df, ["key"])
        assert "PartitionFilters: [((shard" in get_executed_plan(filtered_df)
        scan = filtered_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        return scan.selectedPartitions().totalNumberOfFiles()

    assert count_scanned_files() == 1
    with settings(spark, {upserts.SHARDS_SETTING: "16"}):
        upserts.upsert(store, df.filter("value > 7"), ["key"])
        assert count_scanned_files() == upserts.DEFAULT_SHARDS + 1
        assert collect_sorted_rows(
            upserts.read_latest_for_keys(store, keys_df, ["key"])
        ) == [("7", 7)]


def test_csv_round_trips_text_in_standard_format(spark, tmp_path):
    texts = [
        " x ",
        "a,b",
        '"',
        '""',
        "\\",
        'a\\"b',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
        "\ufeffé",
    ]
    rows = [
        (*[text] * 4, rating, text)
        for text in texts
        for rating in (None, 1e-7, 0.1 + 0.2)
    ]
    csv_store = InventoryCsv(spark, str(tmp_path))
    for text in texts:
        batch_df = make_df(
            spark, schemas.INVENTORY, [row for row in rows if row[0] == text]
        )
        csv_store.append(batch_df.withColumn("as_of", F.lit(TODAY)))
    assert collect_sorted_rows(csv_store.read().drop("as_of")) == collect_sorted_rows(
        rows
    )

    records = []
    for path in tmp_path.rglob("part-*.txt"):
        assert path.read_bytes().endswith(b"\r\n")
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                (*r[:4], float(r[4]) if r[4] else None, r[5]) for r in csv.reader(file)
            ]
    assert_same_rows(records, rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_scratch_scope_drops_only_tables_created_within_it(spark):
    def input_files_exist(df):
        return all(Path(urlsplit(file).path).exists() for file in df.inputFiles())

    unscoped_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        scoped_df = materialize(unscoped_df, "numbers")
        assert input_files_exist(scoped_df)
    assert input_files_exist(unscoped_df) and not input_files_exist(scoped_df)

    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(*unscoped_df.inputFiles()))
    assert input_files_exist(unscoped_df)
    drop_materialized(unscoped_df)
    assert not input_files_exist(unscoped_df)


def test_append_does_not_list_previous_batch_directories(spark, tmp_path, monkeypatch):
    for batch_id in range(2000):
        attempt_dir = tmp_path / f"a=1, b/version=0/batch={batch_id}/attempt=0"
        attempt_dir.mkdir(parents=True)
        (attempt_dir / "_SUCCESS").touch()
    store = Store(spark, str(tmp_path / "a=1, b"), "id bigint")
    listed_partition_cols = []
    assert store.last_batch() == 1999

    def spy_on_numbers(folder, name, original=store._numbers):
        listed_partition_cols.append(name)
        return original(folder, name)

    monkeypatch.setattr(store, "_numbers", spy_on_numbers)
    store.append(spark.range(3), 2000)
    assert store.read_batch(2000).count() == 3 and "batch" not in listed_partition_cols
    assert store.last_batch() == 2000
