"""Tests for table maintenance: change logging, vacuuming old versions, personal data erasure and catalog views."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests import shop
from tests.support import collect_multiset, collect_rows, write_tables
from tillhouse.changes.incremental import IncrementalMarts, IncrementalOrders
from tillhouse.cli import main
from tillhouse.plans import erasure
from tillhouse.plans.refresh import refresh
from tillhouse.schemas import PERSON_KEY
from tillhouse.sources import layer as layer_module
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.layer import Layer
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse


def read_all_parquet_values(spark, warehouse: Warehouse) -> set:
    """Return every value in the warehouse's Parquet files, including files that no table references."""
    parquet_dirs = {
        str(file.parent) for file in Path(warehouse.location.path).rglob("*.parquet")
    }
    return {
        value
        for parquet_dir in parquet_dirs
        for row in collect_rows(spark.read.parquet(parquet_dir))
        for value in row
    }


def test_vacuum_retains_only_latest_versions_and_keeps_them_readable(spark, layer):
    version_dfs = []
    for version in range(10):
        with layer.transaction() as txn:
            version_dfs.append(txn.replace("daily", spark.range(version)))
            if version == 0:
                txn.replace("once", spark.range(7))
        assert layer.free(keep=3) == []
    assert len((layer.location / "daily").names()) == 3
    assert [df.count() for df in version_dfs[-3:]] == [7, 8, 9]
    assert layer.read("once").count() == 7
    with pytest.raises(ValueError, match="current version"):
        layer.free(keep=0)


def test_vacuum_reports_but_does_not_delete_externally_created_directories(
    spark, layer
):
    with layer.transaction() as txn:
        txn.replace("daily", spark.range(1))
    external_dir = layer.location / "daily" / "by-hand"
    external_dir.make_folder()
    assert layer.free(keep=1) == [external_dir.path]
    assert external_dir.exists()


def test_interrupted_erasure_completes_on_rerun_and_purges_erased_ids(
    spark, warehouse, tmp_path, monkeypatch
):
    for name in ("first", "second"):
        refresh(warehouse, shop.write_source_files(tmp_path / name))
    persons = create_small_df(
        spark, [("u1",), ("u1",), ("U2",), (None,)], f"{PERSON_KEY} string"
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.setattr(warehouse.staging, "transaction", lambda: None.stopped)
        erasure.erase(warehouse, persons)

    result = erasure.erase(warehouse, persons)
    assert result.folders_to_delete == []
    assert {name: counts for name, *counts in result.tables if any(counts[:2])} == {
        "staging.customers": [3, 0, 5],
        "staging.orders": [0, 3, 12],
        "marts.customer_retention": [3, 0, 6],
    }
    assert collect_multiset(warehouse.marts.read("daily_revenue")) == Counter(
        shop.EXPECTED_DAILY_REVENUE
    )
    assert collect_multiset(warehouse.marts.read("customer_retention")) == Counter(
        shop.EXPECTED_CUSTOMER_RETENTION[3:]
    )
    assert read_all_parquet_values(spark, warehouse) & {
        "u1",
        "c1",
        "c2",
        "c3",
        "u2",
    } == {"u2"}
    assert not any(
        deleted or changed
        for _, deleted, changed, _ in erasure.erase(warehouse, persons).tables
    )


def test_erasure_covers_incremental_layers_and_jobs_can_resume(
    spark, warehouse, tmp_path
):
    refresh(
        warehouse,
        shop.write_source_files(tmp_path / "files"),
        run_date=date(2024, 7, 1),
    )
    now = datetime(2024, 7, 2)
    raw_dfs = [warehouse.raw.read(name) for name in ("customers", "orders", "payments")]
    feeds_dir = write_tables(
        tmp_path / "feeds",
        customer_updates=[(1, now, now, "c8", "u5"), (2, now, now, "c10", "u1")],
        order_updates=[
            (n, now, now, f"new{n}", f"c{n}", "delivered", "2017-3-3") for n in (10, 4)
        ],
    )
    feeds = SourceTables(spark, feeds_dir)
    marts_job = IncrementalMarts(Layer(warehouse.location / "current"))
    orders_job = IncrementalOrders(Layer(warehouse.location / "all"))
    marts_job.register("erased")
    marts_job.build(*raw_dfs)
    orders_job.build(raw_dfs[1])
    marts_job.apply(
        0,
        feeds.customer_updates,
        feeds.order_updates.where("update_id = 10"),
        feeds.payment_updates,
    )
    orders_job.apply(0, feeds.order_updates)
    (warehouse.location / "notes.txt").create("left here by hand")

    def get_table_layouts() -> list[tuple]:
        tables = [
            *marts_job.layer.snapshot().tables.values(),
            *warehouse.raw.snapshot().tables.values(),
        ]
        return [
            (table.key, table.cluster_by, table.buckets, table.notes)
            for table in tables
        ]

    original_layouts = get_table_layouts()
    persons = create_small_df(spark, [("u1",), ("u4",)], f"{PERSON_KEY} string")
    result = erasure.erase(Warehouse(spark, warehouse.location.path), persons)
    assert (result.folders_to_delete, result.unsearched) == (
        [],
        [(warehouse.location / "notes.txt").path],
    )
    assert not result.is_complete
    assert read_all_parquet_values(spark, warehouse) & {
        "u1",
        "u4",
        "c1",
        "c2",
        "c3",
        "c10",
        "u5",
    } == {"u5"}
    assert get_table_layouts() == original_layouts

    marts_job.apply(
        1, feeds.customer_updates.limit(0), feeds.order_updates, feeds.payment_updates
    )
    inserted_row = (
        date(2017, 2, 1),
        "u2",
        21,
        "new4",
        3,
        date(2017, 2, 10),
        date(2017, 3, 3),
    )
    assert collect_multiset(spark.table("erased.customer_retention")) == Counter(
        [*shop.EXPECTED_CUSTOMER_RETENTION[3:], inserted_row]
    )


def test_erase_command_fails_while_directories_from_earlier_processes_remain(
    warehouse, tmp_path, monkeypatch, capsys
):
    refresh(warehouse, shop.write_source_files(tmp_path / "files"))
    monkeypatch.setattr(layer_module, "_written_by_this_process", set())
    (tmp_path / "persons.txt").write_text("u3\n")
    assert (
        main(
            [
                "erase",
                str(tmp_path / "persons.txt"),
                "--warehouse",
                warehouse.location.path,
            ]
        )
        == 1
    )
    stdout = capsys.readouterr().out
    assert "raw.customers: 1 rows deleted, 0 changed, 7 left" in stdout
    assert stdout.count("still to delete") == 5


def test_mart_views_reflect_every_commit_in_new_session(spark, layer, tmp_path):
    now = datetime(2024, 7, 1)
    data_dir = write_tables(
        tmp_path / "tables",
        raw_customers=[("c1", "ann")],
        raw_orders=[
            ("o1", "c1", "delivered", "2024-1-1"),
            ("o2", "c1", "delivered", "2024-2-1"),
        ],
        raw_payments=[("o1", 1, None, 1, Decimal(5))],
        order_updates=[(1, now, now, "o1", "c1", "canceled", "2024-1-1")],
        payment_updates=[(1, now, now, "o2", 1, None, 1, Decimal(7))],
    )
    tables = SourceTables(spark, data_dir)
    job = IncrementalMarts(layer)
    reader_session = spark.newSession()

    def query_marts(schema: str) -> tuple[list, list]:
        retention_df = reader_session.sql(
            f"SELECT order_id, order_seq_num FROM {schema}.customer_retention ORDER BY ALL"
        )
        return collect_rows(
            reader_session.sql(f"SELECT * FROM {schema}.daily_revenue")
        ), collect_rows(retention_df)

    job.register("live")
    assert query_marts("live") == ([], [])
    job.build(tables.customers, tables.orders, tables.payments)
    assert query_marts("live") == ([(date(2024, 1, 1), 5)], [("o1", 1), ("o2", 2)])
    job.apply(0, tables.customer_updates, tables.order_updates, tables.payment_updates)
    IncrementalMarts(Layer(layer.location)).register("reopened")
    assert (
        query_marts("live")
        == query_marts("reopened")
        == ([(date(2024, 2, 1), 7)], [("o2", 1)])
    )
