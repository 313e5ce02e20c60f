"""Tests that catalog views resolve to a table's current rows, regardless of which writer committed them."""

import json
import shutil
import uuid

import pytest

from tests.support import collect_rows
from tillhouse.sources.catalog import Views
from tillhouse.sources.layer import Layer
from tillhouse.sources.storage import Location
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def name() -> str:
    return f"shop_{uuid.uuid4().hex}"


def populate_table(layer: Layer, num_rows: int, table: str = "numbers") -> Layer:
    with layer.transaction() as txn:
        txn.replace(table, layer.location.spark.range(num_rows))
        txn.annotate(table, remark=f"it's \\ {num_rows}")
    return layer


def reopen_layer(layer: Layer) -> Layer:
    return Layer(Location(layer.location.spark.newSession(), layer.location.path))


def test_views_reflect_commits_from_writer_that_did_not_register_them(
    spark, warehouse, name
):
    populate_table(warehouse.marts, 1)
    warehouse.register(name)
    assert spark.table(f"{name}marts.daily_revenue").count() == 0
    writer = Warehouse(spark.newSession(), warehouse.location.path)
    populate_table(writer.marts, 5)
    assert spark.table(f"{name}marts.numbers").count() == 5
    populate_table(writer.marts, 2, "later")
    assert [
        spark.table(f"{name}marts.{table}").count() for table in ("numbers", "later")
    ] == [5, 2]
    notes = dict(collect_rows(spark.table(f"{name}marts.table_notes")))
    assert json.loads(notes["numbers"]) == {"remark": "it's \\ 5"}


def test_registering_views_does_not_affect_open_transaction(spark, layer, name):
    with populate_table(layer, 1).transaction() as txn:
        txn.replace("numbers", spark.range(4))
        for _ in range(2):
            reopen_layer(layer).register(Views(name))
        assert spark.table(f"{name}.numbers").count() == 1
    assert spark.table(f"{name}.numbers").count() == 4
    assert len((layer.location / "_names").names()) == 1


@pytest.mark.parametrize(
    "next_step", [lambda layer: layer.free(1), lambda layer: layer.apply_once(0, print)]
)
def test_stale_views_recover_when_writer_crashes_after_commit(
    spark, layer, name, monkeypatch, next_step
):
    populate_table(layer, 1).register(Views(name))
    monkeypatch.setattr(layer, "_move_names", lambda: None)
    layer.apply_once(0, lambda txn: txn.replace("numbers", spark.range(3)))
    assert spark.table(f"{name}.numbers").count() == 1
    next_step(reopen_layer(layer))
    assert spark.table(f"{name}.numbers").count() == 3


def test_writer_recreates_views_missing_from_catalog(spark, layer, name):
    populate_table(layer, 1).register(Views(name))
    spark.sql(f"DROP SCHEMA {name} CASCADE")
    populate_table(reopen_layer(layer), 2)
    assert spark.table(f"{name}.numbers").count() == 2


def test_copied_layer_and_previous_owner_do_not_update_views(
    spark, layer, name, tmp_path
):
    populate_table(layer, 1).register(Views(name))
    copied_layer = populate_table(
        Layer(
            Location(
                spark, str(shutil.copytree(layer.location.path, tmp_path / "copy"))
            )
        ),
        2,
    )
    assert spark.table(f"{name}.numbers").count() == 1
    copied_layer.register(Views(name))
    populate_table(layer, 3)
    assert spark.table(f"{name}.numbers").count() == 2
