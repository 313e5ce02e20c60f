from collections import Counter

import pytest

from tests import shop
from tests.support import collect_multiset
from tillhouse.cli import main
from tillhouse.queries import all_queries


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("cli")
    source_dir = shop.write_source_files(
        base_dir / "files", payments=None, money=shop.PAYMENTS_CSV
    )
    assert (
        main(
            [
                "refresh",
                source_dir,
                "--warehouse",
                str(base_dir / "warehouse"),
                "--payments-file",
                "money.csv",
            ]
        )
        == 0
    )
    return str(base_dir / "warehouse")


def test_failed_refresh_prints_reason_and_exits_nonzero(spark, tmp_path, capsys):
    source_dir = shop.write_source_files(tmp_path / "files", orders="")
    assert (
        main(
            [
                "refresh",
                source_dir,
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--retries",
                "0",
            ]
        )
        == 1
    )
    lines = capsys.readouterr().out.splitlines()
    assert lines[:3] == [
        "customers: loaded, 8 rows",
        "orders: failed",
        "payments: not_run",
    ]
    assert lines[3].startswith("load_failed") and lines[3].endswith("the file is empty")


def test_query_command_writes_result(spark, refreshed, tmp_path):
    main(
        ["query", "customer_retention", refreshed, "--output", str(tmp_path / "result")]
    )
    assert collect_multiset(spark.read.parquet(str(tmp_path / "result"))) == Counter(
        shop.EXPECTED_CUSTOMER_RETENTION
    )


def test_sql_command_reads_marts(refreshed, capsys):
    main(
        [
            "sql",
            "SELECT sum(daily_revenue) FROM marts.daily_revenue",
            "--warehouse",
            refreshed,
        ]
    )
    assert "246.60" in capsys.readouterr().out


def test_unused_command_lists_replaced_directories(spark, warehouse, capsys):
    for _ in range(2):
        with warehouse.marts.transaction() as txn:
            current_df = txn.replace("numbers", spark.range(3))
    main(["unused", "--warehouse", warehouse.location.path])
    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert "/marts/numbers/" in unused_dir
    assert not any(unused_dir in file for file in current_df.inputFiles())


def test_list_command_prints_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
