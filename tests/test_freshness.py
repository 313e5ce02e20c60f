"""What a monitor sees beside the daily runs. The faulty files are made up for the tests."""

import uuid
from datetime import date

from tests import shop
from tests.support import collect_rows
from tillhouse.cli import main
from tillhouse.plans.freshness import FreshnessMonitor
from tillhouse.plans.refresh import refresh
from tillhouse.sources import layer as layer_module
from tillhouse.sources.warehouse import Warehouse

FIRST, SECOND, THIRD = (date(2024, 7, day) for day in (1, 2, 5))


def test_missing_and_rejected_files_leave_tables_stale(spark, tmp_path, caplog):
    folder = str(tmp_path / "warehouse")
    monitor = FreshnessMonitor(spark.newSession(), folder, f"shop_{uuid.uuid4().hex}_")

    def refresh_and_get_freshness(
        day: date, retries: int = 0, **files
    ) -> dict[str, tuple]:
        source_folder = shop.write_source_files(tmp_path / str(day), **files)
        refresh(
            Warehouse(spark, folder),
            source_folder,
            retries=retries,
            run_date=day,
            log_changes=False,
        )
        return {row[0]: row[1:] for row in collect_rows(monitor.read(day))}

    assert [row[1:] for row in collect_rows(monitor.read(FIRST))] == [
        (0, None, None, None, None, 0)
    ] * 8
    freshness = refresh_and_get_freshness(FIRST, payments=None)
    assert freshness["raw.payments"] == (0, None, None, None, None, 0)
    assert freshness["staging.payments"] == (0, FIRST, None, None, None, 0)
    assert freshness["marts.daily_revenue"] == (0, FIRST, FIRST, FIRST, 0, 0)
    assert "builds marts" not in caplog.text

    freshness = refresh_and_get_freshness(SECOND, orders=None)
    assert freshness["marts.daily_revenue"] == (6, SECOND, FIRST, SECOND, 1, 0)
    assert freshness["staging.orders"] == (12, SECOND, FIRST, FIRST, 1, 12)
    assert (
        "builds marts.daily_revenue from the orders file of 2024-07-01" in caplog.text
    )

    freshness = refresh_and_get_freshness(
        THIRD, retries=1, customers="customer_id", orders="no such column"
    )
    assert freshness["raw.customers"] == (0, THIRD, THIRD, THIRD, 0, 8)
    assert freshness["raw.orders"] == (13, FIRST, FIRST, FIRST, 4, 0)
    assert freshness["raw.payments"] == (12, SECOND, SECOND, SECOND, 3, 0)
    assert freshness["marts.customer_retention"] == (9, SECOND, FIRST, SECOND, 4, 0)


def test_cli_lists_old_versions_and_fails_on_stale_tables(
    spark, tmp_path, capsys, monkeypatch
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    source_folder = shop.write_source_files(tmp_path / "files")
    for day in (FIRST, SECOND, THIRD):
        # Simulate a separate process for each daily run.
        monkeypatch.setattr(layer_module, "_written_by_this_process", set())
        capsys.readouterr()
        assert (
            main(
                [
                    "refresh",
                    source_folder,
                    *warehouse_args,
                    "--date",
                    str(day),
                    "--no-change-log",
                    "--keep",
                    "2",
                ]
            )
            == 0
        )
    output = capsys.readouterr().out
    assert (
        output.count("due to be freed: "),
        output.count("replaced, still stored: "),
    ) == (8, 8)

    freshness_args = [
        "freshness",
        *warehouse_args,
        "--prefix",
        f"shop_{uuid.uuid4().hex}_",
        "--date",
        "2024-07-07",
        "--max-stale-days",
    ]
    assert [main([*freshness_args, days]) for days in "21"] == [0, 1]
    assert (
        "marts.daily_revenue: 6 rows, oldest file of 2024-07-05"
        in capsys.readouterr().out
    )
