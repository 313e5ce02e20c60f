"""The end-to-end daily pipeline, from a folder of CSV files to the marts."""

import datetime
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from tillhouse.errors import DataError, RejectedFileError
from tillhouse.plans.loading import (
    DEFAULT_FILE_NAMES,
    LoadResult,
    first_failure,
    load_folder,
)
from tillhouse.plans.marts import rebuild_marts
from tillhouse.plans.staging import stage_raw_layer
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUCCEEDED = "succeeded"


@dataclass
class RefreshReport:
    """The outcome of a run: ``succeeded``, or ``<step>_failed`` with the failure reason."""

    outcome: str = SUCCEEDED
    reason: str | None = None
    loads: list[LoadResult] = field(default_factory=list)
    # Superseded versions and uncommitted writes that are still in storage.
    replaced_folders: list[str] = field(default_factory=list)
    # The subset that is due for deletion but was written by an earlier process.
    folders_to_delete: list[str] = field(default_factory=list)


def refresh(
    warehouse: Warehouse,
    folder: str,
    file_names: Mapping[str, str] = DEFAULT_FILE_NAMES,
    cancelled: Sequence[str] = (),
    retries: int = 1,
    retry_delay: float = 0,
    run_date: datetime.date | None = None,
    keep_versions: int | None = None,
    log_changes: bool = True,
) -> RefreshReport:
    """Run the init, load, staging and marts steps, stopping at the first one that fails.

    A failed step is retried up to ``retries`` times, ``retry_delay`` seconds apart. Data errors are
    recorded in the report; any other error is raised. Every step is atomic and depends only on the
    input files and the stored tables, so an interrupted run is recovered by rerunning it.

    If ``run_date`` is set, every table records its lineage (the dates of its source files), and changes
    to the marts are logged in ``marts.mart_changes`` unless ``log_changes`` is false. If ``keep_versions``
    is set, older versions of each table are vacuumed at the end, even if the report records a failure.
    """
    if keep_versions is not None and keep_versions < 1:
        raise ValueError("A table's current version must be kept")
    report = RefreshReport()

    def load() -> None:
        report.loads = load_folder(warehouse, folder, file_names, run_date=run_date)
        if failure := first_failure(report.loads):
            raise RejectedFileError(failure.reason)

    def stage() -> None:
        stage_raw_layer(warehouse, cancelled, run_date)

    def build_marts() -> None:
        rebuild_marts(warehouse, run_date, log_changes)

    steps = {
        "init": warehouse.initialise,
        "load": load,
        "staging": stage,
        "marts": build_marts,
    }
    for name, step in steps.items():
        try:
            _run_with_retries(name, step, retries, retry_delay)
        except DataError as error:
            logger.error("The %s step failed: %s", name, error)
            report.outcome, report.reason = f"{name}_failed", str(error)
            break
    if keep_versions is not None:
        report.folders_to_delete = warehouse.free(keep_versions)
    report.replaced_folders = warehouse.replaced_folders()
    return report


def _run_with_retries(
    name: str, step: Callable[[], object], retries: int, delay: float
) -> None:
    for _ in range(retries):
        try:
            step()
            return
        except Exception as error:
            logger.warning("Trying the %s step again after: %s", name, error)
            time.sleep(delay)
    step()
