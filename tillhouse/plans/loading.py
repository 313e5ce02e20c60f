"""Load a folder of CSV files into the raw layer."""

import datetime
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.errors import RejectedFileError
from tillhouse.plans.lineage import record_origin
from tillhouse.schemas import DATASETS, Dataset
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import CsvFile
from tillhouse.sources.layer import Transaction
from tillhouse.sources.records import BAD_VALUE, MALFORMED, NULL_KEY
from tillhouse.sources.storage import Location
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_FILE_NAMES = {dataset.name: f"{dataset.name}.csv" for dataset in DATASETS}

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"
NOT_RUN = "not_run"


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading one dataset, with the row count on success or the reason on failure."""

    dataset: str
    outcome: str
    rows: int | None = None
    reason: str | None = None


def load_file(warehouse: Warehouse, dataset: Dataset, path: str) -> int:
    """Overwrite a raw table with the records of a CSV file, and return the row count.

    The file is parsed, validated and written in one pass, and committed only if it passes validation.
    Otherwise this raises ``RejectedFileError`` and the table is unchanged. If a multiline record is found,
    the pass is repeated with multiline parsing. A table with a key is bucketed by it, so that neither
    the uniqueness check nor staging needs a shuffle.
    """
    with warehouse.raw.transaction() as changes:
        _load(changes, dataset, path, None)
    return changes.row_count(dataset.name)


def load_folder(
    warehouse: Warehouse,
    folder: str,
    file_names: Mapping[str, str] = DEFAULT_FILE_NAMES,
    datasets: Sequence[Dataset] = DATASETS,
    run_date: datetime.date | None = None,
) -> list[LoadResult]:
    """Load customers, orders and then payments from ``folder``, and return the result for each dataset.

    A missing file is skipped and its table is unchanged. The first rejected file ends the run: the
    tables before it are loaded, and the rest are unchanged. The files are read concurrently and
    committed atomically, so any error other than a validation failure leaves all tables unchanged.
    Each loaded table records ``run_date`` as the date of its source file.
    """
    files = {
        dataset.name: Location(warehouse.spark, folder) / file_names[dataset.name]
        for dataset in datasets
    }
    available_datasets = [
        dataset for dataset in datasets if files[dataset.name].exists()
    ]
    results = []
    with warehouse.raw.transaction() as changes:
        load_tasks = (
            partial(_try_load, changes, dataset, files[dataset.name].path, run_date)
            for dataset in available_datasets
        )
        errors = dict(
            zip(
                (dataset.name for dataset in available_datasets),
                run_concurrently(*load_tasks),
                strict=True,
            )
        )
        for name, file in files.items():
            if first_failure(results):
                results.append(LoadResult(name, NOT_RUN))
            elif name not in errors:
                logger.warning(
                    "There is no %s, so raw.%s keeps its rows", file.path, name
                )
                results.append(LoadResult(name, SKIPPED))
            else:
                results.append(
                    _build_load_result(changes, name, file.path, errors[name])
                )
            if results[-1].outcome != LOADED:
                changes.undo(name)
    return results


def first_failure(results: Sequence[LoadResult]) -> LoadResult | None:
    return next((result for result in results if result.outcome == FAILED), None)


def _load(
    changes: Transaction, dataset: Dataset, path: str, run_date: datetime.date | None
) -> None:
    file = CsvFile.open(changes.location.spark, path, dataset)
    observation = Observation()
    error_counts = (
        _write(changes, file, file.plain_records(observation))
        if file.seems_plain
        else None
    )
    if error_counts is None or not file.was_plain(observation):
        changes.undo(dataset.name)
        error_counts = _write(changes, file, file.records())
    _raise_on_validation_errors(error_counts)
    if dataset.key:
        _refuse_repeated_keys(changes.read_bucketed(dataset.name), dataset.key)
    record_origin(changes, dataset.name, run_date)


def _try_load(
    changes: Transaction, dataset: Dataset, path: str, run_date: datetime.date | None
) -> Exception | None:
    """Load a file and return any error instead of raising it, since it matters only if no earlier file is rejected."""
    try:
        _load(changes, dataset, path, run_date)
    except Exception as error:
        return error
    return None


def _build_load_result(
    changes: Transaction, name: str, path: str, error: Exception | None
) -> LoadResult:
    if isinstance(error, RejectedFileError):
        logger.error("Refused %s: %s", path, error)
        return LoadResult(name, FAILED, reason=f"{path}: {error}")
    if error:
        raise error
    row_count = changes.row_count(name)
    logger.info("Read %d rows for raw.%s", row_count, name)
    return LoadResult(name, LOADED, row_count)


def _write(changes: Transaction, file: CsvFile, records_df: DataFrame) -> Mapping:
    """Write the records and return the validation error counts observed during the write."""
    observation = Observation()
    count_exprs = (
        expr(f"count_if(fault = '{error_type}') AS {error_type}")
        for error_type in (MALFORMED, BAD_VALUE, NULL_KEY)
    )
    observed_df = records_df.observe(
        observation, *count_exprs, F.min("bad_column").alias("bad_column")
    )
    changes.replace(
        file.dataset.name,
        observed_df.select(*file.dataset.columns),
        buckets=file.buckets,
    )
    return observation.get


def _raise_on_validation_errors(counts: Mapping) -> None:
    descriptions = {
        MALFORMED: "malformed record(s)",
        BAD_VALUE: f"record(s) with a bad value, for example in {counts['bad_column']}",
        NULL_KEY: "record(s) without a key",
    }
    messages = [
        f"{counts[error_type]} {description}"
        for error_type, description in descriptions.items()
        if counts[error_type]
    ]
    if messages:
        raise RejectedFileError("; ".join(messages))


def _refuse_repeated_keys(df: DataFrame, key: str) -> None:
    duplicate = df.groupBy(key).count().where("count > 1").first()
    if duplicate:
        raise RejectedFileError(
            f"{key} {duplicate[key]!r} occurs in {duplicate['count']} records"
        )
