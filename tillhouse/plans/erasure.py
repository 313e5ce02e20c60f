"""Erase persons from every warehouse layer. Their orders are kept with a null account id, so revenue is unchanged."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date

from tillhouse.functions.times import try_parse_time
from tillhouse.operators.bloom import might_contain
from tillhouse.operators.joins import salted_join, union_all
from tillhouse.schemas import PERSON_KEY
from tillhouse.sources.layer import Transaction
from tillhouse.sources.scratch import COMPRESSION_OPTIONS, materialize, temporary_tables
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_ACCOUNT_COLUMN = "customer_id"


@dataclass(frozen=True)
class ErasureReport:
    """Each table's name and its deleted, updated and remaining row counts, plus paths where erased values may remain.

    ``folders_to_delete`` hold old versions written by earlier processes, which the library does not delete itself.
    ``unsearched`` lists the paths it cannot erase from: streaming state, unparsed records and unmanaged files.
    """

    tables: list[tuple[str, int, int, int]]
    folders_to_delete: list[str]
    unsearched: list[str]

    @property
    def is_complete(self) -> bool:
        return not self.folders_to_delete and not self.unsearched


@dataclass(frozen=True)
class _Ids:
    """Distinct ids and a Bloom filter predicate for them, with no false negatives and few false positives."""

    rows: DataFrame
    may_match: Column

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "_Ids":
        ids_df = materialize(df.select(column).dropna().distinct(), COMPRESSION_OPTIONS)
        return cls(ids_df, _bloom_prefilter(ids_df, column))


@temporary_tables()
def erase(warehouse: Warehouse, persons: DataFrame) -> ErasureReport:
    """Erase the persons in the column ``customer_unique_id``, and free all replaced versions.

    This covers every layer in the warehouse's folder, so stop their jobs first. A layer that stores accounts goes
    by its own. One that only names accounts goes by those of all layers, and is erased first, while they are still
    there. Each layer changes as one unit, so running this again finishes a stopped erasure.
    """
    person_ids = _Ids.of(persons, PERSON_KEY)
    layers, unsearched_paths = warehouse.contents()
    snapshots = {name: layer.snapshot() for name, layer in layers.items()}
    stats_by_layer = {name: [] for name in layers}
    dependent_layers = [
        name
        for name, snapshot in snapshots.items()
        if _has_account_column(snapshot) and not _find_account_tables(snapshot)
    ]
    for name in dict.fromkeys([*dependent_layers, *layers]):
        with layers[name].transaction() as txn:
            lookup_snapshots = (
                snapshots.values() if name in dependent_layers else [snapshots[name]]
            )
            account_ids = (
                _find_account_ids(person_ids, lookup_snapshots)
                if _has_account_column(txn)
                else None
            )
            for table in list(txn.tables):
                stats_by_layer[name].append(
                    (
                        f"{name}.{table}",
                        *_erase_from_table(txn, table, person_ids, account_ids),
                    )
                )
        unsearched_paths += _find_unsearchable_paths(snapshots[name])

    folders_to_delete = [
        folder for layer in layers.values() for folder in layer.free(keep=1)
    ]
    for path in (*folders_to_delete, *unsearched_paths):
        logger.warning("Erased values may remain in %s", path)
    return ErasureReport(
        [row for rows in stats_by_layer.values() for row in rows],
        folders_to_delete,
        unsearched_paths,
    )


def find_inactive_persons(
    customers: DataFrame, orders: DataFrame, cutoff_date: str
) -> DataFrame:
    """Return the persons whose latest parseable purchase time, across all their raw orders, is before ``cutoff_date``.

    Only persons with an order before the cutoff can qualify, so Bloom filters exclude most other rows from the shuffle.
    """
    order_dates = orders.select(
        _ACCOUNT_COLUMN,
        to_date(try_parse_time("order_purchase_timestamp")).alias("day"),
    )
    accounts = customers.select(_ACCOUNT_COLUMN, PERSON_KEY).dropna()
    is_before_cutoff = col("day") < cutoff_date
    candidates = materialize(
        accounts.where(
            _bloom_prefilter(order_dates.where(is_before_cutoff), _ACCOUNT_COLUMN)
        ).select(PERSON_KEY),
        COMPRESSION_OPTIONS,
    )
    # False positives are harmless: all of that person's accounts pass the filter, so they are still evaluated correctly.
    candidate_accounts = materialize(
        accounts.where(_bloom_prefilter(candidates, PERSON_KEY)), COMPRESSION_OPTIONS
    )
    latest_date = F.max("day").alias("day")
    latest_by_account = (
        order_dates.where(_bloom_prefilter(candidate_accounts, _ACCOUNT_COLUMN))
        .groupBy(_ACCOUNT_COLUMN)
        .agg(latest_date)
    )
    return (
        latest_by_account.join(candidate_accounts, _ACCOUNT_COLUMN)
        .groupBy(PERSON_KEY)
        .agg(latest_date)
        .where(is_before_cutoff)
        .select(PERSON_KEY)
    )


def _bloom_prefilter(df: DataFrame, column: str) -> Column:
    return might_contain(df.select(column), col(column), df.count())


def _has_account_column(snapshot: Snapshot) -> bool:
    return any(
        _ACCOUNT_COLUMN in table.schema.names for table in snapshot.tables.values()
    )


def _find_account_tables(snapshot: Snapshot) -> list[str]:
    return [
        name
        for name, table in snapshot.tables.items()
        if {_ACCOUNT_COLUMN, PERSON_KEY} <= set(table.schema.names)
    ]


def _find_account_ids(persons: _Ids, snapshots: Iterable[Snapshot]) -> _Ids:
    empty_df = persons.rows.limit(0).select(
        col(PERSON_KEY).alias(_ACCOUNT_COLUMN), PERSON_KEY
    )
    account_dfs = (
        snapshot.read(name).select(_ACCOUNT_COLUMN, PERSON_KEY)
        for snapshot in snapshots
        for name in _find_account_tables(snapshot)
    )
    candidates_df = union_all([empty_df, *account_dfs]).where(persons.may_match)
    return _Ids.of(
        salted_join(
            candidates_df, persons.rows, [PERSON_KEY], [_ACCOUNT_COLUMN], "semi"
        ),
        _ACCOUNT_COLUMN,
    )


def _erase_from_table(
    txn: Transaction, name: str, persons: _Ids, accounts: _Ids | None
) -> tuple[int, ...]:
    """Delete the persons' rows, or null out their account ids if the table has no person column.

    Returns the deleted, updated and remaining row counts. Only rows that pass the Bloom filter are joined
    with the ids. All others are written straight from the scan to the new files.
    """
    df = txn.read(name)
    total_rows = txn.row_count(name)
    join_key, ids = (
        (PERSON_KEY, persons)
        if PERSON_KEY in df.columns
        else (_ACCOUNT_COLUMN, accounts)
    )
    if join_key not in df.columns:
        return 0, 0, total_rows
    flagged_ids_df = ids.rows.withColumn("_erased", lit(True))
    candidates_df = salted_join(
        df.where(ids.may_match),
        flagged_ids_df,
        [join_key],
        how="left",
        at_most=total_rows,
    )
    num_matched = candidates_df.where("_erased").count()
    if join_key == PERSON_KEY:
        num_deleted = num_matched
        num_updated = 0
        retained_df = candidates_df.where("_erased IS NULL")
    else:
        num_deleted = 0
        num_updated = num_matched
        retained_df = candidates_df.withColumn(
            _ACCOUNT_COLUMN, expr(f"IF(_erased, NULL, {_ACCOUNT_COLUMN})")
        )
    # Rows superseded by an update remain in their data files, and may reference a person that no current row does.
    if num_matched or txn.tables[name].has_replaced_rows:
        txn.rewrite(
            name, df.where(~ids.may_match).unionByName(retained_df.drop("_erased"))
        )
    return num_deleted, num_updated, total_rows - num_deleted


def _find_unsearchable_paths(snapshot: Snapshot) -> list[str]:
    columns_by_table = {
        name: set(table.schema.names) for name, table in snapshot.tables.items()
    }
    paths = [
        snapshot.location / name
        for name in columns_by_table
        if "record_text" in columns_by_table[name]
    ]
    if any(
        columns & {_ACCOUNT_COLUMN, PERSON_KEY} for columns in columns_by_table.values()
    ):
        paths.append(snapshot.location / "_checkpoint" / "state")
    return [path.path for path in paths if path.names()]
