"""Merge a batch of updates into a stored table. The resulting table does not depend on how updates are batched."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from tillhouse.schemas import LONG, TIME, Dataset
from tillhouse.sources.layer import Transaction


@dataclass(frozen=True)
class RowDelta:
    """Before and after images of the rows affected by a batch. Inserted rows appear only in ``after``."""

    before: DataFrame
    after: DataFrame

    def differences(self, *columns: str) -> DataFrame:
        """Return the symmetric difference on ``columns``, which must include the key, with an ``is_new`` flag."""
        sides = (self.before, False), (self.after, True)
        before, after = (
            df.select(*columns, lit(is_new).alias("is_new")) for df, is_new in sides
        )
        counts = (
            before.union(after)
            .groupBy(*columns)
            .agg(count("*").alias("sides"), F.max("is_new").alias("is_new"))
        )
        return counts.where("sides = 1").drop("sides")


def with_null_version(raw_df: DataFrame) -> DataFrame:
    """Add null version columns to raw rows, so that :func:`upsert_latest` treats any update as newer."""
    return raw_df.withColumns(
        {
            "last_update_id": lit(None).cast(LONG),
            "last_changed_at": lit(None).cast(TIME),
        }
    )


def upsert_latest(
    txn: Transaction, dataset: Dataset, updates: DataFrame, existing: DataFrame
) -> RowDelta:
    """Upsert the latest update for each key into the dataset's table. Updates with a null key are ignored.

    ``existing`` must contain all stored rows matching the batch's keys, with their version columns and any other
    columns the caller wants to compare. Only changed rows are written.
    """
    key = dataset.key
    version = struct(
        col("changed_at").alias("last_changed_at"),
        col("update_id").alias("last_update_id"),
        *(column for column in dataset.columns if column != key),
    )
    latest = (
        updates.where(isnotnull(key))
        .groupBy(key)
        .agg(F.max(version).alias("version"))
        .select(key, "version.*")
    )
    applied_versions = existing.where("last_update_id IS NOT NULL")
    applied_versions = applied_versions.select(
        key, struct("last_changed_at", "last_update_id").alias("applied")
    )
    is_newer = "applied IS NULL OR struct(last_changed_at, last_update_id) > applied"
    after = txn.upsert(
        dataset.name, latest.join(applied_versions, key, "left").where(is_newer), [key]
    )
    before = existing.join(after.select(key), key, "semi")
    return RowDelta(before.select(*existing.columns), after.select(*existing.columns))


def insert_new_updates(
    txn: Transaction, table_name: str, updates: DataFrame, existing: DataFrame
) -> DataFrame:
    """Deduplicate the updates, then append and return those whose ``update_id`` is not already in the table.

    ``existing`` must contain all stored rows that could be duplicates of the updates.
    """
    existing_ids = existing.select("update_id").dropna()
    return txn.append(
        table_name,
        updates.select(*existing.columns)
        .distinct()
        .join(existing_ids, "update_id", "anti"),
    )
