"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are durable. Every write therefore
goes to a new directory, and a numbered commit file then lists the directories that make up each table in the
layer. Readers use only the latest commit, so they never see a partially written table, a mix of old and new
tables, or the output of an aborted job. A layer supports one writer at a time.

Superseded directories remain until they are vacuumed. A process deletes only the directories it wrote itself;
those from earlier processes are reported to the warehouse operator.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from tillhouse.errors import ConcurrentWriteError
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import run_concurrently
from tillhouse.sources import replaced
from tillhouse.sources.buckets import Buckets
from tillhouse.sources.catalog import Views
from tillhouse.sources.clustering import (
    PAGE_ROWS,
    repartition_by_salted_range,
    build_key_filter,
)
from tillhouse.sources.scratch import COMPRESSION_OPTIONS, temporary_tables
from tillhouse.sources.snapshot import TOMBSTONE_COLUMN, Part, Snapshot, Table
from tillhouse.sources.storage import Location

# When a table exceeds this many parts, its newest parts are compacted into one.
MAX_PARTS = 12

_written_by_this_process: set[str] = set()


@dataclass
class Transaction(Snapshot):
    """Changes to a layer that are committed atomically. Reads see the transaction's own writes."""

    _written: list[Location] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.tables_before = dict(self.tables)

    def create(
        self, name: str, schema: StructType, cluster_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        self.tables.setdefault(name, Table(schema.toNullable(), cluster_by=cluster_by))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: str | None = None,
        buckets: Buckets | None = None,
        ranged: bool = True,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows.

        Use at most one of ``partition_by``, ``cluster_by`` and ``buckets``. With ``buckets``, ``df`` should already
        be partitioned into, or read from, the same buckets. With ``cluster_by``, files are range-partitioned if
        ``ranged`` is set. Otherwise each file is only sorted, which avoids a full shuffle but makes a key lookup read
        one page of every file.
        """
        table = self.tables[name] = Table(
            df.schema.toNullable(), cluster_by=cluster_by, buckets=buckets
        )
        part = self._write(
            name,
            (
                repartition_by_salted_range(df, cluster_by)
                if cluster_by and ranged
                else df
            ),
            partition_by,
        )
        usable_buckets = (
            buckets
            if buckets and buckets.are_even(self.location / part.folder)
            else None
        )
        self.tables[name] = replace(table, parts=(part,), buckets=usable_buckets)
        return self.read(name)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's rows, preserving its key, layout and notes."""
        old_table = self.tables[name]
        df = self._conform(name, df)
        self.replace(
            name,
            old_table.buckets.deal(df) if old_table.buckets else df,
            (),
            old_table.cluster_by,
            old_table.buckets,
        )
        self.tables[name] = replace(
            self.tables[name], key=old_table.key, notes=old_table.notes
        )

    def annotate(self, name: str, **notes: object) -> None:
        """Attach metadata to a table. Notes are committed with its rows and cleared by :meth:`replace`."""
        self.tables[name] = replace(
            self.tables[name], notes={**self.tables[name].notes, **notes}
        )

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        cluster_by: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite several tables concurrently, without a shuffle."""
        cluster_columns = cluster_by or {}
        write = partial(self.replace, ranged=False)
        run_concurrently(
            *(
                partial(write, name, df, cluster_by=cluster_columns.get(name))
                for name, df in tables.items()
            )
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the appended rows as stored."""
        self.create(name, df.schema)
        return self._add(name, self.tables[name], self._conform(name, df))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
        replaces: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the stored rows whose key is in ``df`` or ``remove`` with ``df``; return the new rows as stored.

        Only the changes are written, so the cost scales with the batch rather than the table. Keys may be
        null and need not be unique.

        ``replaces`` contains the table's clustering column and optionally others, in their stored types. It must
        match exactly the stored rows being replaced or removed. As long as every upsert provides it, the table can
        be read without a shuffle.
        """
        self.create(name, df.schema)
        table = replace(self.tables[name], key=tuple(key))
        changes_df = self._conform(name, df).withColumn(
            TOMBSTONE_COLUMN, lit(None).cast("boolean")
        )
        if remove is not None and table.parts:
            tombstones_df = remove.select(*key, lit(True).alias(TOMBSTONE_COLUMN))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return (
            self._add(name, table, changes_df, replaces)
            .where(isnull(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )

    def undo(self, name: str) -> None:
        """Roll back this transaction's changes to one table and delete the directories written for it."""
        for folder in self._written:
            if folder.path.startswith(f"{(self.location / name).path}/"):
                folder.remove()
        if name in self.tables_before:
            self.tables[name] = self.tables_before[name]
        else:
            self.tables.pop(name, None)

    def discard(self) -> None:
        """Delete the directories written by this transaction."""
        for folder in self._written:
            folder.remove()

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's schema. A missing column raises, whereas ``to`` alone would fill in nulls."""
        schema = self.tables[name].schema
        return df.selectExpr(*schema.names).to(schema)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layout: Table | None = None,
    ) -> Part:
        folder = f"{name}/{uuid.uuid4().hex}"
        self._written.append(self.location / folder)
        _written_by_this_process.add((self.location / folder).path)
        observation = Observation()
        table = layout or self.tables[name]
        df = df.sortWithinPartitions(table.cluster_by) if table.cluster_by else df
        writer = df.observe(observation, expr("count(*) AS rows")).write.options(
            **COMPRESSION_OPTIONS
        )
        if table.cluster_by:
            writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        if table.buckets:
            table.buckets.write(writer, self.location / folder)
        else:
            writer.parquet(
                (self.location / folder).path, partitionBy=list(partition_by) or None
            )
        return Part(folder, observation.get["rows"])

    def _add(
        self, name: str, table: Table, df: DataFrame, replaces: DataFrame | None = None
    ) -> DataFrame:
        """Add ``df`` as the table's newest part, unless it is empty, and return its rows as stored."""
        table = self.tables[name] = replace(table, buckets=None)
        write = partial(self._write, name, df)
        if replaces is not None and (table.replaced or len(table.parts) == 1):
            part, deletion_vector = run_concurrently(
                write, partial(self._list_replaced, name, table, replaces)
            )
        else:
            part, deletion_vector = write(), None
        if not part.rows:
            for unused_part in filter(None, (part, deletion_vector)):
                (self.location / unused_part.folder).remove()
            return self._scan(df.schema, ())
        table = replace(table, parts=(*table.parts, part), replaced=deletion_vector)
        self.tables[name] = (
            self._compact(name, table) if len(table.parts) > MAX_PARTS else table
        )
        return self._scan(df.schema, (part,))

    def _list_replaced(self, name: str, table: Table, replaces: DataFrame) -> Part:
        """Rewrite the table's deletion vector, adding the rows that match ``replaces``."""
        key_filter, _ = build_key_filter(
            replaces.select(table.cluster_by), table.stored_rows
        )
        live_df = self._unlisted_rows(table, table.parts, key_filter).where(
            isnull(TOMBSTONE_COLUMN)
        )
        old_vector_df = self._replaced_blocks(table).where(
            col("_in_folder").isin([part.name for part in table.parts])
        )
        new_vector_df = replaced.extend_deletion_vector(
            old_vector_df, null_safe_join(live_df, replaces, replaces.columns, "semi")
        )
        return self._write(
            name, new_vector_df, layout=Table(replaced.DELETION_VECTOR_SCHEMA)
        )

    def _compact(self, name: str, table: Table) -> Table:
        """Merge the newest parts, from the first with no more rows than all later ones, or else the last two."""
        parts = table.parts
        deleted_counts = (
            replaced.counts(self._replaced_blocks(table)) if table.replaced else {}
        )
        sizes = [part.rows - deleted_counts.get(part.name, 0) for part in parts]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        if table.replaced:
            df = self._unlisted_rows(table, parts[start:]).drop(
                *replaced.ROW_POSITION_EXPRS
            )
        else:
            df = (
                self._newest_rows(table, parts[start:])
                if table.key
                else self._scan(table.schema, parts[start:])
            )
        if table.key and start == 0:
            df = df.where(isnull(TOMBSTONE_COLUMN))
        merged_part = self._write(
            name, df if table.cluster_by else df.hint("rebalance")
        )
        return replace(
            table,
            parts=(*parts[:start], merged_part),
            replaced=table.replaced if start else None,
        )


class Layer:
    """A directory of tables that are committed together."""

    transaction_type = Transaction

    def __init__(self, location: Location):
        self.location = location
        self._commits = location / "_commits"
        self._newest: Snapshot | None = None

    def exists(self) -> bool:
        return self._commits.exists()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Later commits do not affect what it reads."""
        if self._newest is None:
            commit_numbers = [
                int(name.removesuffix(".json"))
                for name in self._commits.names()
                if name.endswith(".json")
            ]
            self._newest = (
                self._load(max(commit_numbers))
                if commit_numbers
                else Snapshot(self.location)
            )
        while self._commit_file(self._newest.number + 1).exists():
            self._newest = self._load(self._newest.number + 1)
        return self._newest

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def register(self, views: Views) -> None:
        """Register the tables as catalog views. The registration is saved, so any writer's commit refreshes them."""
        views.store(self.location)
        views.show(self.snapshot(), take_over=True)
        # A writer may have committed in the meantime.
        self._move_names()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the ``with`` block's changes, or roll back if it raises. Its temporary tables are dropped on exit."""
        base = self.snapshot()
        txn = self.transaction_type(
            self.location, base.number + 1, dict(base.tables), base.batch
        )
        try:
            with temporary_tables():
                yield txn
        except Exception:
            txn.discard()
            raise
        if base.number == 0 or (txn.tables, txn.batch) != (base.tables, base.batch):
            self._commit(txn)
        self._move_names()

    def start_over(
        self,
        tables: Mapping[str, DataFrame],
        cluster_by: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the layer's entire contents with ``tables`` and reset the last applied batch."""
        with self.transaction() as txn:
            txn.tables, txn.batch = {}, None
            txn.replace_all(tables, cluster_by)

    def apply_once(
        self, batch: int, process_batch: Callable[[Transaction], object]
    ) -> bool:
        """Run ``process_batch`` in a transaction unless this or a later batch is committed. Return whether it ran."""
        last_batch = self.snapshot().batch
        if last_batch is not None and batch <= last_batch:
            self._move_names()
            return False
        with self.transaction() as txn:
            process_batch(txn)
            txn.batch = batch
        return True

    def free(self, keep: int) -> list[str]:
        """Delete the :meth:`unused_folders` written by this process and return the rest."""
        self._move_names()
        unused = self.unused_folders(keep)
        owned = _written_by_this_process.intersection(unused)
        for folder in owned:
            Location(self.location.spark, folder).remove()
        _written_by_this_process.difference_update(owned)
        return [folder for folder in unused if folder not in owned]

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List directories not referenced by any table's latest ``keep`` versions, including aborted writes.

        They are safe to delete once no job is writing and none is reading an expired version.
        """
        if keep < 1:
            raise ValueError("A table's current version must be kept")
        latest = self.snapshot()
        versions = {
            name: {table.folders}
            for name, table in latest.tables.items()
            if table.parts
        }
        for number in range(latest.number - 1, 0, -1):
            if not (
                pending_tables := [
                    name for name, retained in versions.items() if len(retained) < keep
                ]
            ):
                break
            older_tables = self._load(number).tables
            for name in pending_tables:
                if name in older_tables and older_tables[name].parts:
                    versions[name].add(older_tables[name].folders)
        referenced = {
            folder
            for retained in versions.values()
            for folders in retained
            for folder in folders
        }
        tables = [name for name in self.location.names() if not name.startswith("_")]
        folders = [
            f"{table}/{name}"
            for table in tables
            for name in (self.location / table).names()
        ]
        return [
            (self.location / folder).path
            for folder in folders
            if folder not in referenced
        ]

    def _move_names(self) -> None:
        """Refresh registered views to the latest commit. Also recovers from a writer that stopped before doing so."""
        for views in Views.stored(self.location):
            views.show(self.snapshot())

    def _commit_file(self, number: int) -> Location:
        return self._commits / f"{number:012d}.json"

    def _commit(self, txn: Transaction) -> None:
        tables = {name: table.to_json() for name, table in txn.tables.items()}
        temp_file = self._commits / f"{uuid.uuid4().hex}.draft"
        temp_file.create(json.dumps({"batch": txn.batch, "tables": tables}))
        if not temp_file.move_to(self._commit_file(txn.number)):
            temp_file.remove()
            txn.discard()
            raise ConcurrentWriteError(
                f"{self.location.path} was changed by another writer"
            )
        self._newest = Snapshot(self.location, txn.number, dict(txn.tables), txn.batch)

    def _load(self, number: int) -> Snapshot:
        commit = json.loads(self._commit_file(number).read_text())
        tables = {
            name: Table.from_json(table) for name, table in commit["tables"].items()
        }
        return Snapshot(self.location, number, tables, commit["batch"])
