"""Table metadata and read operations for a snapshot of a layer at a single commit."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from tillhouse.operators.joins import null_safe_join
from tillhouse.session import can_broadcast
from tillhouse.sources import replaced
from tillhouse.sources.buckets import Buckets
from tillhouse.sources.clustering import build_key_filter
from tillhouse.sources.storage import Location

# Flags a tombstone: a row that only records the deletion of its key.
TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Part:
    """The output of a single write, stored in a directory relative to the layer."""

    folder: str
    rows: int

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


@dataclass(frozen=True)
class Table:
    """Table metadata, with parts ordered oldest first. If ``key`` is set, each key is read from the latest part containing it.

    ``notes`` holds JSON-serializable metadata recorded by the job that wrote the table.
    ``replaced`` is the deletion vector: the positions of all rows superseded by a later part, if the writers recorded them.
    """

    schema: StructType
    parts: tuple[Part, ...] = ()
    key: tuple[str, ...] = ()
    cluster_by: str | None = None
    buckets: Buckets | None = None
    notes: Mapping = field(default_factory=dict)
    replaced: Part | None = None

    @property
    def folders(self) -> tuple[str, ...]:
        """All directories required to read the table."""
        return tuple(part.folder for part in (*self.parts, self.replaced) if part)

    @property
    def stored_rows(self) -> int:
        """The total row count across all parts, including superseded rows."""
        return sum(part.rows for part in self.parts)

    @property
    def has_replaced_rows(self) -> bool:
        """Whether any part may contain rows superseded by a later part."""
        return bool(self.key) and len(self.parts) > 1

    def to_json(self) -> dict:
        part_fields = {
            "parts": list(map(asdict, self.parts)),
            "replaced": self.replaced and asdict(self.replaced),
        }
        return {**vars(self), "schema": self.schema.jsonValue(), **part_fields}

    @classmethod
    def from_json(cls, data: Mapping) -> "Table":
        schema = StructType.fromJson(data["schema"])
        parts = tuple(Part(**part) for part in data["parts"])
        buckets = Buckets(*data["buckets"]) if data.get("buckets") else None
        deletion_vector = Part(**data["replaced"]) if data.get("replaced") else None
        return cls(
            schema,
            parts,
            tuple(data["key"]),
            data.get("cluster_by"),
            buckets,
            data.get("notes", {}),
            deletion_vector,
        )


def build_part_number_sql(parts: Sequence[Part]) -> str:
    """Build a SQL expression for the 1-based index in ``parts`` of the part a row is read from."""
    quoted_names = ", ".join(f"'{part.name}'" for part in parts)
    return f"array_position(array({quoted_names}), split_part(_metadata.file_path, '/', -2))"


def _cast_keys_to_table_schema(table: Table, keys_df: DataFrame) -> DataFrame:
    return keys_df.select(
        *(col(column).cast(table.schema[column].dataType) for column in keys_df.columns)
    )


@dataclass
class Snapshot:
    """A layer's tables as of a single commit, and the ID of the last batch applied to them."""

    location: Location
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    batch: int | None = None

    def read(self, table_name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to rows whose clustering column matches a value in ``keys_df``."""
        table = self.tables[table_name]
        if keys_df is None:
            return self._current_rows(table)
        keys_df = _cast_keys_to_table_schema(table, keys_df)
        # If Spark cannot broadcast the keys, prefilter small tables too, as the join would shuffle them in full.
        df, is_exact = self._near(
            table, keys_df, even_if_small=not can_broadcast(keys_df.sparkSession)
        )
        return (
            df
            if is_exact
            else null_safe_join(df, keys_df.distinct(), keys_df.columns, "semi")
        )

    def read_at_least(self, table_name: str, keys_df: DataFrame) -> DataFrame:
        """Like :meth:`read`, but may also return rows with other keys. Avoids a shuffle when a join follows anyway."""
        table = self.tables[table_name]
        return self._near(table, _cast_keys_to_table_schema(table, keys_df))[0]

    def read_bucketed(self, table_name: str) -> DataFrame:
        """Read a table, exposing its bucketing to Spark if it has any. Requires permission to create a table."""
        table = self.tables[table_name]
        if not table.buckets:
            return self.read(table_name)
        return table.buckets.read(self.location / table.parts[0].folder, table.schema)

    def row_count(self, table_name: str) -> int:
        table = self.tables[table_name]
        return (
            self.read(table_name).count()
            if table.has_replaced_rows
            else table.stored_rows
        )

    def _near(
        self, table: Table, keys_df: DataFrame, even_if_small: bool = False
    ) -> tuple[DataFrame, bool]:
        (column,) = keys_df.columns
        key_filter, is_exact = build_key_filter(
            keys_df, table.stored_rows, even_if_small
        )
        df = (
            self._current_rows(table, key_filter)
            if column in table.key
            else self._current_rows(table).where(key_filter)
        )
        return df, is_exact

    def _current_rows(
        self, table: Table, key_filter: Column | str = "true"
    ) -> DataFrame:
        if table.replaced:
            return (
                self._unlisted_rows(table, table.parts, key_filter)
                .where(isnull(TOMBSTONE_COLUMN))
                .select(*table.schema.names)
            )
        if table.has_replaced_rows:
            return (
                self._newest_rows(table, table.parts, key_filter)
                .where(isnull(TOMBSTONE_COLUMN))
                .drop(TOMBSTONE_COLUMN)
            )
        return self._scan(table.schema, table.parts).where(key_filter)

    def _scan(
        self, schema: StructType, parts: Sequence[Part], *extra_exprs: str
    ) -> DataFrame:
        spark = self.location.spark
        if not parts:
            return spark.range(0).select(
                *(
                    lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        paths = [(self.location / part.folder).path for part in parts]
        return (
            spark.read.schema(schema)
            .parquet(*paths)
            .selectExpr(*schema.names, *extra_exprs)
        )

    def _replaced_blocks(self, table: Table) -> DataFrame:
        return self._scan(
            replaced.DELETION_VECTOR_SCHEMA, [table.replaced] if table.replaced else []
        )

    def _unlisted_rows(
        self, table: Table, parts: Sequence[Part], key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the rows of ``parts`` not in the deletion vector, with their row positions. Includes tombstones."""
        schema = StructType(
            [*table.schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        df = self._scan(schema, parts, *replaced.ROW_POSITION_COLUMNS).where(key_filter)
        if not table.replaced:
            return df
        blocks_df = self._replaced_blocks(table)
        should_broadcast = table.replaced.rows <= replaced.MAX_BROADCAST_BLOCKS
        return df.join(
            broadcast(blocks_df) if should_broadcast else blocks_df,
            expr(replaced.IS_DELETED_SQL),
            "anti",
        )

    def _newest_rows(
        self, table: Table, parts: Sequence[Part], key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return each key's rows from its latest part, including tombstones. ``key_filter`` must only use key columns."""
        schema = StructType(
            [*table.schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        base_df = self._scan(schema, parts[:1], "0L AS _part").where(key_filter)
        changes_df = self._scan(
            schema, parts[1:], f"{build_part_number_sql(parts[1:])} AS _part"
        ).where(key_filter)
        latest_part_df = changes_df.groupBy(*table.key).agg(
            F.max("_part").alias("_newest")
        )
        joined_df = null_safe_join(
            base_df.union(changes_df), latest_part_df, table.key, "left"
        )
        return joined_df.where("_newest IS NULL OR _newest = _part").drop(
            "_part", "_newest"
        )
