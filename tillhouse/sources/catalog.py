"""Register a layer's tables as views in the Spark catalog.

Each table is a view on ``all_tables``, a view of the whole layer, so a single catalog update switches all of them
to a new commit atomically. ``table_notes`` is updated with them and exposes each table's notes as JSON. Views hold
no data, so dropping them deletes nothing.

View registrations are stored in the layer's directory. Any writer that commits to the layer therefore refreshes
the views for every reader sharing its catalog: all sessions of one application, or all applications on one
metastore.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.quoting import quote_literal, quoted
from tillhouse.sources import replaced
from tillhouse.sources.snapshot import (
    TOMBSTONE_COLUMN,
    Part,
    Snapshot,
    Table,
    build_part_number_sql,
)
from tillhouse.sources.storage import Location

NOTES_TABLE = "table_notes"

_NOTES_SCHEMA = schemas.schema(name=schemas.TEXT, notes=schemas.TEXT)
_REGISTRATIONS = "_names"


@dataclass(frozen=True)
class Views:
    """The ``<schema>.<table>`` catalog views of a layer.

    Tables in ``declared`` expose only their declared columns and are empty until first written. All other tables
    are exposed too, unless ``only_declared`` is set.
    """

    schema: str
    declared: Mapping[str, StructType] = field(default_factory=dict)
    only_declared: bool = False

    @classmethod
    def stored(cls, layer_location: Location) -> list["Views"]:
        """Load the latest registration per schema. A copied layer has none, so it cannot claim the original's views."""
        folder = layer_location / _REGISTRATIONS
        latest = {}
        for entry in (
            json.loads((folder / name).read_text())
            for name in folder.names()
            if name.endswith(".json")
        ):
            if entry["layer"] == layer_location.qualified():
                declared = {
                    name: StructType.fromJson(schema_json)
                    for name, schema_json in entry["declared"].items()
                }
                latest[entry["schema"]] = cls(
                    entry["schema"], declared, entry["only_declared"]
                )
        return list(latest.values())

    def store(self, layer_location: Location) -> None:
        """Save this registration next to the commit log. It is not a commit, so it cannot conflict with a writer."""
        if self in self.stored(layer_location):
            return
        folder = layer_location / _REGISTRATIONS
        declared = {name: schema.jsonValue() for name, schema in self.declared.items()}
        name = f"{len(folder.names()):06d}-{uuid.uuid4().hex}"
        (folder / name).create(
            json.dumps(
                {
                    **vars(self),
                    "declared": declared,
                    "layer": layer_location.qualified(),
                }
            )
        )
        (folder / name).move_to(folder / f"{name}.json")

    def show(self, snapshot: Snapshot, take_over: bool = False) -> None:
        """Point the views at ``snapshot``. Views owned by another layer are left unchanged unless ``take_over``."""
        spark = snapshot.location.spark
        schema = quoted(self.schema)
        layer_uri = snapshot.location.qualified()
        stored_schemas = (
            {}
            if self.only_declared
            else {name: table.schema for name, table in snapshot.tables.items()}
        )
        table_schemas = dict(
            sorted(
                {**stored_schemas, **self.declared, NOTES_TABLE: _NOTES_SCHEMA}.items()
            )
        )
        layer_id, layout_id = (
            uuid.uuid5(uuid.NAMESPACE_URL, text).hex
            for text in (layer_uri, repr(table_schemas))
        )
        new_props = {
            "tillhouse.layer": layer_id,
            "tillhouse.layout": layout_id,
            "tillhouse.commit": str(snapshot.number),
        }

        union_view, old_props = f"{schema}.all_tables", {}
        if spark.catalog.tableExists(union_view):
            old_props = dict(spark.sql(f"SHOW TBLPROPERTIES {union_view}").collect())
        else:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote_literal(f'{layer_uri}/_catalog')}"
            )
        if not take_over and (
            new_props.items() <= old_props.items()
            or old_props.get("tillhouse.layer", layer_id) != layer_id
        ):
            return

        same_layout = not take_over and old_props.get("tillhouse.layout") == layout_id
        union_sql = " UNION ALL ".join(
            _build_union_branch_sql(snapshot, name, table_schemas)
            for name in table_schemas
        )
        spark.sql(
            f"{'ALTER' if old_props else 'CREATE OR REPLACE'} VIEW {union_view} AS {union_sql}"
        )
        for name in () if same_layout else table_schemas:
            view_sql = f"SELECT `of_{name}`.* FROM {union_view} WHERE source = '{name}'"
            spark.sql(f"CREATE OR REPLACE VIEW {schema}.{quoted(name)} AS {view_sql}")
        # Set the properties last, so that an interrupted refresh is redone in full by the next caller.
        props_sql = ", ".join(
            f"'{key}' = {quote_literal(value)}" for key, value in new_props.items()
        )
        spark.sql(f"ALTER VIEW {union_view} SET TBLPROPERTIES ({props_sql})")


def _build_union_branch_sql(
    snapshot: Snapshot, name: str, table_schemas: Mapping[str, StructType]
) -> str:
    """Build one table's UNION ALL branch of ``all_tables``, which has one struct column per table."""
    row_struct = f"struct({_names(table_schemas[name].names)})"
    struct_columns = ", ".join(
        f"{row_struct if other == name else 'NULL'} AS `of_{other}`"
        for other in table_schemas
    )
    tables = {
        other: snapshot.tables.get(other, Table(schema))
        for other, schema in table_schemas.items()
    }
    source_sql = (
        _build_notes_sql(tables)
        if name == NOTES_TABLE
        else _rows(snapshot.location, tables[name])
    )
    return f"SELECT '{name}' AS source, {struct_columns} FROM ({source_sql})"


def _build_notes_sql(tables: Mapping[str, Table]) -> str:
    values = ", ".join(
        f"({quote_literal(name)}, {quote_literal(json.dumps(table.notes))})"
        for name, table in tables.items()
    )
    return f"SELECT * FROM VALUES {values} AS listed(name, notes) WHERE name != '{NOTES_TABLE}'"


def _rows(location: Location, table: Table) -> str:
    """Build the SQL equivalent of :meth:`Snapshot.read`."""
    cast_columns = ", ".join(
        f"CAST({quoted(c.name)} AS {c.dataType.simpleString()}) AS {quoted(c.name)}"
        for c in table.schema
    )
    empty_relation = f"(SELECT {', '.join(f'NULL AS {quoted(name)}' for name in table.schema.names)} WHERE false)"

    def build_relation(parts: Sequence[Part]) -> str:
        folders = ",".join(part.folder for part in parts if part.rows)
        return (
            "parquet." + quoted(f"{location.qualified()}/{{{folders}}}")
            if folders
            else empty_relation
        )

    base_parts, delta_parts = (
        (table.parts[:1], table.parts[1:]) if table.key else (table.parts, ())
    )
    sql = f"SELECT {cast_columns} FROM {build_relation(base_parts)}"
    if not delta_parts:
        return sql
    if table.replaced:
        sources = (base_parts, "true"), (delta_parts, f"{TOMBSTONE_COLUMN} IS NULL")
        with_positions_sql = " UNION ALL ".join(
            f"SELECT {cast_columns}, {', '.join(replaced.ROW_POSITION_COLUMNS)} FROM {build_relation(parts)} WHERE {predicate}"
            for parts, predicate in sources
            if any(part.rows for part in parts)
        )
        sql = f"{_names(table.schema.names)} FROM ({with_positions_sql}) AS placed"
        if not table.replaced.rows:
            return f"SELECT {sql}"
        hint = (
            "/*+ BROADCAST(blocks) */"
            if table.replaced.rows <= replaced.MAX_BROADCAST_BLOCKS
            else ""
        )
        return f"SELECT {hint} {sql} ANTI JOIN {build_relation([table.replaced])} AS blocks ON {replaced.IS_DELETED_SQL}"
    join_condition = " AND ".join(
        f"base.{column} <=> changes.{column}" for column in map(quoted, table.key)
    )
    return f"""
        WITH changes AS (SELECT *, {build_part_number_sql(delta_parts)} AS _part FROM {build_relation(delta_parts)})
        SELECT base.* FROM ({sql}) AS base ANTI JOIN changes ON {join_condition}
        UNION ALL
        SELECT {cast_columns} FROM (SELECT *, max(_part) OVER (PARTITION BY {_names(table.key)}) AS _newest FROM changes)
        WHERE _part = _newest AND {TOMBSTONE_COLUMN} IS NULL"""


def _names(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))
