"""The three layers of the warehouse: raw, staging and marts."""

from pyspark.sql import SparkSession

from tillhouse import schemas
from tillhouse.sources.catalog import Views
from tillhouse.sources.layer import Layer
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.storage import Location

# Declared table schemas for each layer.
LAYER_SCHEMAS = {
    "raw": schemas.RAW_SCHEMAS,
    "staging": schemas.STAGING_SCHEMAS,
    "marts": schemas.MART_SCHEMAS,
}


class Warehouse:
    """A warehouse rooted in one directory, which also holds all the metadata a later session needs to find its tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = Location(spark, folder)
        self.raw = Layer(self.location / "raw")
        self.staging = Layer(self.location / "staging")
        self.marts = Layer(self.location / "marts")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse").path)

    @property
    def layers(self) -> dict[str, Layer]:
        return {"raw": self.raw, "staging": self.staging, "marts": self.marts}

    def contents(self) -> tuple[dict[str, Layer], list[str]]:
        """Return all layers in the warehouse, including those of incremental and streaming jobs, and all other paths."""
        layers, other_paths = self.layers, []
        for name in self.location.names():
            if name in layers:
                continue
            if (layer := Layer(self.location / name)).exists():
                layers[name] = layer
            else:
                other_paths.append(layer.location.path)
        return layers, other_paths

    def initialise(self) -> "Warehouse":
        """Create any missing layers and raw and staging tables, leaving existing ones unchanged.

        Mart tables are created on their first build.
        """
        for layer, table_schemas in (
            (self.raw, schemas.RAW_SCHEMAS),
            (self.staging, schemas.STAGING_SCHEMAS),
            (self.marts, {}),
        ):
            with layer.transaction() as txn:
                for name, schema in table_schemas.items():
                    txn.create(name, schema)
        return self

    def register(self, prefix: str = "", lasting: bool = True) -> None:
        """Register the tables as catalog views, such as ``<prefix>raw.orders``.

        If ``lasting`` is true, the registration is persisted and any job that modifies the warehouse refreshes the views.
        """
        for name, layer in self.layers.items():
            views = Views(prefix + name, LAYER_SCHEMAS[name])
            if lasting:
                layer.register(views)
            else:
                views.show(layer.snapshot(), take_over=True)

    def free(self, keep: int) -> list[str]:
        """Vacuum all but the latest ``keep`` versions of each table. Return the directories :meth:`Layer.free` leaves behind."""
        return [folder for layer in self.layers.values() for folder in layer.free(keep)]

    def replaced_folders(self) -> list[str]:
        """Return the directories in raw, staging and marts that are still in storage but no longer used."""
        return [
            folder
            for layer in self.layers.values()
            for folder in layer.unused_folders()
        ]
