"""Make this library importable in Python workers on the executors."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import tillhouse
from tillhouse.sources.scratch import new_scratch_path

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(tillhouse.__file__).parent
    # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    scratch_dir = new_scratch_path(spark, "library")
    zip_path = scratch_dir / f"{scratch_dir.path.rpartition('/')[2]}.zip"
    zip_path.create(buffer.getvalue())
    sc.addPyFile(zip_path.qualified())
    _shipped_app_ids.add(sc.applicationId)
