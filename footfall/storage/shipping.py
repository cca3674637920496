"""Distribute this package so that the executors' Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

import footfall
from footfall.storage.scratch import shared_root

_shipped_contexts: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless it was imported from an archive."""
    package_dir = Path(footfall.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = shared_root(spark).new_child("footfall-code")
    folder.remove_at_exit()
    target = folder / f"{folder.name}.zip"
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _shipped_contexts.add(spark.sparkContext)
