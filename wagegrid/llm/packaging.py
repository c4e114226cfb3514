"""Bring this library to the executors."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

#: Applications that already have the library.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the library to all executors, once per application, so that their
    Python workers can import it without an installation."""
    application = spark.sparkContext.applicationId
    if application in _SHIPPED:
        return
    package = Path(__file__).resolve().parents[1]
    folder = tempfile.mkdtemp(prefix="package-")  # read by Spark until the application ends
    spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/{package.name}-package", "zip", package.parent, package.name))
    _SHIPPED.add(application)
