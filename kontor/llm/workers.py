"""The library's code on the Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import kontor

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Functions that run in tasks refer to their module by name; workers on other
    machines have no copy of it unless the application sends one.
    """
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    package = Path(kontor.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}-code", "zip", package.parent, package.name)
    context.addPyFile(archive)
    _sent.add(context.applicationId)
