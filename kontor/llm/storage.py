"""Shared storage: Arrow file systems for files written by tasks, and steps kept as Parquet."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame

from kontor.session import new_run_folder


def arrow_folder(folder: str):
    """The Arrow file system of a folder as Spark names it, and the path in it."""
    from pyarrow import fs

    parsed = urlparse(folder)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(parsed.path)
    if parsed.scheme in ("s3a", "s3n"):
        folder = "s3://" + folder.split("://", 1)[1]
    return fs.FileSystem.from_uri(folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new folder of the shared checkpoint directory, and read back.

    Later steps read the files, so a lost executor never repeats what came before.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
