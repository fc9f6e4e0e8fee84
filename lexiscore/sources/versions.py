"""Folders whose content changes all at once.

New data goes to folders of its own.  A small record that names the folders that
now count is then moved into place in one step.  Readers follow the newest record,
so they see all of a change or nothing of it, and a stopped run leaves no trace but
unused folders.  One job at a time may write to such a folder.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

RECORD = "version="


def _files(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark._jsc.hadoopConfiguration())


def _newest(spark: SparkSession, folder: str) -> int:
    """The number of the newest record; 0 before the first."""
    path, files = _files(spark, folder)
    if not files.exists(path(folder)):
        return 0
    names = [status.getPath().getName() for status in files.listStatus(path(folder))]
    return max([int(name[len(RECORD) :]) for name in names if name.startswith(RECORD)], default=0)


def current(spark: SparkSession, folder: str) -> dict | None:
    """What was last published in the folder, or None."""
    number = _newest(spark, folder)
    return json.loads(spark.read.text(f"{folder}/{RECORD}{number}").first()[0]) if number else None


def new_folder(folder: str) -> str:
    """A name for data that no record points to yet."""
    return f"{folder}/data-{uuid.uuid4().hex}"


def publish(spark: SparkSession, folder: str, content: dict) -> None:
    """Make ``content`` (plain JSON values) what counts in the folder from now on."""
    path, files = _files(spark, folder)
    aside, final = f"{folder}/.writing-{uuid.uuid4().hex}", f"{folder}/{RECORD}{_newest(spark, folder) + 1}"
    spark.createDataFrame([(json.dumps(content),)], "value string").coalesce(1).write.text(aside)
    if not files.rename(path(aside), path(final)):
        raise OSError(f"could not move {aside} to {final}")
