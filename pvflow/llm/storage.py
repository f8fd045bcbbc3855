"""Files and tables that operators write to the run's shared folder.

Python tasks reach the folder through ``pyarrow.fs``, so any store with an
Arrow file system works (a shared mount, S3, GCS, HDFS).  Every task attempt
writes a file of its own name and reports it in its result row.  Readers take
the names from the stored result, so files of failed or repeated attempts are
never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from pvflow.workspace import new_run_folder


def stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once to the shared folder and return them as read back, with no lineage left."""
    path = new_run_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def attempt_file(folder: str, part: int, suffix: str) -> str:
    """A file name that no other task attempt uses."""
    return f"{folder}/part-{part:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def _at(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create(uri: str) -> pyarrow.NativeFile:
    """Open a new file for writing, with its folder."""
    store, path = _at(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)  # by default the file's ending decides


def open_file(uri: str) -> pyarrow.NativeFile:
    """Open a file for reading at any position."""
    store, path = _at(uri)
    return store.open_input_file(path)
