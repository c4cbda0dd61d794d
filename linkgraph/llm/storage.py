"""Intermediate tables and files in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkgraph.session import work_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes ``rows`` once to a fresh shared folder and returns the written table.

    Later steps then read finished files: nothing upstream runs twice, and the
    loss of an executor costs no more than the tasks it was running.
    """
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def file_system(uri: str):
    """The pyarrow file system that holds a path or URI, and the path in it."""
    from pyarrow import fs

    if uri.startswith("file:/"):
        uri = "/" + uri[5:].lstrip("/")
    if uri.startswith("s3a://"):  # Hadoop's name for the same store
        uri = "s3://" + uri[6:]
    return fs.FileSystem.from_uri(uri)
