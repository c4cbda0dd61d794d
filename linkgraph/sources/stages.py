"""Stage folders that a restarted job can trust.

A stage writes into a fresh attempt folder ``<root>/<stage>/<attempt>`` and,
only after Spark has committed every part file, adds a ``_STAGE_COMPLETE``
marker. On restart a stage with a marked attempt is reused as it is; attempts
without a marker are partial output of a stopped run and are ignored (they
are left in place, never deleted). Files whose names start with ``_`` are
invisible to Spark's readers, so the marker never shows up as data.

The marker holds the settings that the stage was made with. A stage that reads
an input from outside puts ``input_identity`` of it there, so a folder that is
used again with other input never answers with the old result.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_STAGE_COMPLETE"


def input_identity(spark: SparkSession, source: DataFrame | str | list[str]) -> str:
    """A digest that changes with the input.

    Of files it covers names, sizes and times of change, so nothing is read. Of
    a DataFrame it covers the rows, whatever their order, which takes one pass.
    """
    if isinstance(source, DataFrame):
        rows = source.select(F.xxhash64(*source.columns).alias("hash"))
        found = [str(tuple(rows.agg(F.count("*"), F.sum(F.col("hash").cast("decimal(38,0)"))).first()))]
    else:
        found, path_of = [], spark._jvm.org.apache.hadoop.fs.Path
        for path in [source] if isinstance(source, str) else source:
            fs = path_of(path).getFileSystem(spark._jsc.hadoopConfiguration())
            for match in fs.globStatus(path_of(path)) or []:
                files = fs.listFiles(match.getPath(), True)
                while files.hasNext():
                    file = files.next()
                    found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:32]


class StageFolders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def stage_path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def _settings(self, attempt) -> str | None:
        """What a complete attempt was made with; None for a partial one."""
        marker = self._path(attempt, MARKER)
        if not self._fs.exists(marker):
            return None
        stream = self._fs.open(marker)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def completed(self, stage: str, settings: str | None = None) -> str | None:
        """The completed attempt folder of ``stage``, or None.

        With ``settings``, only an attempt made with the same ones counts.
        """
        folder = self._path(self.stage_path(stage))
        if not self._fs.exists(folder):
            return None
        done = []
        for status in self._fs.listStatus(folder):
            made_with = self._settings(status.getPath()) if status.isDirectory() else None
            if made_with is not None and settings in (None, made_with):
                done.append(status.getPath().toString())
        return sorted(done)[0] if done else None

    def write_text(self, stage: str, lines: DataFrame, settings: str = "") -> str:
        """Writes ``value`` lines as a new attempt and marks it complete."""
        return self._write(stage, lambda attempt: lines.write.text(attempt), settings)

    def write_parquet(self, stage: str, rows: DataFrame, settings: str = "") -> str:
        """Writes rows as Parquet in a new attempt and marks it complete."""
        return self._write(stage, lambda attempt: rows.write.parquet(attempt), settings)

    def _write(self, stage: str, writer, settings: str) -> str:
        attempt = f"{self.stage_path(stage)}/attempt-{uuid.uuid4().hex[:12]}"
        writer(attempt)
        marker = self._fs.create(self._path(attempt, MARKER), False)
        marker.write(bytearray(settings.encode()))
        marker.close()
        return attempt

    def run(self, stage: str, build, fmt: str = "text", settings: str = "") -> str:
        """Reuses a ``stage`` completed with these settings or writes what ``build()`` returns."""
        done = self.completed(stage, settings)
        if done is not None:
            return done
        rows = build()
        return (self.write_text if fmt == "text" else self.write_parquet)(stage, rows, settings)

    def completed_stages(self, prefix: str = "", settings: str | None = None) -> dict[str, str]:
        """Every completed stage whose name starts with ``prefix``: name -> attempt folder.

        With ``settings``, only attempts made with the same ones count.
        """
        root = self._path(self.root)
        if not self._fs.exists(root):
            return {}
        found = {}
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                done = self.completed(name, settings)
                if done is not None:
                    found[name] = done
        return found
