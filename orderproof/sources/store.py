"""Stored tables that are replaced atomically, with a durable run log.

Each write of a table goes to a new version folder
``<root>/<table>/<run>-<attempt>``, so no folder ever holds rows of two
attempts. A version becomes visible only when its layer is committed: a
small JSON record ``<root>/_log/<run>/<layer>.json`` naming the version of
every table of the layer, created once and never modified. Readers resolve a
table through the log, so they never see a half-written table, and a
restarted run finds the layers it already completed and reuses them.

File-system calls go through the Hadoop FileSystem API of the session, so
the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class HadoopFiles:
    """Minimal file operations through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_once(self, path: str, text: str) -> None:
        """Create ``path`` with ``text``; the name appears only when complete.

        The text goes to a hidden temporary file that is then renamed, so a
        reader sees either no file or the whole record.
        """
        p, fs = self._path(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(
            p.getParent(), f"_tmp-{uuid.uuid4().hex}-{p.getName()}"
        )
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        # HDFS refuses to rename onto an existing name; local file systems
        # would replace it, so check first there.
        if fs.exists(p) or not fs.rename(tmp, p):
            fs.delete(tmp, False)
            raise FileExistsError(path)

    def describe_folder(self, path: str) -> str:
        """Path, size and modification time of everything in a folder, from one listing."""
        p, fs = self._path(path)
        listed = str(self._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(p)))
        return re.sub(r"access_time=\d+", "", listed)

    def list_names(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


@dataclass(frozen=True)
class Layer:
    """A named group of tables committed together."""

    name: str
    tables: tuple[str, ...]


# Tables of one layer written at the same time. Spark runs the jobs side by
# side, so small tables do not leave the cluster idle while one finishes.
PARALLEL_WRITES = 4


def run_concurrently(tasks: dict[str, object], workers: int = PARALLEL_WRITES) -> dict:
    """Call each zero-argument task from a small thread pool; results by name."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


class TableStore:
    """Versioned Parquet tables under ``root`` with a per-run commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)
        self.attempt = uuid.uuid4().hex[:12]

    def _log_path(self, run_id: str, layer: str) -> str:
        return f"{self.root}/_log/{run_id}/{layer}.json"

    def committed(self, run_id: str, layer: str) -> dict[str, str] | None:
        """Version paths of a committed layer of ``run_id``, or None."""
        path = self._log_path(run_id, layer)
        if not self.files.exists(path):
            return None
        return json.loads(self.files.read_text(path))["tables"]

    def write(self, name: str, df: DataFrame, run_id: str) -> str:
        """Write ``df`` as a new, not yet visible version of table ``name``."""
        path = f"{self.root}/{name}/{run_id}-{self.attempt}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return path

    def commit(self, run_id: str, layer: str, versions: dict[str, str]) -> None:
        """Make a layer's versions visible, durably and all at once."""
        record = {"run_id": run_id, "layer": layer, "tables": versions}
        self.files.write_text_once(self._log_path(run_id, layer), json.dumps(record))

    def read_version(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def write_layer(
        self, run_id: str, layer: str, frames: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write and commit a layer unless ``run_id`` already committed it.

        Returns the stored tables read back, which cuts the lineage to the
        frames that produced them.
        """
        versions = self.committed(run_id, layer)
        if versions is None:
            versions = run_concurrently(
                {
                    name: (lambda n=name, d=df: self.write(n, d, run_id))
                    for name, df in frames.items()
                }
            )
            try:
                self.commit(run_id, layer, versions)
            except FileExistsError:
                # Another attempt committed the same layer first; use its tables.
                versions = self.committed(run_id, layer)
        return {name: self.read_version(path) for name, path in versions.items()}

    def publish(self, tables: dict[str, str], keep_others: bool = False) -> None:
        """Make a finished run's tables the current ones, all at once.

        Each publication is a new numbered record, created whole or not at
        all; the highest number is current. Readers see the tables of one run,
        and with ``keep_others`` also the current tables that ``tables`` lacks.
        """
        while True:
            records = self._records()
            number = int(records[-1].removesuffix(".json")) + 1 if records else 0
            path = f"{self.root}/_current/{number:012d}.json"
            others = self._read_record(records[-1]) if keep_others and records else {}
            try:
                return self.files.write_text_once(path, json.dumps(others | tables))
            except FileExistsError:
                continue

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the current table ``name`` and read it back.

        The other current tables stay. Readers of the table before keep its
        files.
        """
        path = self.write(name, df, f"single-{uuid.uuid4().hex[:12]}")
        self.publish({name: path}, keep_others=True)
        return self.read_version(path)

    def replace_days(self, name: str, df: DataFrame, day: str) -> DataFrame:
        """Store the rows of each ``day`` of ``df`` in place of that day's in table ``name``.

        All other days stay as they are. The current record names the version
        that holds each day, so a version loses days to later ones without
        being written again. Returns the whole table.
        """
        version = f"{self.attempt}-{uuid.uuid4().hex[:12]}"
        df.withColumn("_version", F.lit(version)).write.parquet(f"{self.root}/{name}/{version}")
        days = self.read_version(f"{self.root}/{name}/{version}").select(day).distinct().collect()
        self.publish({f"{name}/{row[0]}": version for row in days}, keep_others=True)
        held = [
            (entry.removeprefix(f"{name}/"), version)
            for entry, version in self._current().items()
            if entry.startswith(f"{name}/")
        ]
        if not held:
            return self.read_version(f"{self.root}/{name}/{version}").drop("_version")
        paths = sorted({f"{self.root}/{name}/{version}" for _, version in held})
        current = self.spark.createDataFrame(held, "_day string, _version string")
        rows = self.spark.read.parquet(*paths).withColumn("_day", F.col(day).cast("string"))
        return rows.join(F.broadcast(current), ["_day", "_version"], "left_semi").drop("_day", "_version")

    def replace_parts(self, name: str, df: DataFrame, part: str) -> None:
        """Store the rows of each value of column ``part`` in place of those in table ``name``.

        Parts that ``df`` lacks stay as they are, and no part of them is read.
        """
        path = f"{self.root}/{name}/{self.attempt}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(part).parquet(path)
        parts = [n for n in self.files.list_names(path) if n.startswith(f"{part}=")]
        self.publish({f"{name}/{n}": f"{path}/{n}" for n in parts}, keep_others=True)

    def parts(self, name: str) -> dict[str, str]:
        """The folder of each current part of table ``name``, by ``column=value``."""
        start = f"{name}/"
        return {n.removeprefix(start): path for n, path in self._current().items() if n.startswith(start)}

    def _current(self) -> dict[str, str]:
        records = self._records()
        return self._read_record(records[-1]) if records else {}

    def _read_record(self, record: str) -> dict[str, str]:
        return json.loads(self.files.read_text(f"{self.root}/_current/{record}"))

    def _records(self) -> list[str]:
        return [n for n in self.files.list_names(f"{self.root}/_current") if n[0].isdigit()]

    def current_path(self, name: str) -> str:
        """Where table or file ``name`` of the run published last is."""
        return self._current()[name]

    def current(self, name: str) -> DataFrame:
        """Table ``name`` of the run published last."""
        return self.read_version(self.current_path(name))
