"""Dated Parquet snapshots of the state tables, published together.

Layout under a root folder (any Hadoop file system)::

    <root>/as_of=<date>/run=<run id>/<table>/      staged Parquet, one folder per run
    <root>/_published/<date>/<seq>-<run id>        publication markers

A run writes every table into its own new run folder, so no file a run reads
is ever overwritten. Publishing creates one small marker file naming the run
(written under a temporary name, then renamed, which is atomic on HDFS and
local file systems), so all tables of a run become current at once. The
current snapshot of a date is the run named by its newest marker; a snapshot
of the same date is replaced as a whole by publishing a newer run.
"""

from __future__ import annotations

import time
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


class HadoopPaths:
    """The few file-system calls snapshots need, through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path = self._path(p)
        return bool(self._fs(path).exists(path))

    def versions(self, files: list[str]) -> list[str]:
        """Each file with its size and time of change."""
        found = []
        for name in files:
            path = self._path(self._jvm.java.net.URI(name))
            status = self._fs(path).getFileStatus(path)
            found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
        return found

    def list_names(self, p: str) -> list[str]:
        path = self._path(p)
        fs = self._fs(path)
        if not fs.exists(path):
            return []
        names = (str(s.getPath().getName()) for s in fs.listStatus(path))
        return sorted(n for n in names if not n.startswith("."))

    def write_text(self, p: str, text: str) -> None:
        """Create ``p`` holding ``text``; it appears complete or not at all."""
        final = self._path(p)
        fs = self._fs(final)
        tmp = self._path(f"{p}.tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            fs.delete(tmp, False)
            raise OSError(f"could not publish {p}")

    def read_text(self, p: str) -> str:
        path = self._path(p)
        fs = self._fs(path)
        stream = fs.open(path)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopPaths(spark)

    @staticmethod
    def new_run_id() -> str:
        """Run ids sort by start time, so the newest attempt is the last one."""
        return f"{time.time_ns():020d}{uuid.uuid4().hex[:6]}"

    def run_dir(self, as_of: date, run_id: str) -> str:
        return f"{self.root}/as_of={as_of.isoformat()}/run={run_id}"

    def table_path(self, as_of: date, run_id: str, table: str) -> str:
        return f"{self.run_dir(as_of, run_id)}/{table}"

    def is_complete(self, as_of: date, run_id: str, table: str) -> bool:
        return self.fs.exists(f"{self.table_path(as_of, run_id, table)}/{SUCCESS}")

    def stage(self, df: DataFrame, as_of: date, run_id: str, table: str) -> str:
        """Write one table of a run; fails rather than replace an existing folder."""
        path = self.table_path(as_of, run_id, table)
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_staged(self, as_of: date, run_id: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(as_of, run_id, table))

    def staged_runs(self, as_of: date) -> list[str]:
        names = self.fs.list_names(f"{self.root}/as_of={as_of.isoformat()}")
        return [n.removeprefix("run=") for n in names if n.startswith("run=")]

    def publish(self, as_of: date, run_id: str, tables) -> None:
        """Make ``run_id`` the current snapshot of ``as_of``; every table must be staged."""
        for table in tables:
            if not self.is_complete(as_of, run_id, table):
                raise RuntimeError(f"run {run_id} has no complete {table} snapshot for {as_of}")
        seq = f"{time.time_ns():020d}"
        self.fs.write_text(f"{self.root}/_published/{as_of.isoformat()}/{seq}-{run_id}", ",".join(tables))

    def published_run(self, as_of: date) -> str | None:
        markers = [n for n in self.fs.list_names(f"{self.root}/_published/{as_of.isoformat()}") if ".tmp-" not in n]
        if not markers:
            return None
        return markers[-1].split("-", 1)[1]

    def published_dates(self) -> list[date]:
        return [date.fromisoformat(n) for n in self.fs.list_names(f"{self.root}/_published")]

    def read(self, table: str, as_of: date | None = None) -> DataFrame:
        """The published snapshot of ``table`` for ``as_of`` (default: the latest date)."""
        if as_of is None:
            dates = self.published_dates()
            if not dates:
                raise LookupError(f"nothing published under {self.root}")
            as_of = dates[-1]
        run_id = self.published_run(as_of)
        if run_id is None:
            raise LookupError(f"no snapshot published for {as_of} under {self.root}")
        return self.read_staged(as_of, run_id, table)
