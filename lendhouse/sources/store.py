"""A warehouse folder with whole-or-nothing commits.

Every write goes to a new directory that no reader sees yet. A commit then
writes one small manifest naming the directories that make up the
warehouse state; readers and restarts only follow the newest manifest. A
crash between writes and commit therefore leaves the previous state intact,
and restarting redoes the uncommitted step into fresh directories without
deleting or overwriting anything.

Paths go through Hadoop's FileSystem API, so the same code runs against a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    ``spark.checkpoint.dir`` names a folder every executor can reach; it is
    read from the session and must be set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return f"{base.rstrip('/')}/lendhouse/{name}-{uuid.uuid4().hex[:12]}"


class WarehouseStore:
    """Tables of one warehouse folder, versioned by commit manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ manifests
    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def latest_commit(self) -> dict | None:
        path = self._Path(self._commit_dir())
        if not self._fs.exists(path):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(path)
                       if s.getPath().getName().endswith(".json"))
        if not names:
            return None
        return json.loads(self._read_text(f"{self._commit_dir()}/{names[-1]}"))

    def commit(self, manifest: dict) -> None:
        """Publishes ``manifest`` as the next state; fails if that sequence number exists."""
        seq = manifest["seq"]
        out = self._fs.create(self._Path(f"{self._commit_dir()}/{seq:08d}.json"), False)
        try:
            out.write(bytearray(json.dumps(manifest, indent=1, sort_keys=True).encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    # --------------------------------------------------------------- tables
    def new_dir(self, kind: str, name: str, seq: int) -> str:
        return f"{self.root}/{kind}/{name}/{seq:08d}-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, kind: str, name: str, seq: int, metrics: list | None = None) -> dict:
        """Writes ``df`` to a fresh directory and returns its manifest entry.

        ``metrics`` are aggregate columns observed while the rows are written (no
        extra pass); their values are returned under ``"metrics"``.
        """
        from pyspark.sql import Observation

        path = self.new_dir(kind, name, seq)
        entry = {"path": path, "schema": df.schema.json()}
        if metrics:
            obs = Observation(f"{kind}_{name}_{seq}")
            df.observe(obs, *[m.alias(f"m{i}") for i, m in enumerate(metrics)]) \
                .write.mode("errorifexists").parquet(path)
            values = obs.get
            return {**entry, "metrics": [values[f"m{i}"] for i in range(len(metrics))]}
        df.write.mode("errorifexists").parquet(path)
        return entry

    def read(self, entry: dict | list[dict] | None) -> DataFrame | None:
        """Reads one manifest entry, or the union of a list of entries (append-only tables)."""
        if entry is None:
            return None
        entries = entry if isinstance(entry, list) else [entry]
        if not entries:
            return None
        schema = T.StructType.fromJson(json.loads(entries[0]["schema"]))
        return self.spark.read.schema(schema).parquet(*[e["path"] for e in entries])
