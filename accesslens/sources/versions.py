"""Stored tables that change together, from one whole version to the next.

A store is a folder of data files and a log. Every change writes new files
beside the old ones, and then one log entry that lists the files of all tables
in the new version. That entry appears in a single step, so a reader sees the
version before or the version after, and a change that fails leaves the last
version as it was. Earlier versions stay readable.

Tables are cut into buckets by their keys. A change rewrites only the buckets
that its rows fall into; the new version shares all others with the one before.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"
BUCKETS = 64


@dataclass(frozen=True)
class Change:
    """New rows of a table. They replace all stored rows with the same keys (NULL equal to NULL), or ``whole`` tables."""

    table: str
    rows: DataFrame
    keys: list[str]
    whole: bool = False


def not_replaced(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The ``old`` rows whose keys no ``new`` row has, however often a key comes (NULL equal to NULL).

    Stored keys can take many times their file size in memory, so they are
    sorted and merged rather than copied whole to every task.
    """
    new_keys = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).hint("merge")
    return old.join(new_keys, [old[k].eqNullSafe(new_keys[f"_new_{k}"]) for k in keys], "left_anti")


class VersionedStore:
    """``keep``: of the versions that this object makes, only so many stay readable; by default all do."""

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.spark, self.path, self.keep = spark, path.rstrip("/"), keep
        self._own: dict[int, set[str]] = {}  # folders that this object wrote, by version
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._file(self.path).getFileSystem(self._conf)

    def _file(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join(parts))

    def versions(self) -> list[int]:
        """The numbers of all versions, oldest first."""
        log = self._file(self.path, "log")
        names = [f.getPath().getName() for f in self._fs.listStatus(log)] if self._fs.exists(log) else []
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def entry(self, version: int | None = None) -> dict:
        """The log entry of a version, by default the latest; of an empty store an empty one."""
        version = version or max(self.versions(), default=0)
        if not version:
            return {"version": 0, "tables": {}, "loads": [], "batch": None}
        stream = self._fs.open(self._file(self.path, "log", f"{version:012}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, table: str, version: int | None = None, schema: str | StructType | None = None) -> DataFrame:
        """A table as it was in a version; ``schema`` is that of a table that was never stored."""
        stored = self.entry(version)["tables"].get(table)
        if stored is None:
            if schema is None:
                raise FileNotFoundError(f"{self.path} has no table {table}")
            return self.spark.createDataFrame([], schema)
        return self._read(stored, stored["folders"].values())

    def _read(self, stored: dict, folders) -> DataFrame:
        schema, folders = StructType.fromJson(stored["schema"]), [f"{self.path}/{f}" for f in folders]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def has_load(self, load: str) -> bool:
        return load in self.entry()["loads"]

    def update(self, changes: list[Change], load: str | None = None, batch: int | None = None) -> int:
        """Makes one new version with all ``changes`` and returns its number.

        A ``load`` that is already stored, or a ``batch`` no later than the
        last stored one, changes nothing. Two writers can't make the same
        version: the later one fails and may try again.
        """
        entry = self.entry()
        if load in entry["loads"] or batch is not None and entry["batch"] is not None and batch <= entry["batch"]:
            return entry["version"]
        version, folder = entry["version"] + 1, f"data/{entry['version'] + 1:012}-{uuid.uuid4().hex[:8]}"
        tables = dict(entry["tables"])
        for change in changes:
            tables[change.table] = self._written(change, tables.get(change.table), f"{folder}/{change.table}")
        loads = entry["loads"] + [load] * (load is not None)
        self._append({"version": version, "tables": tables, "loads": loads, "batch": entry["batch"] if batch is None else batch})
        self._own[version] = {f for t in tables.values() for f in t["folders"].values() if f.startswith(folder)}
        self._forget(version)
        return version

    def _forget(self, latest: int) -> None:
        """Deletes own versions before the last ``keep``, and the files that only they need."""
        old = [v for v in self._own if self.keep and v <= latest - self.keep]
        for version in old:
            self._fs.delete(self._file(self.path, "log", f"{version:012}.json"), False)
        used = {f for v in self.versions() for t in self.entry(v)["tables"].values() for f in t["folders"].values()} if old else set()
        for version in old:
            for folder in self._own[version] - used:
                self._fs.delete(self._file(self.path, folder), True)
            self._own[version] &= used
            if not self._own[version]:
                del self._own[version]

    def _written(self, change: Change, stored: dict | None, folder: str) -> dict:
        """Writes the buckets that a change touches and returns the table's new part of the log entry."""
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in change.keys]), F.lit(BUCKETS)).cast("int")
        arrived = f"{self.path}/{folder}-arrived"  # computed once, however often the merge reads it
        change.rows.withColumn(BUCKET, bucket).write.parquet(arrived)
        rows = self.spark.read.schema(StructType([*change.rows.schema.fields]).add(BUCKET, "integer")).parquet(arrived)
        touched = [str(r[0]) for r in rows.select(BUCKET).distinct().collect()]  # at most BUCKETS numbers
        folders = {} if stored is None or change.whole else dict(stored["folders"])
        before = [folders[b] for b in touched if b in folders]
        if before:
            rows = rows.unionByName(not_replaced(self._read(stored, before), rows, change.keys).withColumn(BUCKET, bucket))
        if touched:
            rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        folders |= {b: f"{folder}/{BUCKET}={b}" for b in touched}
        self._fs.delete(self._file(arrived), True)
        return {"schema": change.rows.schema.jsonValue(), "keys": change.keys, "folders": folders}

    def _append(self, entry: dict) -> None:
        """Adds a log entry in one step; fails if the version exists."""
        name, draft = f"{entry['version']:012}.json", self._file(self.path, f"draft-{uuid.uuid4().hex}")
        stream = self._fs.create(draft)
        stream.write(json.dumps(entry).encode())
        stream.close()
        self._fs.mkdirs(self._file(self.path, "log"))
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri() if draft.toUri().getScheme() else self._fs.getUri(), self._conf)
        never_replace = self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        never_replace[0] = self._jvm.org.apache.hadoop.fs.Options.Rename.NONE
        files.rename(draft, self._file(self.path, "log", name), never_replace)
