"""Layer tables as Parquet folders under one root.

Every write, of whatever kind, goes to a new folder with a name of its own, and a folder
counts only once Spark has marked it complete (``_SUCCESS``).  A write that stops midway
therefore leaves the table as it was, and running it again needs no repair.

A table is a series of versions.  Publishing starts a new version, which replaces rows and
schema; appending adds a folder to the current one, and a column that a later folder adds
reads as null in older rows.  Replacing writes a folder that stands for some older ones, which
do not count from then on; the others stay untouched.  A plan may read a table and publish its
replacement.  One writer at a time is assumed per table.

A write can name the loads (delivered file and load time) that it holds.  They are kept beside
its folder and count with it, so a table always knows what it has, however a run ended.

File-system calls go through Hadoop's FileSystem API, so any store Spark can read (HDFS,
object stores, local disk) works.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What identifies a load: the delivered file and the time at which it was loaded.
LOAD = ("source_file_path", "ingestion_ts")
_LOADS, _REPLACES = "-loads", "-replaces"


class Tables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _file_system(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _found(self, pattern: str) -> list:
        """Paths below the root that fit a pattern."""
        return [s.getPath() for s in self._file_system().globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")) or []]

    def _versions(self, name: str) -> dict[str, list[str]]:
        """Complete folders of each version; version names sort by age."""
        versions = defaultdict(list)
        for mark in self._found(f"{name}/v*/*/_SUCCESS"):
            folder = mark.getParent()
            if not folder.getName().endswith(_LOADS):
                versions[folder.getParent().getName()].append(folder.getName())
        return versions

    def _current(self, name: str) -> tuple[str | None, list[str]]:
        """The current version and its complete folders without those that others replace."""
        versions = self._versions(name)
        if not versions:
            return None, []
        version = max(versions)
        folders = set(versions[version])
        replaced: set[str] = set()
        for note in self._found(f"{name}/{version}/*{_REPLACES}"):
            if note.getName().removesuffix(_REPLACES) in folders:
                stream = self._file_system().open(note)
                replaced.update(bytes(stream.readAllBytes()).decode().split())
                stream.close()
        return version, sorted(folders - replaced)

    def _write(self, df: DataFrame, name: str, version: str, loads: DataFrame | None = None, replaces: Sequence[str] = ()) -> None:
        folder = f"{self.location(name)}/{version}/{uuid.uuid4().hex}"
        self._written.add(folder)
        if loads is not None:
            loads.select(*LOAD).distinct().coalesce(1).write.parquet(folder + _LOADS)
        if replaces:
            out = self._file_system().create(self.spark._jvm.org.apache.hadoop.fs.Path(folder + _REPLACES))
            out.write(bytearray("\n".join(replaces).encode()))
            out.close()
        df.write.parquet(folder)

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def folders(self, name: str) -> list[str]:
        """Names of the complete folders that make up the current version."""
        return self._current(name)[1]

    def sizes(self, name: str) -> dict[str, int]:
        """Bytes of each complete folder of the current version."""
        version, current = self._current(name)
        path, files = self.spark._jvm.org.apache.hadoop.fs.Path, self._file_system()
        return {folder: files.getContentSummary(path(f"{self.location(name)}/{version}/{folder}")).getLength() for folder in current}

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """The complete rows of the current version, or those of some of its ``folders``."""
        version, current = self._current(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.location(name)}")
        paths = [f"{self.location(name)}/{version}/{folder}" for folder in folders or current]
        return self.spark.read.option("mergeSchema", str(len(paths) > 1).lower()).parquet(*paths)

    def pattern(self, name: str) -> str:
        """One path that matches the folders of the current version, for use in SQL."""
        version, current = self._current(name)
        return f"{self.location(name)}/{version}/{{{','.join(current)}}}"

    def loads(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """The loads that the current version, or some of its ``folders``, were written with, and in which ``folder``."""
        version, current = self._current(name)
        noted = {mark.getParent().getName().removesuffix(_LOADS) for mark in self._found(f"{name}/{version}/*{_LOADS}/_SUCCESS")}
        paths = [f"{self.location(name)}/{version}/{folder}{_LOADS}" for folder in folders or current if folder in noted]
        schema = f"{LOAD[0]} string, {LOAD[1]} timestamp"
        if not paths:
            return self.spark.createDataFrame([], schema + ", folder string")
        folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
        return self.spark.read.schema(schema).parquet(*paths).withColumn("folder", F.regexp_replace(folder, f"{_LOADS}$", ""))

    def append(self, df: DataFrame, name: str, loads: DataFrame | None = None) -> None:
        """Add rows, all or none; new columns widen the table."""
        self._write(df, name, max(self._versions(name), default="v00000000"), loads)

    def replace(self, df: DataFrame, name: str, folders: Sequence[str], loads: DataFrame | None = None) -> None:
        """Put ``df`` in the place of some of the table's ``folders``; all others stay as they are."""
        self._write(df, name, self._current(name)[0], self.loads(name, folders) if loads is None else loads, folders)

    def publish(self, df: DataFrame, name: str, tag: str | None = None, loads: DataFrame | None = None) -> DataFrame:
        """Replace the table's rows and schema by ``df``; returns the table read back.

        ``tag`` names what the version was made from, so that :meth:`has_tag` can tell whether
        that has been applied: the two become visible together.
        """
        number = max((int(v[1:9]) for v in self._versions(name)), default=0) + 1
        self._write(df, name, f"v{number:08d}-{tag or uuid.uuid4().hex}", loads)
        return self.read(name)

    def has_tag(self, name: str, tag: str) -> bool:
        return any(v[10:] == tag for v in self._versions(name))

    def remove_outdated(self, name: str) -> list[str]:
        """Remove folders that do not count any more, as far as this object wrote them.

        Returns the others: outdated folders of earlier runs, whose removal is left to the caller.
        """
        version, current = self._current(name)
        live = {f"{version}/{folder}{end}" for folder in current for end in ("", _LOADS, _REPLACES)}
        left = []
        for path in self._found(f"{name}/v*/*"):
            place = f"{path.getParent().getName()}/{path.getName()}"
            if place in live:
                continue
            if f"{self.location(name)}/{place}".removesuffix(_LOADS).removesuffix(_REPLACES) in self._written:
                self._file_system().delete(path, True)
            else:
                left.append(path.toString())
        return left
