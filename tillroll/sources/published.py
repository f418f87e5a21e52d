"""Publishing tables atomically as Parquet folders with a commit log.

Plain Parquet has no transactions: overwriting a folder deletes the old files
before the new ones exist, so a failed job leaves a table empty or partial,
and three tables can never change together. Publishing avoids both:

1. each table version is written to a new folder of its own,
   ``<root>/<table>/<version>-<unique id>``, which no reader looks at yet
   and no later write reuses;
2. once every folder of the set is complete, one small commit file is renamed into
   ``<root>/_commits``. It names the current version of every table under ``root``,
   so the set switches at once or not at all, and readers open the newest file only.

Several writers may publish at the same time. A commit's number is one above those its
writer saw, and its name is unique, so writers never touch each other's files. Two
commits of one number count together, the later name first. A writer whose commit
was passed over, or that passed over another, commits again on top of both.

Nothing is ever overwritten or deleted: publishing a version that is already current
changes nothing, and superseded folders stay until their owner removes them.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def new_version_path(root: str, table: str, version: str) -> str:
    """A folder for one write of ``table`` as ``version`` that no write has used."""
    return _path(root, table, f"{version}-{uuid.uuid4().hex}")


class CommitLog:
    """The commit files under one root: ``<number>-<unique id>``, each with all current tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop
        self._location, self._utils = hadoop.fs.Path, spark._jvm.org.apache.commons.io.IOUtils
        self.folder = _path(root, COMMITS)
        self._files = self._location(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """All commits, oldest first."""
        folder = self._location(self.folder)
        found = self._files.listStatus(folder) if self._files.exists(folder) else []
        return sorted(n for n in (f.getPath().getName() for f in found) if not n.startswith((".", "_")))

    def read(self, name: str) -> dict:
        """``tables`` (``table -> [commit, version, rows, folder]``) and the commits that were ``seen``."""
        stream = self._files.open(self._location(_path(self.folder, name)))
        try:
            return json.loads(self._utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, name: str, content: dict) -> None:
        """Make commit ``name`` visible, whole, by a rename."""
        hidden = self._location(_path(self.folder, f".{name}"))
        stream = self._files.create(hidden, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if not self._files.rename(hidden, self._location(_path(self.folder, name))):
            raise OSError(f"commit {name} could not be written to {self.folder}")

    def tables(self, names: list[str]) -> dict[str, list]:
        """The newest entry of each table in the commits ``names``."""
        found: dict[str, list] = {}
        for name in names:
            for table, entry in self.read(name)["tables"].items():
                found[table] = max(found.get(table, entry), entry)
        return found

    def add(self, tables: dict[str, tuple[str, int, str]]) -> None:
        """Make ``tables`` (``table -> (version, rows, folder)``) current together."""
        names = self.names()
        latest = newest(names)
        while True:
            number = int(names[-1].split("-")[0]) + 1 if names else 1
            own = f"{number:012d}-{uuid.uuid4().hex}"
            entries = {t: [own, *entry] for t, entry in tables.items()}
            self.write(own, {"tables": self.tables(latest) | entries, "seen": latest})
            missed = [n for n in self.names() if n not in names and n != own and n.split("-")[0] != own.split("-")[0]
                      and own not in self.read(n)["seen"]]
            if not missed:
                return
            names = self.names()
            latest = sorted({*newest(names), *missed, own})


def newest(names: list[str]) -> list[str]:
    """The commits of the highest number."""
    return [n for n in names if n.split("-")[0] == names[-1].split("-")[0]]


def current_versions(spark: SparkSession, root: str) -> dict[str, tuple[str, int, str]]:
    """``table -> (version, rows, folder)`` as last published."""
    log = CommitLog(spark, root)
    return {table: tuple(entry[1:]) for table, entry in log.tables(newest(log.names())).items()}


def read_current(spark: SparkSession, root: str, table: str,
                 versions: dict[str, tuple[str, int, str]] | None = None) -> DataFrame:
    """The published rows of ``table`` (``versions`` from :func:`current_versions`)."""
    versions = current_versions(spark, root) if versions is None else versions
    if table not in versions:
        raise LookupError(f"no published version of {table} under {root}")
    return spark.read.parquet(versions[table][2])


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            version: str) -> dict[str, int]:
    """Write ``tables`` as ``version`` and make them current together.

    Returns ``table -> rows`` as written. The tables are written by
    concurrent Spark jobs, so small tables share the cluster instead of
    queueing. Tables whose current version is already ``version`` are left
    as they are, so publishing the same version again changes nothing.
    """
    current = current_versions(spark, root)
    pending = {n: df for n, df in tables.items() if current.get(n, (None,))[0] != version}
    rows = {n: current[n][1] for n in tables if n not in pending}
    paths = {n: current[n][2] for n in tables if n not in pending}
    if not pending:
        return rows

    def write(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, df = item
        path = new_version_path(root, name, version)
        df.write.mode("errorifexists").parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=min(len(pending), 8)) as pool:
        for name, path, count in pool.map(write, pending.items()):
            rows[name], paths[name] = count, path
    CommitLog(spark, root).add({name: (version, rows[name], paths[name]) for name in pending})
    return rows
