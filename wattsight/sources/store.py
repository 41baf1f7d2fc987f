"""A partitioned Parquet table that several jobs may write at once, with a feed of the readings that are new to it.

Data files are never changed. Each write puts its rows into a folder of its own
and then adds a commit: a small file that names the folders the table consists
of from then on, and those whose readings the table did not hold before. A commit
file is renamed into place, which fails if another job took its number first, so
readers see all of a write or none. What a stopped run leaves behind is never
named by a commit.

A job that finds its number taken looks at what came in between. It keeps that,
and starts over only if this concerns the same readings.

The file system must refuse to rename a file onto an existing one, as HDFS does.
Jobs of one driver also take turns, which makes local folders safe for them.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattsight.session import written

#: Commit files, as a stream of them is read.
COMMIT = "live array<string>, new array<string>"
_turn = threading.Lock()


@dataclass(frozen=True)
class Version:
    """The state of a table after a commit: its number, and the folders that hold its rows."""

    number: int
    live: frozenset[str]


@dataclass(frozen=True)
class VersionedTable:
    """A table below ``root``, partitioned by ``date`` and ``fault_type``, with at most one row for each ``reading_id`` once merged."""

    spark: SparkSession
    root: str
    schema: StructType

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root.rstrip("/"), *parts]))

    def _conf(self):
        return self.spark._jsparkSession.sessionState().newHadoopConf()

    def version(self) -> Version:
        """The newest version; number 0 and no folders before the first commit."""
        folder = self._path("commits")
        fs = folder.getFileSystem(self._conf())
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n.split(".")[0]) for n in names if n.endswith(".json") and not n.startswith("_")]
        if not numbers:
            return Version(0, frozenset())
        commit = self.spark.read.text(f"{self.root}/commits/{max(numbers):010}.json", wholetext=True).first()[0]
        return Version(max(numbers), frozenset(json.loads(commit)["live"]))

    def rows(self, folders) -> DataFrame:
        """The rows in some folders, with the table's columns."""
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*(f"{self.root}/data/{f}" for f in sorted(folders))).select(*self.schema.names)

    def read(self) -> DataFrame:
        """The table as of its newest version."""
        return self.rows(self.version().live)

    def written(self, rows: DataFrame) -> set[str]:
        """Write rows, with a column ``first`` for those new to the table, into fresh folders and name these. They take effect with a commit."""
        name = f"commit={uuid.uuid4().hex}"
        layout = ["first", "date", "fault_type"]
        rows.select("first", *self.schema.names).hint("rebalance", *layout).write.partitionBy(*layout).parquet(f"{self.root}/data/{name}")
        pattern = self._path("data", name, "first=*", "date=*", "fault_type=*")
        found = pattern.getFileSystem(self._conf()).globStatus(pattern)
        return {(path := f.getPath().toString())[path.index(name) :] for f in found}

    def _take(self, number: int, live: set[str], new: set[str]) -> bool:
        """Put the commit file in place, unless its number is taken."""
        jvm = self.spark.sparkContext._jvm
        target, draft = self._path("commits", f"{number:010}.json"), self._path("commits", f"_{uuid.uuid4().hex}")
        fs = target.getFileSystem(self._conf())
        stream = fs.create(draft, True)
        stream.write(json.dumps({"live": sorted(live), "new": sorted(new)}).encode())
        stream.close()
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
        options[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").NONE
        with _turn:
            if not fs.exists(target):
                try:
                    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf()).rename(draft, target, options)
                    return True
                except Exception as error:
                    if "FileAlreadyExists" not in str(error):
                        raise
        fs.delete(draft, False)
        return False

    def commit(self, change: Callable[[Version], tuple[set[str], set[str]]], readings: DataFrame | None = None) -> None:
        """Apply ``change``, which names the folders to leave out and to add for a version, to the newest version.

        If other commits came first and hold any of ``readings``, or replaced
        a folder that this change leaves out, it is made again from what they left.
        """
        while True:
            before = now = self.version()
            gone, added = change(before)
            if not gone and not added:
                return
            new = {f for f in added if "/first=true/" in f}
            while not self._take(now.number + 1, (now.live - gone) | added, new):
                now = self.version()
                between = now.live - before.live
                if gone - now.live:
                    break
                if readings is not None and between and not self.rows(between).join(readings, "reading_id", "left_semi").isEmpty():
                    break
            else:
                return

    def commits(self) -> DataFrame:
        """A stream of the table's commits."""
        folder = self._path("commits")
        folder.getFileSystem(self._conf()).mkdirs(folder)
        return self.spark.readStream.schema(COMMIT).json(f"{self.root}/commits")

    def first_stored(self, commits: DataFrame) -> DataFrame:
        """The rows that some commits added for readings which the table did not hold before."""
        return self.rows([r[0] for r in commits.select(F.explode("new")).collect()])

    def add(self, rows: DataFrame) -> None:
        """Add rows as they are, whatever the table holds for their readings."""
        self.commit(lambda _: (set(), self.written(rows.withColumn("first", F.lit(True)))))

    def append_new(self, rows: DataFrame) -> None:
        """Add the rows whose ``reading_id`` the table doesn't hold on their date. Rows of one reading must agree in their date."""
        dates = [r[0] for r in rows.select("date").distinct().collect()]

        def change(version: Version) -> tuple[set[str], set[str]]:
            held = self.rows([f for f in version.live if any(f"/date={d}/" in f for d in dates)]).select("reading_id")
            return set(), self.written(rows.join(held, "reading_id", "left_anti").withColumn("first", F.lit(True)))

        self.commit(change, rows.select("reading_id"))

    def merge(self, rows: DataFrame) -> None:
        """Put each row in the place of what the table holds for its ``reading_id``, on whatever date; ``rows`` has each reading once.

        Only folders that hold such a reading are written anew. Rows that the
        table already holds as they are change nothing.
        """
        rows = rows.select(*self.schema.names)

        def change(version: Version) -> tuple[set[str], set[str]]:
            if not version.live:
                return set(), self.written(rows.withColumn("first", F.lit(True)))
            stored = self.rows(version.live)
            changed = written(written(rows, "merged-readings").exceptAll(stored), "changed-readings")
            held = stored.withColumn("file", F.col("_metadata.file_path"))
            hit = written(held.join(changed.select("reading_id"), "reading_id", "left_semi").select("reading_id", "file"), "replaced-readings")
            folder = F.regexp_extract("file", "(commit=.*)/[^/]*$", 1)
            gone = {r[0] for r in hit.select(folder).distinct().collect()}
            kept = self.rows(gone).join(changed.select("reading_id"), "reading_id", "left_anti").withColumn("first", F.lit(False))
            known = hit.select("reading_id").distinct().withColumn("known", F.lit(True))
            placed = changed.join(known, "reading_id", "left").withColumn("first", F.col("known").isNull()).drop("known")
            return gone, self.written(placed.unionByName(kept))

        self.commit(change, rows.select("reading_id"))

    def compact(self, days: list, latest: list[str]) -> None:
        """Rewrite the partitions of ``days`` with one row for each reading, that with the greatest values of ``latest``.

        Partitions of other days stay as they are, and those left empty go. A day
        that is compact already is not written again.
        """

        def change(version: Version) -> tuple[set[str], set[str]]:
            folders = {f for f in version.live if any(f"/date={d}/" in f for d in days)}
            stored = self.rows(folders)
            partitions = {f.split("/", 2)[2] for f in folders}
            n, readings = stored.agg(F.count("*"), F.count_distinct("reading_id")).first()
            if n == readings and len(partitions) == len(folders):
                return set(), set()
            last = stored.groupBy("reading_id").agg(F.max_by(F.struct(*self.schema.names), F.struct(*latest)).alias("row")).select("row.*")
            return folders, self.written(last.withColumn("first", F.lit(False)))

        self.commit(change)
