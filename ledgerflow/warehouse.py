"""A warehouse of Parquet tables published whole or not at all.

Each table lives under ``<root>/<table>/`` as numbered versions
``v=000001``, ``v=000002``...  A load writes a fresh version, validates the
written rows with complete Spark jobs, and only then creates a
``_PUBLISHED`` marker; readers take the newest marked version.  A failed
load therefore leaves the previous version readable, and nothing already
published is ever modified.  One writer per table is assumed.

A version may carry over folders of the one before it, so that an append
writes new rows only, and a load only those parts of a table that it changes.
The file ``_PARTS`` of such a version lists all folders that hold its rows.

A warehouse may be seeded from a folder of ``<table>.parquet`` files: a
table with no published version reads from its seed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import fits_broadcast, maybe_broadcast
from ledgerflow.schemas import TABLE_DDL
from ledgerflow.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

MARKER = "_PUBLISHED"
PARTS = "_PARTS"
PART = "part"
# An append to a table in this many folders writes it anew as one.
MOST_FOLDERS = 200
# Hidden column with the order of a record version: load time present, load time, staging id, position.
VERSION = "_version"
VERSION_DDL = "struct<has_ts:boolean,ts:timestamp_ntz,sid:bigint,pos:int>"


class PublishError(RuntimeError):
    """A candidate table failed validation; ``violations`` maps rule to row count."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        super().__init__(f"{table} not published; violations per rule: {violations}")


@dataclass(frozen=True)
class Rule:
    """A named row-level rule: ``violation`` is true for a bad row."""
    name: str
    violation: Column


def not_null_rules(columns: list[str]) -> list[Rule]:
    return [Rule(f"not_null:{c}", F.col(c).isNull()) for c in columns]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir.rstrip("/") if seed_dir else None

    # -- file system -----------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _versions(self, table: str) -> list[tuple[int, bool]]:
        p, fs = self._fs(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                n = int(name[2:])
                out.append((n, self._exists(f"{self.root}/{table}/{name}/{MARKER}")))
        return sorted(out)

    def _version_path(self, table: str, n: int) -> str:
        return f"{self.root}/{table}/v={n:06d}"

    # -- reading ---------------------------------------------------------
    def folders(self, table: str) -> list[str]:
        """The folders with the newest published version's rows, relative to the table's own; none if unpublished."""
        published = [n for n, ok in self._versions(table) if ok]
        if not published:
            return []
        path = self._version_path(table, published[-1])
        p, fs = self._fs(f"{path}/{PARTS}")
        if not fs.exists(p):
            return [path.rsplit("/", 1)[1]]
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
        finally:
            stream.close()

    def _read_folders(self, table: str, folders: list[str], ddl: str | None) -> DataFrame:
        if not folders and ddl:
            return self.spark.createDataFrame([], ddl)
        reader = self.spark.read.schema(ddl) if ddl else self.spark.read
        return reader.parquet(*[f"{self.root}/{table}/{folder}" for folder in folders])

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """The rows of some of the table's :meth:`folders`."""
        return self._read_folders(table, folders, TABLE_DDL.get(table))

    def has_seed(self, table: str) -> bool:
        return self.seed_dir is not None and self._exists(table_path(self.seed_dir, table))

    def exists(self, table: str) -> bool:
        return bool(self.folders(table)) or self.has_seed(table)

    def read(self, table: str) -> DataFrame:
        folders = self.folders(table)
        if not folders and self.has_seed(table):
            return read_table(self.spark, self.seed_dir, table)
        if not folders and table not in TABLE_DDL:
            raise FileNotFoundError(f"table {table} has no published version and no seed")
        return self._read_folders(table, folders, TABLE_DDL.get(table))

    def read_versioned(self, table: str, folders: list[str] | None = None) -> DataFrame:
        """The table, or some of its folders, with the hidden version column (NULL where never recorded)."""
        folders = self.folders(table) if folders is None else folders
        if not self.folders(table) and self.has_seed(table):
            return self.read(table).withColumn(VERSION, F.lit(None).cast(VERSION_DDL))
        return self._read_folders(table, folders, f"{TABLE_DDL[table]}, {VERSION} {VERSION_DDL}")

    def land(self, table: str, rows: DataFrame) -> str:
        """Append rows to the table's landing folder, the append-only log streams follow."""
        path = f"{self.root}/_landing/{table}"
        rows.write.mode("append").parquet(path)
        return path

    def landing_path(self, table: str) -> str:
        return f"{self.root}/_landing/{table}"

    # -- publishing ------------------------------------------------------
    def publish(self, table: str, candidate: DataFrame, rules: list[Rule] = (),
                unique_keys: list[list[str]] | None = None,
                checks: dict[str, Callable[[DataFrame], int]] | None = None,
                part: Column | None = None, carried: list[str] = (), in_place: DataFrame | None = None) -> DataFrame:
        """Write ``candidate`` as a new version, validate it, then mark it published.

        Rules run as complete jobs over the written rows, so an action cannot
        be optimised away and the candidate is computed only once.  On a
        violation the unpublished version this call wrote is removed and
        :class:`PublishError` reports counts per rule.

        With ``part``, each of its values gets a folder of its own.  The
        folders in ``carried``, from the version before, belong to the new one
        too; they were checked when they were written.  The rows ``in_place``
        are added to the candidate's; as they were read from folders by
        ``part``, they are written without being shuffled.
        """
        versions = self._versions(table)
        n = (versions[-1][0] + 1) if versions else 1
        path = self._version_path(table, n)
        if part is None:
            candidate.write.mode("errorifexists").parquet(path)
        else:
            # Rows of a part come together in few files, and a large part is still written by many tasks.
            together = candidate.withColumn(PART, part).hint("rebalance", F.col(PART))
            if in_place is not None:
                together = together.unionByName(in_place.withColumn(PART, part))
            together.write.mode("errorifexists").partitionBy(PART).parquet(path)
        written = self.spark.read.schema(candidate.schema).parquet(path)
        violations = self._violations(written, rules, unique_keys, checks)
        p, fs = self._fs(path)
        if violations:
            fs.delete(p, True)
            raise PublishError(table, violations)
        if part is not None or carried:
            own = [p.getName()] if part is None else [
                f"{p.getName()}/{st.getPath().getName()}" for st in fs.listStatus(p) if st.isDirectory()]
            # A table without rows still has a folder, or it would count as unpublished.
            own = own if own or carried else [p.getName()]
            out = fs.create(self._fs(f"{path}/{PARTS}")[0], False)
            out.write(bytearray("\n".join([*carried, *own]), "utf-8"))
            out.close()
        fs.create(self._fs(f"{path}/{MARKER}")[0], False).close()
        log.info("published %s version %d", table, n)
        return self.read(table)

    def check(self, table: str, candidate: DataFrame, rules: list[Rule] = (), unique_keys: list[list[str]] | None = None,
              checks: dict[str, Callable[[DataFrame], int]] | None = None) -> None:
        """Raise :class:`PublishError` if ``candidate`` breaks a rule; nothing is written."""
        if violations := self._violations(candidate, rules, unique_keys, checks):
            raise PublishError(table, violations)

    @staticmethod
    def _violations(df: DataFrame, rules, unique_keys, checks=None) -> dict[str, int]:
        counts: dict[str, int] = {}
        if rules:
            row = df.agg(*[F.count_if(r.violation).alias(f"r{i}") for i, r in enumerate(rules)]).first()
            counts.update({r.name: int(row[f"r{i}"]) for i, r in enumerate(rules)})
        for keys in unique_keys or []:
            dup = df.groupBy(*keys).count().filter(F.col("count") > 1).count()
            counts[f"unique:{','.join(keys)}"] = int(dup)
        counts.update({name: int(check(df)) for name, check in (checks or {}).items()})
        return {k: v for k, v in counts.items() if v}

    def append(self, table: str, rows: DataFrame, unique_keys: list[list[str]] | None = None, part: Column | None = None) -> DataFrame:
        """Publish the current rows plus ``rows``, which alone are written and checked, in a folder for each ``part``."""
        current = self.read(table)
        rows = rows.select(*current.columns)
        folders = self.folders(table)
        if not 0 < len(folders) < MOST_FOLDERS:
            return self.publish(table, current.unionByName(rows), unique_keys=unique_keys, part=part)

        def stored_already(keys: list[str]) -> Callable[[DataFrame], int]:
            return lambda new: current.join(maybe_broadcast(new.select(*keys), fits_broadcast(new)), keys, "left_semi").count()

        checks = {f"stored:{','.join(keys)}": stored_already(keys) for keys in unique_keys or []}
        return self.publish(table, rows, unique_keys=unique_keys, checks=checks, part=part, carried=folders)

    def append_batch(self, table: str, rows: DataFrame, batch: str) -> DataFrame:
        """Add the rows of one stream batch, in a folder of their own.

        ``batch`` is ``<stream>-<number>``.  A batch that a stopped stream
        repeats is there already and changes nothing.
        """
        folders = self.folders(table)
        if not folders:
            self.publish(table, rows.limit(0))
            folders = self.folders(table)
        if any(folder.endswith(f"/{PART}={batch}") for folder in folders):
            return self.read(table)
        if len(folders) >= MOST_FOLDERS:
            # The last batch of each stream can still be repeated, so it keeps its folder.
            last = {folder.rsplit("-", 1)[0].rsplit("=", 1)[1]: folder for folder in folders if f"/{PART}=" in folder}
            old = [folder for folder in folders if folder not in last.values()]
            self.publish(table, self.read_folders(table, old), carried=list(last.values()))
            folders = self.folders(table)
        return self.publish(table, rows, part=F.lit(batch), carried=folders)
