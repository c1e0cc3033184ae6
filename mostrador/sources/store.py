"""Versioned Parquet tables with all-or-nothing commits.

A table is a folder of immutable versions ``<root>/<name>/v000001/``, ...
A writer stages the new contents in a fresh ``_staging-<uuid>`` folder and
then renames it to the next version; readers use the highest committed
version.  A failed write leaves only an unreferenced staging folder, so a
table changes entirely or not at all.  One writer per table is assumed; a
concurrent commit of the same version makes the rename fail instead of
overwriting.

Large tables that change in a few recent months are kept by month.  A version
of such a table is a small list that names the folder of each month, so a commit
writes the months that changed and takes over all others as they are.

Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or any connector that supports atomic directory rename.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6,})$")
_MONTHS = "_months.json"


def month_of(date: Column | str) -> Column:
    """The month of a date as ``yyyy-MM``; empty without a date."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(""))


def months_in(rows: DataFrame, date: str = "date") -> list[str]:
    """The months that rows fall in; a calendar's worth at most."""
    return sorted(r[0] for r in rows.select(month_of(date)).distinct().collect())


def in_months(rows: DataFrame, months: list[str], date: str = "date") -> DataFrame:
    """Rows of the given months.  The span of all of them is a plain range of
    dates, which a Parquet scan can use to skip files."""
    dated = [month for month in months if month]
    span = F.col(date).between(F.lit(f"{min(dated)}-01").cast("date"), F.last_day(F.lit(f"{max(dated)}-01").cast("date"))) if dated else F.lit(False)
    return rows.filter((span | F.col(date).isNull() if "" in months else span) & month_of(date).isin(*months))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        path = self._Path(self._table_dir(name))
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                found.append(int(m.group(1)))
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def version_path(self, name: str, version: int) -> str:
        return f"{self._table_dir(name)}/v{version:06d}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The latest committed version; an empty table with ``schema`` (or
        None without one) when nothing was committed yet."""
        vs = self.versions(name)
        if not vs:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        listed = self._listed(name, vs[-1])
        return self._rows(listed) if listed else self.spark.read.parquet(self.version_path(name, vs[-1]))

    # ---- tables kept by month ----

    def _listed(self, name: str, version: int) -> dict | None:
        """Which folder holds each month of a version; None for a plain one."""
        path = self._Path(f"{self.version_path(name, version)}/{_MONTHS}")
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _rows(self, listed: dict, months: list[str] | None = None) -> DataFrame:
        """Rows of a version, or of some of its months only."""
        schema = T.StructType.fromJson(listed["schema"])
        folders = [folder for month, folder in sorted(listed["months"].items()) if folder and (months is None or month in months)]
        rows = self.spark.read.schema(schema).parquet(*folders) if folders else None
        rest = None if months is None else [month for month in months if month not in listed["months"]]
        if listed["base"] and rest != []:
            base = self.spark.read.parquet(listed["base"]).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            base = base.filter(~month_of(listed["date"]).isin(*listed["months"])) if rest is None else in_months(base, rest, listed["date"])
            rows = base if rows is None else rows.unionByName(base)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def read_months(self, name: str, months: list[str]) -> DataFrame | None:
        """Rows of the given months; None when the table isn't kept by month."""
        vs = self.versions(name)
        listed = self._listed(name, vs[-1]) if vs else None
        return self._rows(listed, months) if listed else None

    def replace_months(self, name: str, rows: DataFrame, months: list[str], base: str | None = None, date: str = "date") -> int:
        """Commit a version in which ``rows`` are all rows of ``months``.

        All other months stay in the files they are in.  For a table's first
        version by month those are the Parquet table ``base``, which must not
        change from then on, or else the plain version before it.
        """
        vs = self.versions(name)
        listed = self._listed(name, vs[-1]) if vs else None
        if listed is None:
            listed = {"base": self.version_path(name, vs[-1]) if vs else base, "months": {}, "date": date}
        folder = f"{self._table_dir(name)}/months/{uuid.uuid4().hex}"
        rows.withColumn("__month", month_of(date)).hint("rebalance", "__month").write.partitionBy("__month").parquet(folder)
        written = dict.fromkeys(months)  # a month without rows has no folder
        for status in self._fs.listStatus(self._Path(folder)):
            part = status.getPath().getName()
            if part.startswith("__month="):
                month = part.removeprefix("__month=")
                written["" if month == "__HIVE_DEFAULT_PARTITION__" else month] = f"{folder}/{part}"
        listed |= {"months": listed["months"] | written, "schema": rows.schema.jsonValue()}
        target = vs[-1] + 1 if vs else 1
        staging = f"{self._table_dir(name)}/_staging-{uuid.uuid4().hex}"
        stream = self._fs.create(self._Path(f"{staging}/{_MONTHS}"))
        stream.write(json.dumps(listed).encode())
        stream.close()
        self._publish(name, staging, target)
        return target

    def _publish(self, name: str, staging: str, version: int) -> None:
        if not self._fs.rename(self._Path(staging), self._Path(self.version_path(name, version))):
            raise RuntimeError(f"could not commit version {version} of {name}; another writer may have committed it")

    def table_names(self, prefix: str = "") -> list[str]:
        """Names of the tables in this store that start with ``prefix``."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(root) if st.isDirectory()]
        return sorted(n for n in names if n.startswith(prefix) and not n.startswith("_"))

    def latest_paths(self, prefix: str) -> list[str]:
        """Latest committed version folder of every table starting with ``prefix``."""
        out = []
        for name in self.table_names(prefix):
            vs = self.versions(name)
            if vs:
                out.append(self.version_path(name, vs[-1]))
        return out

    def all_version_paths(self, name: str) -> list[str]:
        """Every committed version folder of a table kept as a log."""
        return [self.version_path(name, v) for v in self.versions(name)]

    def commit_partitions(self, prefix: str, df: DataFrame, column: str, version: int) -> list[str]:
        """Write ``df`` once, partitioned by ``column``, and commit each
        partition as ``version`` of the table ``prefix + value``.  Tables that
        already have that version are left alone (a replayed batch).
        Returns the names of the tables committed now."""
        staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(column).parquet(staging)
        committed = []
        base = self._Path(staging)
        for status in self._fs.listStatus(base):
            part = status.getPath().getName()
            if not status.isDirectory() or not part.startswith(f"{column}="):
                continue
            name = prefix + part.split("=", 1)[1]
            if version in self.versions(name):
                continue
            self._fs.mkdirs(self._Path(self._table_dir(name)))
            if not self._fs.rename(status.getPath(), self._Path(self.version_path(name, version))):
                raise RuntimeError(f"could not commit version {version} of {name}")
            committed.append(name)
        return committed

    def read_version(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(name, version))

    def commit(self, name: str, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version and return its number.

        With an explicit ``version`` the commit is idempotent: when that
        version already exists nothing is written (a replayed batch).
        """
        vs = self.versions(name)
        target = version if version is not None else (vs[-1] + 1 if vs else 1)
        if target in vs:
            return target
        staging = f"{self._table_dir(name)}/_staging-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        self._publish(name, staging, target)
        return target
