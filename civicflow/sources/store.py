"""Versioned table snapshots on plain Parquet, for jobs that must commit several tables at once.

Parquet has no MERGE or DELETE, and overwriting a path that is being read destroys it.  A job therefore never
overwrites: each commit writes the tables it changes under a new version folder and then writes a small
manifest naming, for every table, the folder that holds its current data (new or inherited from an earlier
version).  A version counts only once its manifest write has committed (``_SUCCESS``), so a job that dies
midway leaves the previous version current and a rerun starts from it.  Nothing is ever deleted.

Tables that have never been committed can be seeded from existing folders (read only).

A job that changes only some years of a table commits only those (``years``).  The table's entry in the manifest then names one folder for each
such year, and the folder that still holds all other years.  Years go by ``created_date``; rows without one are a year of their own.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.times import in_year

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]{8}$")


_YEAR = "_year"
_NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


def in_years(years: list[int | None]) -> Column:
    """Rows created in one of the years, as ranges that a Parquet scan can skip by; None stands for rows without a created time."""
    found = F.col("created_date").isNull() if None in years else F.lit(False)
    for year in years:
        if year is not None:
            found = found | F.coalesce(in_year(F.col("created_date"), year), F.lit(False))
    return found


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- versions -------------------------------------------------------------------------------------
    def _committed_versions(self) -> list[tuple[int, str]]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            m = _VERSION.match(name)
            if m and self._fs.exists(self._Path(f"{self.root}/{name}/_manifest/_SUCCESS")):
                out.append((int(m.group(1)), name))
        return sorted(out)

    def manifest(self) -> dict[str, str | dict]:
        """Table name -> folder of its current data, or for a table committed by years, its folders."""
        versions = self._committed_versions()
        tables = dict(self.seeds)
        if versions:
            path = f"{self.root}/{versions[-1][1]}/_manifest"
            row = self.spark.read.json(path).first()
            tables.update(json.loads(row["tables"]))
        return tables

    def version(self) -> int:
        versions = self._committed_versions()
        return versions[-1][0] if versions else 0

    def has(self, name: str) -> bool:
        return name in self.manifest()

    def read(self, name: str, years: list[int | None] | None = None) -> DataFrame:
        """A table's current data, or only the rows created in some years."""
        entry = self.manifest()[name]
        if isinstance(entry, str):
            whole = self.spark.read.parquet(entry)
            return whole if years is None else whole.where(in_years(years))
        replaced = [None if y == _NO_YEAR else int(y) for y in entry["years"]]
        rest = self.spark.read.parquet(entry["rest"])
        others = rest.where(~in_years(replaced))
        folders = [f for y, f in entry["years"].items() if f and (years is None or (None if y == _NO_YEAR else int(y)) in years)]
        if years is not None:
            others = others.where(in_years(years))
        return others.unionByName(self.spark.read.schema(rest.schema).parquet(*folders)) if folders else others

    # -- commits --------------------------------------------------------------------------------------
    def commit(self, tables: dict[str, DataFrame | Callable[[], DataFrame]], note: dict | None = None,
               years: dict[str, list[int | None]] | None = None) -> int:
        """Write ``tables`` under a new version and make it current; returns the version number.

        Tables are written in the given order.  A function is called for its table when those before it are written.

        Every table is fully written before the manifest; readers keep seeing the previous version until the
        manifest commits.  ``years`` maps a table to the created years that its rows replace; the table's other years stay
        in the folders where they are.
        """
        current = self.manifest()
        number = self.version() + 1
        folder = f"{self.root}/v{number:08d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            target = f"{folder}/{name}"
            df = df() if callable(df) else df
            if name in (years or {}):
                current[name] = self._write_years(df, target, current[name], years[name])
            else:
                df.write.mode("errorifexists").parquet(target)
                current[name] = target
        manifest = {"tables": json.dumps(current), "note": json.dumps(note or {}, default=str),
                    "committed_at": time.time()}
        self.spark.createDataFrame([manifest]).coalesce(1).write.mode("errorifexists").json(f"{folder}/_manifest")
        return number

    def _write_years(self, df: DataFrame, target: str, entry: str | dict, years: list[int | None]) -> dict:
        """Write each year's rows to a folder of its own; returns the table's new manifest entry."""
        (df.withColumn(_YEAR, F.year("created_date")).hint("rebalance", _YEAR)
         .write.mode("errorifexists").partitionBy(_YEAR).parquet(target))
        written = {st.getPath().getName().partition("=")[2] for st in self._fs.listStatus(self._Path(target)) if st.isDirectory()}
        named = {_NO_YEAR if y is None else str(y) for y in years}
        if written - named:
            raise ValueError(f"rows of years that aren't replaced: {sorted(written - named)}")
        before = {"rest": entry, "years": {}} if isinstance(entry, str) else entry
        now = {y: f"{target}/{_YEAR}={y}" if y in written else None for y in named}
        return {"rest": before["rest"], "years": before["years"] | now}
