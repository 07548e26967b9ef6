"""A warehouse of Parquet tables under one root folder.

Each table is a folder ``<root>/<name>`` holding Parquet files plus a
``_schema.json`` sidecar (Spark skips names starting with ``_`` when it reads the
data files).  The sidecar fixes the table's column order and types, so a
widened table reads old files with the new columns as NULL without merging
thousands of footers, and an empty table still has a schema.

A table can also stand on Parquet files that lie elsewhere (``attach``); these are
read in place, never copied or changed, and later appends come on top of them.

Layers are named by prefix, as the dashboard and the inventory read them:
``raw<Entity>``, ``stg<Entity>``, ``rpt<Report>`` and ``_etl_log`` /
``_etl_metadata`` for the system tables.  Names keep their case on disk.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


SCHEMA_FILE = "_schema.json"
# Appended tables keep each load in its own partition folder.
LOAD_COLUMN = "load"
# What the files of an attached location count as.
ATTACHED = "attached"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}
        self._locations: dict[str, str | None] = {}
        self._greatest: dict[tuple[str, str], dict[tuple[str, int], object]] = {}

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name) + "/" + SCHEMA_FILE)
        return bool(fs.exists(p))

    def table_names(self) -> list[str]:
        """Every table in the warehouse, in name order."""
        fs, p = self._fs_path(self.root)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if self.exists(n))

    # -- schema sidecar --------------------------------------------------
    def schema(self, name: str) -> T.StructType:
        if name not in self._schemas:
            fs, p = self._fs_path(self.path(name) + "/" + SCHEMA_FILE)
            stream = fs.open(p)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            sidecar = json.loads(text)
            self._schemas[name] = T.StructType.fromJson(sidecar)
            self._locations[name] = sidecar.get("location")
        return self._schemas[name]

    def _write_schema(self, name: str, schema: T.StructType, location: str | None = None) -> None:
        fs, p = self._fs_path(self.path(name) + "/" + SCHEMA_FILE)
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps({**schema.jsonValue(), "location": location}).encode("utf-8")))
        finally:
            out.close()
        self._schemas[name], self._locations[name] = schema, location

    def attach(self, name: str, location: str, schema: T.StructType) -> None:
        """Create a table over Parquet files elsewhere, read in place with ``schema``'s columns and types."""
        self._write_schema(name, schema, location)

    # -- reads and writes ------------------------------------------------
    def _own_loads(self, name: str, only_complete: bool = False) -> set[str]:
        fs, p = self._fs_path(self.path(name))
        folders = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(f"{LOAD_COLUMN}=")]
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return {f.getName().split("=", 1)[1] for f in folders if not only_complete or fs.exists(marker(f, "_SUCCESS"))}

    def loads(self, name: str) -> set[str]:
        """The ids of all loads that the table holds."""
        self.schema(name)
        return self._own_loads(name) | ({ATTACHED} if self._locations[name] else set())

    def complete_loads(self, name: str) -> set[str]:
        """The ids of those appends that ended; a write that broke off leaves a load out of this set."""
        return self._own_loads(name, only_complete=True) if self.exists(name) else set()

    def _rows(self, name: str) -> DataFrame:
        """All rows with the id of their load."""
        schema, location = self.schema(name), self._locations[name]
        if location:
            there = self.conform(self.spark.read.parquet(location), schema).withColumn(LOAD_COLUMN, F.lit(ATTACHED))
            if not self._own_loads(name):
                return there
        here = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(self.path(name))
        if LOAD_COLUMN not in here.columns:
            here = here.withColumn(LOAD_COLUMN, F.lit(None).cast("string"))
        return there.unionByName(here) if location else here

    def of_loads(self, name: str, loads: set[str]) -> DataFrame:
        """The rows that these loads brought."""
        return self._rows(name).where(F.col(LOAD_COLUMN).isin(sorted(loads))).select(*self.schema(name).names)

    def table(self, name: str, exclude_load: str | None = None, only_load: str | None = None) -> DataFrame:
        """The table's rows in its schema's columns; optionally without, or only, one load's partition."""
        df = self._rows(name)
        if exclude_load is not None:
            df = df.where(F.coalesce(F.col(LOAD_COLUMN) != exclude_load, F.lit(True)))
        if only_load is not None:
            df = df.where(F.col(LOAD_COLUMN) == only_load)
        return df.select(*self.schema(name).names)

    def greatest(self, name: str, column: str, exclude_load: str | None = None):
        """The greatest value of a column, None if there is none; optionally without one load.

        Only loads that are new or were replaced since the last call are read, so numbering the
        rows of many small loads doesn't read all earlier ones each time.
        """
        schema, (fs, p) = self.schema(name), self._fs_path(self.path(name))
        if self._locations[name]:
            return self.table(name, exclude_load=exclude_load).agg(F.max(column)).first()[0]
        known = self._greatest.setdefault((name, column), {})
        loads = {(s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(p)
                 if s.isDirectory() and s.getPath().getName().startswith(f"{LOAD_COLUMN}=")}
        fresh = sorted(load for load, _ in loads - known.keys())
        if fresh:
            rows = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*(f"{self.path(name)}/{x}" for x in fresh))
            found = {f"{LOAD_COLUMN}={r[0]}": r[1] for r in rows.groupBy(F.col(LOAD_COLUMN).cast("string")).agg(F.max(column)).collect()}
            known.update({(load, at): found.get(load) for load, at in loads - known.keys()})
        values = [known[x] for x in loads if x[0] != f"{LOAD_COLUMN}={exclude_load}" and known[x] is not None]
        return max(values, default=None)

    def create(self, name: str, schema: T.StructType) -> None:
        """Create an empty table if it does not exist yet."""
        if not self.exists(name):
            self._write_schema(name, schema)

    def append(self, name: str, df: DataFrame, load_id: str | None = None) -> None:
        """Append by column name as one load partition; creates the table on first sight.

        Each append lands in its own ``load=<id>`` folder.  With a ``load_id``
        the folder is replaced if it exists, so a replayed micro-batch that
        passes the same id rewrites its own rows instead of adding them twice.
        """
        if not self.exists(name):
            self._write_schema(name, T.StructType([f for f in df.schema if f.name != LOAD_COLUMN]))
        target = self.schema(name)
        token = load_id or "a" + uuid.uuid4().hex
        mode = "overwrite" if load_id else "errorifexists"
        self.conform(df, target).write.mode(mode).parquet(f"{self.path(name)}/{LOAD_COLUMN}={token}")

    @staticmethod
    def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
        """Select ``schema``'s columns by name and type; absent ones and values of another type are NULL."""
        have = set(df.columns)
        return df.select([(F.col(f.name) if f.name in have else F.lit(None)).try_cast(f.dataType).alias(f.name)
                          for f in schema])

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table entirely (report rebuilds) with one unpartitioned write.

        ``df`` must not read the same table.  Tables replaced this way are not
        appended to.
        """
        df.write.mode("overwrite").parquet(self.path(name))
        self._write_schema(name, df.schema)

    def create_as(self, name: str, df: DataFrame) -> None:
        """Create a table holding ``df``'s rows, ready for later appends."""
        self._write_schema(name, df.schema)
        self.append(name, df)

    def add_columns(self, name: str, new_fields: list[T.StructField]) -> T.StructType:
        """Widen a table in place: old files are untouched and read the new columns as NULL."""
        schema = self.schema(name)
        have = {f.name.lower() for f in schema}
        for f in new_fields:
            if f.name.lower() not in have:
                schema = schema.add(T.StructField(f.name, f.dataType, True))
        self._write_schema(name, schema, self._locations[name])
        return schema

    def register_views(self) -> list[str]:
        """Expose every table as a temporary view under its warehouse name."""
        names = self.table_names()
        for n in names:
            self.table(n).createOrReplaceTempView(n)
        return names
