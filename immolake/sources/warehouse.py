"""The layer tables (staging, clean, warehouse) stored as Parquet under one root.

A loaded table is one or more folders of rows under ``<root>/<layer>/<table>``.
The layer's newest file in ``_versions`` names the folders of each table that
readers see.  A load writes its folders first and then adds one such small file, so
a write that fails leaves the previous tables as they were, and several tables of a
layer change together.  Of two loads that end at once, the later one adds its tables
to what the first one left.  Earlier folders stay until an operator removes them.
Once registered, the tables can be queried in SQL by name, and every load shows
there.  The sinks:

* ``replace``  -- new rows and new schema (staging is recreated on each load);
* ``reload``   -- new rows, the declared schema kept, columns matched by name
  and cast to the declared types (clean and star tables);
* ``extend``   -- rows added to the declared schema in a folder of their own;
* ``append``   -- rows added at once, columns matched by name (audit, quarantine).

Checks run before any write.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolake import schemas

LAYERS: dict[str, dict[str, T.StructType]] = {
    "staging": {"stg_annonces": schemas.STAGING},
    "clean": {"cls_annonces": schemas.CLEAN, "seen_ids": schemas.SEEN_IDS},
    "bi_schema": {
        "dim_temps": schemas.DIM_TEMPS,
        "dim_localisation": schemas.DIM_LOCALISATION,
        "dim_caracteristiques": schemas.DIM_CARACTERISTIQUES,
        "fact_annonces": schemas.FACT_ANNONCES,
    },
    "audit": {"runs": schemas.AUDIT, "quarantine": None, "rejects": None, "lost_ids": None, "incomplete_listings": None},
}
SQL_TABLES = ("stg_annonces", "cls_annonces", "dim_temps", "dim_localisation", "dim_caracteristiques", "fact_annonces")
# Columns that are looked up by value but don't decide how a table is laid out.  A Bloom filter
# for each part of a file tells readers to skip the parts without the value.
BLOOM_COLUMNS = {"fact_annonces": ("localisation_key", "caracteristique_key")}
# Which warehouse a database of the session's catalog shows.
ROOT_PROPERTY = "immolake.root"


@dataclass(frozen=True)
class Warehouse:
    """Layer tables under ``root`` (any Hadoop-compatible URI)."""

    spark: SparkSession
    root: str

    def _folder(self, layer: str, table: str = "") -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}".rstrip("/")

    def paths(self, layer: str, table: str) -> list[str]:
        """The folders that hold the table's current rows."""
        folder = self._folder(layer, table)
        return [f"{folder}/{version}" for version in self._versions(layer)[1].get(table, [])] or [folder]

    def path(self, layer: str, table: str) -> str:
        """The folder of the table's newest rows."""
        return self.paths(layer, table)[-1]

    def _file(self, path: str):
        """The Hadoop path, its file system and the configuration."""
        sc = self.spark.sparkContext
        hpath, conf = sc._jvm.org.apache.hadoop.fs.Path(path), sc._jsc.hadoopConfiguration()
        return hpath, hpath.getFileSystem(conf), conf

    def _versions(self, layer: str) -> tuple[int, dict[str, list[str]]]:
        """The number of the newest version file and the folders it names for each table."""
        folder, fs, _ = self._file(f"{self._folder(layer)}/_versions")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        newest = max((name for name in names if name.isdigit()), default=None)
        if newest is None:
            return 0, {}
        stream = fs.open(self._file(f"{self._folder(layer)}/_versions/{newest}")[0])
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(newest), json.loads(text)

    def write_version(self, df: DataFrame, layer: str, table: str) -> str:
        """Write ``df`` beside the current rows and return the new folder's name; readers don't see it yet."""
        version = f"v-{uuid.uuid4().hex}"
        blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in BLOOM_COLUMNS.get(table, ())}
        df.write.options(**blooms).parquet(f"{self._folder(layer, table)}/{version}")
        return version

    def switch(self, layer: str, versions: dict[str, str], add: bool = False) -> None:
        """Show readers the given folder of each table, all in one step: alone, or beside the current ones (``add``)."""
        jvm = self.spark.sparkContext._jvm
        fresh, fs, conf = self._file(f"{self._folder(layer)}/_versions/_next-{uuid.uuid4().hex}")
        while True:
            number, current = self._versions(layer)
            named = {table: [*(current.get(table, []) if add else []), version] for table, version in versions.items()}
            stream = fs.create(fresh, True)
            stream.write(bytearray(json.dumps(current | named).encode()))
            stream.close()
            place = self._file(f"{self._folder(layer)}/_versions/{number + 1:012d}")[0]
            none = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            try:
                jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(fresh, place, none)
                break
            except Py4JJavaError:
                if not fs.exists(place):
                    raise
        if self._registered(layer):
            self._register(layer, versions)

    def _registered(self, layer: str) -> bool:
        """Whether the catalog's database of this name shows this warehouse."""
        if not self.spark.catalog.databaseExists(layer):
            return False
        about = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE DATABASE EXTENDED {layer}").collect()}
        return f"({ROOT_PROPERTY},{self.root})" in about.get("Properties", "")

    def _register(self, layer: str, tables: Iterable[str]) -> None:
        for table in tables:
            names = ",".join(path.rsplit("/", 1)[1] for path in self.paths(layer, table))
            self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT * FROM parquet.`{self._folder(layer, table)}/{{{names}}}`")

    def exists(self, layer: str, table: str) -> bool:
        hpath, fs, _ = self._file(self.path(layer, table))
        return fs.exists(hpath)

    def read(self, layer: str, table: str) -> DataFrame:
        declared = LAYERS.get(layer, {}).get(table)
        if declared is not None and not self.exists(layer, table):
            return self.spark.createDataFrame([], declared)
        return self.spark.read.parquet(*self.paths(layer, table))

    def replace(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace rows and schema."""
        self.switch(layer, {table: self.write_version(df, layer, table)})

    def conform(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """``df`` in the declared column order and types of the table."""
        declared = LAYERS[layer][table]
        missing = [f.name for f in declared.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{layer}.{table} needs columns {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])

    def reload(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace rows, keeping the declared schema."""
        self.replace(self.conform(df, layer, table), layer, table)

    def extend(self, df: DataFrame, layer: str, table: str) -> None:
        """Add rows, keeping the declared schema; readers see all of them or none."""
        self.switch(layer, {table: self.write_version(self.conform(df, layer, table), layer, table)}, add=True)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        declared = LAYERS.get(layer, {}).get(table)
        out = self.conform(df, layer, table) if declared is not None else df
        out.write.mode("append").parquet(self.path(layer, table))

    def truncate(self, layer: str, table: str) -> None:
        """Empty a table, keeping its schema."""
        current = self.read(layer, table)
        self.replace(self.spark.createDataFrame([], current.schema), layer, table)

    def count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()

    def bootstrap(self, register: bool = True) -> list[tuple[str, str]]:
        """Create the three namespaces and their six typed tables, empty unless they were loaded before.

        With ``register`` SQL finds them by name, for example ``clean.cls_annonces``,
        and always reads the latest load; a warehouse registered before gives way.
        """
        made = []
        for layer in ("staging", "clean", "bi_schema"):
            tables = [name for name, schema in LAYERS[layer].items() if name in SQL_TABLES]
            for table in tables:
                if not self.exists(layer, table):
                    self.replace(self.spark.createDataFrame([], LAYERS[layer][table]), layer, table)
                made.append((layer, table))
            if register:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
                self.spark.sql(f"ALTER DATABASE {layer} SET DBPROPERTIES ('{ROOT_PROPERTY}' = '{self.root}')")
                self._register(layer, tables)
        return made

    # -- audit ---------------------------------------------------------------
    def audit(self, run_id: str, stage: str, level: str, rows_in: int | None, rows_out: int | None,
              message: str, ts: _dt.datetime | None = None) -> DataFrame:
        """Append one audit row and return it."""
        ts = ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame(
            [(run_id, ts, stage, level, rows_in, rows_out, message)], schemas.AUDIT)
        self.append(row, "audit", "runs")
        return row

    def audit_rows(self, run_id: str | None = None) -> DataFrame:
        rows = self.read("audit", "runs")
        return rows if run_id is None else rows.filter(F.col("run_id") == run_id)


def new_run_id() -> str:
    return uuid.uuid4().hex
