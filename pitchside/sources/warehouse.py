"""Lasting tables with a record of every load.

A warehouse is a shared folder. Each load of a table writes a folder of its own and
counts only once the log names it, so a load that fails half-way is never seen and a
reader keeps the rows it started with. Appending adds a load to those that are read;
replacing makes the new load the only one. Replaced loads stay on disk, where an
earlier state can be looked up, until someone clears them away.

One job at a time loads a table. Any number may read it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOADS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("load_no", T.IntegerType()), T.StructField("load", T.StringType()),
    T.StructField("rows_before", T.LongType()), T.StructField("rows_loaded", T.LongType()), T.StructField("rows_after", T.LongType()),
    T.StructField("replaced", T.BooleanType()), T.StructField("folder", T.StringType()), T.StructField("loaded_at", T.TimestampType())])


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error.getCondition() or "") or "does not exist" in str(error):
            return None
        raise


@dataclass
class Warehouse:
    """``known`` has the loads of each table that this object writes, so the log is read once."""

    spark: SparkSession
    root: str
    known: dict[str, list] = field(default_factory=dict)

    def loads(self) -> DataFrame:
        """One row per finished load of any table."""
        log = stored_table(self.spark, f"{self.root}/loads", LOADS)
        return log if log is not None else self.spark.createDataFrame([], LOADS)

    def _finished(self, name: str) -> list:
        """The loads of a table in order: as many rows as it was loaded times."""
        return self.loads().where(F.col("table_name") == name).orderBy("load_no").collect()

    def _read(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def read(self, name: str, schema: T.StructType, load_no: int | None = None) -> DataFrame:
        """The table's rows, or those it had after ``load_no``; empty before its first load."""
        folders: list[str] = []
        for row in self.known.get(name) or self._finished(name):
            if load_no is None or row["load_no"] <= load_no:
                folders = [*([] if row["replaced"] else folders), row["folder"]]
        return self._read(folders, schema)

    def append(self, name: str, rows: DataFrame, load: str) -> int:
        """Add ``rows`` as they are, repeats included, and return their number."""
        return self._load(name, rows, load, replaced=False)

    def replace(self, name: str, rows: DataFrame, load: str) -> int:
        """Make ``rows`` the whole table, and return their number. They may be read from the table itself."""
        return self._load(name, rows, load, replaced=True)

    def _load(self, name: str, rows: DataFrame, load: str, replaced: bool) -> int:
        earlier = self.known[name] if name in self.known else self.known.setdefault(name, self._finished(name))
        number, before = (earlier[-1]["load_no"] + 1, earlier[-1]["rows_after"]) if earlier else (1, 0)
        folder = f"tables/{name}/{number:06d}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        loaded = self._read([folder], rows.schema).count()
        entry = Row(table_name=name, load_no=number, load=load, rows_before=before, rows_loaded=loaded,
                    rows_after=loaded + (0 if replaced else before), replaced=replaced, folder=folder,
                    loaded_at=dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([entry], LOADS).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        earlier.append(entry)
        return loaded

    def publish(self, name: str, schema: T.StructType, view: str | None = None) -> None:
        """Let SQL and ``scan_table`` find the table's present rows under its name, for this session."""
        self.read(name, schema).createOrReplaceTempView(view or name)
