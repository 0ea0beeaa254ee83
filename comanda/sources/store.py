"""Stored tables that change together or not at all.

A store is a folder of Parquet folders that are never changed once written.  A small JSON file, the
state, names the folders that make up each table at present, and how far each request log has been
applied.  A change writes new folders beside the old ones and ends by adding the next state, in one
rename: readers see every table as it was or every table as it is now, and a job that is stopped
before has changed nothing.  States are numbered, so of two jobs that change the same state
the second fails and can start again from the new one.

Large tables are kept by month of ``created_at``.  New rows come in folders of their own; only a merge
rewrites a month, and only months that hold rows of the ids concerned.  Folders that no longer belong to the
newest state stay for readers that still use them, until the owner of the store removes them.
"""

from __future__ import annotations

import copy
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.operators.latest import latest_rows
from comanda.session import materialize
from comanda.sources.storage import MONTH, month_of, write_table

WHOLE = "all"


class TableStore:
    """The tables below ``root`` as the newest state has them when the object is made, or after its own changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.number, self.state = 0, {"tables": {}, "applied": {}}
        numbers = [int(n[:-5]) for n in self._names("states") if n.endswith(".json")]
        if numbers:
            self.number = max(numbers)
            rows = spark.read.text(f"{self.root}/states/{self.number:012d}.json", wholetext=True)
            self.state = json.loads(rows.first()[0])

    def _names(self, folder: str) -> list[str]:
        at = self._path(f"{self.root}/{folder}")
        return [s.getPath().getName() for s in self._fs.listStatus(at)] if self._fs.exists(at) else []

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """Table ``name``, or only some of its parts."""
        return self._rows(self.state["tables"][name], parts)

    def _rows(self, table: dict, parts: list[str] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"])
        folders = [f"{self.root}/{f}" for part, own in table["parts"].items() if parts is None or part in parts for f in own]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def applied(self, log: str) -> int | None:
        """The greatest ``seq`` of a request log that the tables include."""
        return self.state["applied"].get(log)

    def pending(self, log: str, requests: DataFrame) -> DataFrame:
        """The requests that the tables don't include yet."""
        done = self.applied(log)
        return requests if done is None else requests.where(F.col("seq") > done)

    def change(self) -> Change:
        return Change(self)

    def _publish(self, state: dict) -> None:
        number = self.number + 1
        target = self._path(f"{self.root}/states/{number:012d}.json")
        draft = self._path(f"{self.root}/states/.{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        out.write(json.dumps(state).encode())
        out.close()
        # Shared file systems refuse to rename onto a file; a local one has to be asked first.
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            self._fs.delete(draft, False)
            raise RuntimeError(f"another job has changed the tables in {self.root} meanwhile")
        self.number, self.state = number, state


class Change:
    """New versions of some tables, which nobody sees before :meth:`publish`."""

    def __init__(self, store: TableStore):
        self.store, self.state = store, copy.deepcopy(store.state)

    def read(self, name: str) -> DataFrame:
        """Table ``name`` with the changes made so far."""
        return self.store._rows(self.state["tables"][name])

    def _write(self, name: str, rows: DataFrame, by_month: bool) -> dict[str, list[str]]:
        folder = f"{name}/{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        if not by_month:
            write_table(rows, path)
            return {WHOLE: [folder]}
        lookups = tuple(c for c in ("id", "order_id") if c in rows.columns)
        write_table(rows.withColumn(MONTH, month_of("created_at")), path, MONTH, lookups)
        months = [n for n in self.store._names(folder) if n.startswith(f"{MONTH}=")]
        return {m.split("=", 1)[1]: [f"{folder}/{m}"] for m in months}

    def replace(self, name: str, rows: DataFrame, by_month: bool = False) -> None:
        """Make ``rows`` the whole table."""
        schema = rows.schema.jsonValue()
        self.state["tables"][name] = {"schema": schema, "by_month": by_month, "parts": self._write(name, rows, by_month)}

    def insert(self, name: str, rows: DataFrame) -> None:
        """Add rows whose ids the table doesn't have; nothing is rewritten.  A table that doesn't exist is made."""
        if name not in self.state["tables"]:
            return self.replace(name, rows)
        table = self.state["tables"][name]
        schema = T.StructType.fromJson(table["schema"])
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        for part, folders in self._write(name, rows, table["by_month"]).items():
            table["parts"].setdefault(part, []).extend(folders)

    def merge(self, name: str, rows: DataFrame, newest: bool = False) -> None:
        """Put rows, one per id, in the place of those with the same id, or add them.

        With ``newest`` the row with the greatest ``updated_at`` holds, and ``rows`` may have several of an id.
        Otherwise ``rows`` hold.
        """
        table = self.state["tables"][name]
        schema = T.StructType.fromJson(table["schema"])
        rows = materialize(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        ids, touched = rows.select("id").distinct(), None
        if table["by_month"]:
            month = F.coalesce(month_of("created_at"), F.lit("__HIVE_DEFAULT_PARTITION__")).alias("month")
            held = self.store._rows(table).select("id", month).join(ids, "id", "left_semi").select("month")
            touched = [r.month for r in held.unionByName(rows.select(month)).distinct().collect()]
        stored = self.store._rows(table, touched)
        if newest:
            merged = latest_rows(stored.unionByName(rows))
        else:
            merged = stored.join(ids, "id", "left_anti").unionByName(rows)
        for part in touched if touched is not None else [WHOLE]:
            table["parts"].pop(part, None)
        table["parts"] |= self._write(name, merged, table["by_month"])

    def publish(self, **applied: int | None) -> None:
        """Make all changes the present state, and note how far request logs have been applied."""
        self.state["applied"] |= {log: seq for log, seq in applied.items() if seq is not None}
        self.store._publish(self.state)
