"""A keyed table stored as a base and, day by day, the rows that changed.

A daily job that touches few keys need not write the whole table again. It adds the day's changed rows, and readers take each
key's row of the latest day. A day that is run again replaces its own rows only. After ``compact_after`` days
the base is written anew with all but the latest day in it, so a reader never meets more than that many sets of changes.

Every write ends with one row in ``heads``, which names the base, the changes that count and the parameters of the base. What has no
head was never finished and is never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptrail.plans.store import dataset_exists, new_run_id

HEAD = "version string, base string, base_end date, parameters map<string, string>, changes array<struct<day: date, run: string>>"


class ChangeLog:
    """The table at ``path``, with rows of ``schema`` and one row per ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, compact_after: int = 30):
        self.spark, self.path, self.schema, self.key, self.compact_after = spark, path, schema, key, compact_after

    def head(self) -> Row | None:
        """The last finished write, or nothing for a new table."""
        heads = f"{self.path}/heads"
        return self.spark.read.schema(HEAD).parquet(heads).orderBy(F.desc("version")).first() if dataset_exists(self.spark, heads) else None

    def _commit(self, base: str, base_end: dt.date, parameters: Mapping[str, str], changes: list) -> None:
        head = self.spark.createDataFrame([(new_run_id(), base, base_end, dict(parameters), [tuple(c) for c in changes])], HEAD)
        head.coalesce(1).write.mode("append").parquet(f"{self.path}/heads")

    def _write(self, rows: DataFrame) -> str:
        run = new_run_id()
        rows.select(*self.schema.names).write.mode("errorifexists").parquet(f"{self.path}/rows/{run}")
        return run

    def rows(self, head: Row, before: dt.date | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table as of ``head``, or as it was before a day that its changes cover; only the rows of ``keys`` if given."""
        read = lambda run: self.spark.read.schema(self.schema).parquet(f"{self.path}/rows/{run}")
        runs = [head["base"], *[c["run"] for c in head["changes"] if before is None or c["day"] < before]]
        found = reduce(DataFrame.unionByName, [read(run).withColumn("_age", F.lit(i)) for i, run in enumerate(runs)])
        if keys is not None:
            found = found.join(keys.select(self.key), self.key, "left_semi")
        return found.groupBy(self.key).agg(F.max_by(F.struct(*self.schema.names), "_age").alias("_row")).select("_row.*")

    def day_rows(self, head: Row, day: dt.date) -> DataFrame:
        """What the log holds for one day."""
        runs = [c["run"] for c in head["changes"] if c["day"] == day]
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/rows/{r}" for r in runs]) if runs else self.spark.createDataFrame([], self.schema)

    def covers_up_to(self, head: Row) -> dt.date:
        """The first day that is not in the table."""
        return head["changes"][-1]["day"] + dt.timedelta(days=1) if head["changes"] else head["base_end"]

    def replace(self, rows: DataFrame, end: dt.date, parameters: Mapping[str, str]) -> None:
        """Begin anew with ``rows``, which cover all days before ``end``; readers switch once they are complete."""
        self._commit(self._write(rows), end, parameters, [])

    def add_day(self, head: Row, day: dt.date, changed: DataFrame) -> None:
        """Add or replace the changed rows of ``day``, which must be the latest day or the one after it."""
        base, end, changes = head["base"], head["base_end"], [c for c in head["changes"] if c["day"] != day]
        run = self._write(changed)
        if len(changes) >= self.compact_after:
            base, end, changes = self._write(self.rows(head, before=day)), day, []
        self._commit(base, end, head["parameters"], [*changes, (day, run)])
