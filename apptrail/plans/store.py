"""Report and state tables written as immutable runs.

A table lives in one folder. Every write adds a run ``<table>/run=<id>/`` (partitioned below it
as the table requires) and, after the data is committed, one row per covered partition value in
the manifest ``<table>/_runs``. Readers keep, for every partition value, only the rows of the
latest run that covers it. So:

* rerunning a day replaces that day's rows and leaves other days alone;
* a snapshot replacement becomes visible only once the new snapshot is complete (the manifest row
  is written after the data), so a lazy plan may still read the old snapshot while the new one is
  being written;
* nothing is ever deleted or overwritten in place; pruning old runs is a retention policy of the
  deployment, not of these jobs.

Run ids sort by time, so "latest" is a plain ``max``.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run"
MANIFEST = "_runs"
# Folder name of the store under the configured base folder; it carries the layout version, so a
# change of layout starts a fresh store instead of reading runs written in an older layout.
STORE_NAME = "apptrail-v4"


def store_root(spark: SparkSession, source: str | None = None) -> str:
    """The folder holding this application's tables.

    Taken from ``apptrail.store.dir`` or, failing that, the cluster's ``spark.checkpoint.dir``
    (a shared folder every executor can reach). Each input folder gets its own sub-store, so two
    datasets never share state.
    """
    base = spark.conf.get("apptrail.store.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        base = checkpoint
    if not base:
        raise RuntimeError("set apptrail.store.dir or spark.checkpoint.dir to a shared folder")
    base = f"{base.rstrip('/')}/{STORE_NAME}"
    if source is None:
        return base
    return f"{base}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_run(df: DataFrame, path: str, partition_cols: Sequence[str] = (), covers: Sequence[Mapping] | None = None,
              replaces: Sequence[str] | None = None) -> str:
    """Append ``df`` as a new run of the table at ``path``.

    ``covers`` lists the partition values this run replaces (as dicts keyed by ``partition_cols``);
    by default it is the set of values present in the written run, read back from its partition
    folders so ``df`` is not computed twice. A run covering a value but holding no row for it
    empties that value. ``replaces`` names the columns whose values a run replaces as a whole, if they are
    fewer than the folders are split by. Without partition columns the run replaces the whole table.
    """
    run = new_run_id()
    written = add_to_run(df, path, run, partition_cols)
    commit_run(written, path, run, partition_cols if replaces is None else replaces, covers)
    return run


def add_to_run(df: DataFrame, path: str, run: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Write rows of a run that is not committed yet, and return all its rows so far as stored. Further rows
    can so be made from the first ones without computing those again; readers see none before ``commit_run``."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{path}/{RUN}={run}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{RUN}={run}")


def commit_run(written: DataFrame, path: str, run: str, replaces: Sequence[str] = (), covers: Sequence[Mapping] | None = None) -> None:
    """Make a run visible, in place of earlier rows with the values of ``replaces`` that ``covers`` lists or, by default, ``written`` holds."""
    parts = list(replaces)
    if covers is None and parts:
        manifest = written.select(*parts).distinct().withColumn(RUN, F.lit(run)).select(RUN, *parts)
    else:
        # Literals, as a local list would start a Python worker for a few rows.
        values = [F.struct(F.lit(run).alias(RUN), *[F.lit(c[p]).cast(written.schema[p].dataType).alias(p) for p in parts]) for c in (covers or [{}])]
        manifest = written.sparkSession.range(1).select(F.inline(F.array(*values)))
    manifest.coalesce(1).write.mode("append").parquet(f"{path}/{MANIFEST}")


MISSING = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet dataset (a missing or empty folder does not)."""
    try:
        spark.read.parquet(path).limit(1).collect()
        return True
    except AnalysisException as err:
        if err.getCondition() in MISSING:
            return False
        raise


def replace_snapshot(df: DataFrame, path: str) -> str:
    """Replace the whole table at ``path`` with ``df``; readers switch only once it is complete."""
    return write_run(df, path)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a run-versioned table exists at ``path`` (its manifest has at least one run)."""
    return dataset_exists(spark, f"{path}/{MANIFEST}")


def read_live(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str] = ()) -> DataFrame:
    """The current rows of the table: per partition value, the latest run covering it.

    Only the folders of runs that still count are listed and read, not those that later runs replaced.
    """
    parts = list(partition_cols)
    full = T.StructType([*schema.fields, T.StructField(RUN, T.StringType(), True)])
    manifest = spark.read.schema(T.StructType([full[RUN], *[schema[c] for c in parts]])).parquet(f"{path}/{MANIFEST}")
    if not parts:
        return spark.read.schema(schema).parquet(f"{path}/{RUN}={manifest.agg(F.max(RUN)).first()[0]}")
    latest = manifest.groupBy(*parts).agg(F.max(RUN).alias(RUN))
    runs = [r[0] for r in latest.select(RUN).distinct().collect()]
    rows = spark.read.schema(full).option("basePath", path).parquet(*[f"{path}/{RUN}={run}" for run in runs])
    return rows.join(latest, [*parts, RUN], "left_semi").drop(RUN)


def covered_values(spark: SparkSession, path: str, column: T.StructField) -> set:
    """The values of a partition column for which the table at ``path`` has a run."""
    if not has_table(spark, path):
        return set()
    manifest = spark.read.schema(T.StructType([column])).parquet(f"{path}/{MANIFEST}")
    return {r[0] for r in manifest.distinct().collect()}


def read_snapshots(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current rows of several tables without partition columns, together. Nothing else is listed or read."""
    folders = {path.rsplit("/", 1)[-1]: path for path in paths}
    table = F.regexp_extract(F.col("_metadata.file_path"), f"([^/]+)/{MANIFEST}/", 1)
    manifests = spark.read.schema(f"{RUN} string").parquet(*[f"{path}/{MANIFEST}" for path in paths])
    runs = manifests.select(table.alias("name"), RUN).groupBy("name").agg(F.max(RUN).alias(RUN)).collect()
    return spark.read.schema(schema).parquet(*[f"{folders[r['name']]}/{RUN}={r[RUN]}" for r in runs])
