"""Materialising small intermediates that several branches of a plan reuse."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_folder(df: DataFrame) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` or the context."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used for small tables (a day's interest events, a page-pair edge table) that feed several
    branches: each branch then reads the stored rows instead of recomputing the whole chain from
    the raw log. Writing is a single job (a plain ``checkpoint()`` would compute its input once to
    count and again to save), and the folder survives executor loss. Each call writes a new
    folder named by a random id; a session without a checkpoint folder is an error.
    """
    path = f"{checkpoint_folder(df).rstrip('/')}/apptrail-lineage/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` in executor memory (spilling to disk) while a job reuses it, then release it.

    For intermediates that one job reads several times and then discards. A lost executor only
    means its cached blocks are recomputed from the lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
