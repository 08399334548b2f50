"""Splitting a corpus into shards of bounded size by extendible hashing.

Every document hashes to 60 bits. A directory indexed by leading hash bits says which shard holds
a document. It starts as one shard; only a shard over the byte limit splits, on the next bit, until
all fit. When the corpus grows, the shards that overflow split again and no other document moves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.llm.common import small_side
from apptrail.sources.tables import read_table

SHARD_BYTES = 64 * 1024 * 1024
BITS = 60


def row_hash(docs: DataFrame) -> Column:
    """The hash bits of a row, over every column that Spark can hash."""
    return F.shiftrightunsigned(F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"]), 64 - BITS)


def shard_depths(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """How many leading bits name the shard of each cell.

    ``cells`` has one row per prefix of ``bits`` bits with its bytes and documents. A cell belongs to its
    shortest prefix that holds at most ``limit`` bytes, or one document; cells without such a prefix
    are missing from the result.
    """
    levels = cells.select("cell", "bytes", "docs", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    sums = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"))
    fitting = sums.filter((F.col("bytes") <= limit) | (F.col("docs") == 1)).select("depth", "prefix")
    return levels.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"], "left_semi").groupBy("cell").agg(F.min("depth").alias("depth"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with a column ``shard_of``: the shard's name (its hash bits), and the text's bytes.

    No shard holds more than ``limit`` bytes of UTF-8 text, except that a longer single document has
    its own. Null and empty texts take no bytes. Repeated rows share a hash, which no bit can split;
    if they alone exceed the limit, they are counted and dealt to numbered parts of their shard. An
    empty table gives no rows.

    The directory is built from bytes summed per hash prefix, a few entries per shard, so texts are
    not moved to find their shard.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_hash(docs).alias("hash"), size.alias("n_bytes"))
    total = docs.agg(F.sum(size)).first()[0] or 0
    bits = min(BITS, math.ceil(math.log2(max(1.0, total / limit))) + 4)

    def directory(rows: DataFrame, depth: int) -> DataFrame:
        cell = F.shiftright("hash", BITS - depth).alias("cell")
        cells = cut_lineage(rows.groupBy(cell).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("docs")))
        return small_side(cut_lineage(cells.join(shard_depths(cells, depth, limit), "cell", "left").select("cell", "depth")))

    first = directory(keyed.select("hash", "n_bytes"), bits)
    placed = keyed.withColumn("cell", F.shiftright("hash", BITS - bits)).join(first, "cell").drop("cell")
    name = lambda depth: F.concat(F.lit("shard-"), F.substring(F.lpad(F.bin("hash"), BITS, "0"), F.lit(1), depth))
    shard = lambda rows, label: rows.select("row", F.struct(label.alias("shard"), F.col("n_bytes")).alias("shard_of"))
    done = shard(placed.filter("depth is not null"), name(F.col("depth")))
    if first.filter("depth is null").isEmpty():
        return done.select("row.*", "shard_of")

    # A few prefixes hold a heavy group of equal hashes: index them by the whole hash.
    crowded = placed.filter("depth is null").drop("depth")
    second = directory(crowded.select("hash", "n_bytes"), BITS)
    placed = crowded.join(second, crowded["hash"] == second["cell"]).drop("cell")
    split = shard(placed.filter("depth is not null"), name(F.col("depth")))
    per_part = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("n_bytes")))
    copies = placed.filter("depth is null").groupBy("hash", "n_bytes", "row").agg(F.count("*").alias("left"))
    parts = copies.select("*", per_part.alias("most")).select(
        "*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("left") / F.col("most")) - 1)).alias("part"))
    parts = parts.repartition(F.col("hash"), F.col("part")).withColumn("here", F.least("most", F.col("left") - F.col("part") * F.col("most")))
    dealt = parts.select("*", F.explode(F.sequence(F.lit(1), F.col("here"))))
    dealt = shard(dealt, F.concat(name(F.lit(BITS)), F.lit("-"), F.col("part").cast("string")))
    return done.unionByName(split).unionByName(dealt).select("row.*", "shard_of")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` with one folder per shard, each written by one task."""
    sharded = assign_shards(docs, limit).withColumn("shard", F.col("shard_of.shard")).drop("shard_of")
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "shard_of.*")
