"""Splits documents into shards along a Hilbert curve over their metadata.

Language, source and length are each cut into 16 bins that keep their order.
The bins are the coordinates of a cell, and neighbouring cells of the curve
share coordinates. Cutting the curve into runs of equal row counts therefore
gives shards with narrow ranges of all three columns, so a reader that filters
on any of them can skip most files.

A null language, source or text counts as an empty string. Repeated rows are
placed one by one, with counts at most one apart, and an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.ranks import with_positions
from ledgerline.llm.tables import read_table, utf8_bytes
from ledgerline.session import materialize

BITS = 4
SHARDS = 16
# Rows of one cell are spread over so many buckets while they are ranked.
SPREAD = 64


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """The place of a grid cell on the Hilbert curve through the grid of ``2**bits`` cells a side."""
    axes, top = list(point), 1 << (bits - 1)
    level = top
    while level > 1:
        low = level - 1
        for i, value in enumerate(axes):
            if value & level:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ value) & low
                axes[0] ^= swap
                axes[i] ^= swap
        level >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = 0
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        if axes[-1] & level:
            flip ^= level - 1
    index = 0
    for b in range(bits - 1, -1, -1):
        for value in axes:
            index = index << 1 | ((value ^ flip) >> b & 1)
    return index


def _bins(docs: DataFrame, column: str) -> DataFrame:
    """Every distinct value with its bin; bins follow the values' order and hold similar row counts."""
    counts = docs.groupBy(column).agg(F.count("*").alias("n"))
    upto = Window.partitionBy(F.lit(0)).orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(F.lit(0))
    share = F.coalesce(F.sum("n").over(upto), F.lit(0)) / F.sum("n").over(total)
    return counts.select(column, F.floor(share * (1 << BITS)).cast("int").alias(f"{column}_bin"))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's shard and its slot there."""
    spark = docs.sparkSession
    content = utf8_bytes(F.col("text"))
    rows = materialize(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        (F.octet_length(content).cast("long") + 1).alias("size"), F.crc32(content).alias("text_crc32")), "shard-rows")
    side = range(1 << BITS)
    curve = spark.createDataFrame(
        [(x, y, z, hilbert_index((x, y, z), BITS)) for x in side for y in side for z in side],
        "lang_bin int, source_bin int, size_bin int, cell int")
    size_bin = F.least(F.floor(F.log2("size")), F.lit((1 << BITS) + 3)) - 4
    placed = (rows.join(_bins(rows, "lang"), "lang").join(_bins(rows, "source"), "source")
              .withColumn("size_bin", F.greatest(size_bin, F.lit(0)).cast("int"))
              .join(F.broadcast(curve), ["lang_bin", "source_bin", "size_bin"])
              .withColumn("mixed", F.xxhash64("doc_id"))
              .withColumn("bucket", F.col("cell") * SPREAD + F.pmod("mixed", F.lit(SPREAD))))
    ranked = with_positions(placed, [], "bucket", ["mixed", "doc_id"])
    # Shard s starts at row ceil(s * n / shards), so counts differ by one at most.
    n = max(rows.count(), 1)
    number = F.expr(f"row_before * {shards} div {n}L")
    first = F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", number.cast("int"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("row_before") - first).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "cell"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one folder per shard, each in the order of the curve."""
    places = shard(docs, shards).select("doc_id", "shard", "slot")
    (docs.join(places, "doc_id").repartitionByRange(shards, "shard", "slot")
     .sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard(read_table(spark, data_dir, "documents"))
