"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of a document's hash. Only a shard that is larger than the limit
splits on one more bit, so hot content costs extra bits where it is and nowhere else. The sizes are summed
for eight more bits at a time, over the documents of those shards alone that are still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatewatch.llm.staging import documents, stage

SHARD_BYTES = 128 << 20
#: What a document takes besides its text.
ROW_BYTES = 32
_STEP = 8


def _prefix(hashed: Column, bits: Column | int) -> Column:
    return F.when(F.lit(bits) == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", hashed, (64 - F.lit(bits)).cast("int")))


def shard(docs: DataFrame, most: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard``, such that the texts of no shard exceed ``most`` bytes, ``ROW_BYTES`` a row included.

    ``shard`` is ``s`` and the leading bits that its documents' hashes share, so shards can later split in
    place. A column of that name in ``docs`` is replaced. A document larger than the limit has a shard to
    itself. Rows repeated so often that they exceed a shard have equal hashes, which no bit can part; they
    fill numbered pages of that shard, ``s<bits>.<page>``, one after the other. Null texts count as empty.
    """
    docs = docs.drop("shard")
    hashed, size = F.xxhash64("doc_id", "text"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    left = docs.select(hashed.alias("h"), size.alias("size"))
    levels: list[DataFrame] = []
    for bits in range(_STEP, 65, _STEP):
        slots = left.groupBy(_prefix(F.col("h"), bits).alias("slot")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min("h").alias("low"), F.max("h").alias("high"))
        # The size of every shard that a slot could be in, from the widest.
        depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(bits - _STEP if bits == _STEP else bits - _STEP + 1), F.lit(bits))))
        whole = Window.partitionBy("depth", F.call_function("shiftrightunsigned", F.col("slot"), (bits - F.col("depth")).cast("int")))
        fits = (F.sum("size").over(whole) <= most) | (F.min("low").over(whole) == F.max("high").over(whole))
        slots = depths.withColumn("fits", fits).groupBy("slot").agg(
            F.min(F.when(F.col("fits"), F.col("depth"))).alias("depth"), F.first("size").alias("size"),
            F.first("n").alias("n"), (F.min("low") == F.max("high")).alias("single"))
        name = F.concat(F.lit("s"), F.when(F.col("depth") > 0, F.lpad(F.bin(F.call_function(
            "shiftrightunsigned", F.col("slot"), (bits - F.col("depth")).cast("int"))), F.col("depth"), F.lit("0"))).when(F.col("depth") == 0, ""))  # null: no depth so far fits
        paged = F.col("single") & (F.col("n") > 1) & (F.col("size") > most)
        slots = stage(slots.select("slot", name.alias("name"), paged.alias("paged")), "directory")
        levels.append(slots)
        more = slots.where("name IS NULL").select("slot")
        if more.isEmpty():
            break
        left = left.withColumn("slot", _prefix(F.col("h"), bits)).join(more, "slot", "left_semi").select("h", "size")

    out = docs.select(F.struct("*").alias("doc"), hashed.alias("h"), size.alias("size"))
    found, paged = [], []
    for k, slots in enumerate(levels):
        own = slots.where("name IS NOT NULL").select(*(F.col(c).alias(f"{c}{k}") for c in slots.columns))
        out = out.join(own, _prefix(F.col("h"), _STEP * (k + 1)) == F.col(f"slot{k}"), "left")
        found.append(F.col(f"name{k}"))
        paged.append(F.col(f"paged{k}"))
    out = out.select("doc", "h", "size", F.coalesce(*found).alias("shard"), F.coalesce(*paged).alias("paged"))
    if all(slots.where("paged").isEmpty() for slots in levels):
        return out.select("doc.*", "shard")
    return out.where("NOT paged").select("doc.*", "shard").union(_paged(out.where("paged"), most))


def _paged(repeated: DataFrame, most: int) -> DataFrame:
    """Repeated rows on pages of their shard, each as full as ``most`` allows.

    Rows are numbered within the task that first wrote them, and the numbers of each task begin where those of the
    one before end, so no task holds all repeats of a row.
    """
    rows = stage(repeated.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "repeats")
    before = Window.partitionBy("h").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("h", "part").count().select("h", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    number = F.col("begin") + F.row_number().over(Window.partitionBy("h", "part").orderBy("at")) - 1
    page = F.floor(number / F.greatest(F.floor(F.lit(most) / F.col("size")), F.lit(1)))
    return rows.join(begins, ["h", "part"]).select("doc", "shard", page.alias("page")).select(
        "doc.*", F.concat("shard", F.lit("."), F.col("page").cast("string")).alias("shard"))


def write_shards(docs: DataFrame, path: str) -> None:
    """Write documents that have a ``shard`` to a new folder, each shard to a folder of its own by one task."""
    docs.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its size in bytes."""
    return shard(documents(spark, folder)).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
