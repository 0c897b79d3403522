"""What tasks hand to Python and to each other is bounded: batches in bytes, and texts stay where they are read."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatewatch.llm import linking, mixing, shingle_join
from gatewatch.llm.staging import BATCH_BYTES, map_batches, parted


@pytest.fixture
def few_broadcasts(spark):
    """Tables count as large from 20 kB."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")
    yield
    spark.conf.set(name, before)


def texts(spark, n):
    """Made-up documents; every tenth repeats the one before with another id."""
    rng = random.Random(3)
    rows = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(n)]
    return spark.createDataFrame([(i, rows[i - (i % 10 == 9)], "en", "web") for i in range(n)], "doc_id long, text string, lang string, source string")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batches_of_long_texts_are_bounded_in_bytes(spark):
    docs = spark.range(0, 2000, 1, 1).selectExpr("id", "repeat('0123456789', 1000) text")

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    got = map_batches(docs, measure, "rows long, bytes long").collect()
    assert sum(r.rows for r in got) == 2000
    assert max(r.bytes for r in got) < BATCH_BYTES + 20_000


def test_named_rows_are_told_apart(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") > 0, F.xxhash64("id")).alias("h"))
    some, rest = parted(rows, rows.where("id % 100 = 7").select("h"), "h")
    some, rest = ({r.id for r in part.collect()} for part in (some, rest))
    assert some | rest == set(range(5000)) and not some & rest and 0 in rest
    assert set(range(7, 5000, 100)) <= some and len(some) < 60


def test_mixture_draws_texts_where_they_are_read(spark, few_broadcasts):
    docs = texts(spark, 6000)
    got = mixing.mixed(docs)
    assert "SortMergeJoin" not in plan(got)
    kept = mixing.mixture(docs).where("kept").select("doc_id")
    assert sorted(r.doc_id for r in got.collect()) == sorted(r.doc_id for r in kept.collect())


def test_only_near_duplicates_are_joined(spark, few_broadcasts):
    docs = texts(spark, 30_000)
    got = shingle_join.one_per_group(docs)
    assert not [x for x in plan(got).splitlines() if "SortMergeJoin" in x and "LeftAnti" in x]
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == [i for i in range(30_000) if i % 10 != 9]


def test_keys_of_one_node_are_dropped_before_the_join(spark, monkeypatch):
    seen = []

    def counted(df, names, column):
        some, rest = parted(df, names, column)
        seen.append((some.count(), df.count()))
        return some, rest

    monkeypatch.setattr(linking, "parted", counted)
    docs = texts(spark, 300).withColumn("text", F.concat_ws(" ", *["text", F.col("doc_id").cast("string")] * 4))
    edited = docs.where("doc_id < 20").select(F.col("doc_id") + 1000, F.concat("text", F.lit(" end")), "lang", "source")
    assert shingle_join.shingle_groups(docs.union(edited)).where("doc_id >= 1000 AND component_id = doc_id - 1000").count() == 20
    assert 0 < seen[0][0] < seen[0][1] / 2
