"""A lookup fed by a stream: either input may run ahead, and nothing written is taken back. Lines and codes are invented."""

from gatewatch.session import scratch_path
from gatewatch.streaming.lookups import label_registrations, read_labelled


def test_registrations_wait_for_the_updates_before_them(spark):
    root = scratch_path(spark, "changing")

    def arrive(kind, k, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{kind}/{k}")

    def run():
        feed, updates = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/{kind}")
                         for kind, schema in (("feed", "seq long, line string"), ("codes", "seq long, code int, label string")))
        label_registrations(feed, updates, f"{root}/store", f"{root}/checkpoint")
        return {r.seq: r.label for r in read_labelled(spark, f"{root}/store").collect()}

    def lines(*seqs):
        return [(s, f"{s},ann,{1 + (s > 90)},here") for s in seqs]

    arrive("codes", 0, [(5, 1, "old")], "seq long, code int, label string")
    arrive("feed", 0, [*lines(3, 5, 8, 12, 12), (4, " "), (6, "x,y")], "seq long, line string")
    assert run() == {3: "×", 5: "old"}  # 8 and 12 wait: an update may still come before them
    arrive("codes", 1, [(10, 1, "new")], "seq long, code int, label string")
    arrive("feed", 1, lines(15, 99), "seq long, line string")
    assert run() == {3: "×", 5: "old", 8: "old"}
    arrive("codes", 2, [(13, 1, None), (14, 2, "two")], "seq long, code int, label string")
    assert run() == {3: "×", 5: "old", 8: "old", 12: "new"}
    ended = sorted((r.seq, r.label) for r in read_labelled(spark, f"{root}/store", ended=True).collect())
    assert ended == [(3, "×"), (5, "old"), (8, "old"), (12, "new"), (12, "new"), (15, "×"), (99, "two")]
