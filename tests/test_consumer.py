"""Consumer groups: restarts, replays and unknown partitions, on invented gate messages."""

import os

import pytest

from gatewatch.plans import consumers
from gatewatch.session import scratch_path
from gatewatch.sinks.topic import TopicLog
from gatewatch.streaming import consumer
from tests.compare import assert_same, duck

SCHEMA = "topic string, partition long, offset long, value string"


def value(offset):
    return ["d,36.5,ann,1,x", "d,39.0,bo,2,y", "d,abc,cy,3,z", " \t"][offset % 4]


class Flaky(TopicLog):
    """A topic that cannot be reached for some of its batches."""

    failures = 0

    def publish(self, records, topic, batch_id=0):
        super().publish(records, topic, batch_id)
        if self.failures:
            self.failures -= 1
            raise ConnectionError("no broker")


def job(spark, root, checkpoint, log, files=1):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files).option("recursiveFileLookup", "true").parquet(f"{root}/in")
    consumer.consume_readings(stream, consumer.ConsumerGroup(spark, f"{root}/offsets"), f"{root}/out", log, "hot", f"{root}/{checkpoint}")


def test_each_unread_message_is_routed_once_whatever_stops_the_job(spark):
    root = scratch_path(spark, "group")
    group, log = consumer.ConsumerGroup(spark, f"{root}/offsets"), Flaky(f"{root}/topics")
    group.commit(spark.createDataFrame([("a", 0, 3), ("a", 1, 50)], "topic string, partition long, next_offset long"), "before")

    def add(name, rows):
        spark.createDataFrame([(t, p, o, value(o)) for t, p, o in rows], SCHEMA).coalesce(1).write.parquet(f"{root}/in/{name}")

    # Offsets out of order across files, repeats, a partition read past its end and one that the group does not know.
    add(0, [("a", 0, 9), ("a", 0, 9), ("a", 0, 2), ("a", 1, 7), ("b", 0, 4)])
    add(1, [("a", 0, 5), ("a", 0, 9), ("a", 0, 6), ("b", 0, 5)])
    log.failures = 1
    with pytest.raises(Exception, match="no broker"):
        job(spark, root, "first", log)
    job(spark, root, "first", log)
    add(2, [("a", 0, 8), ("a", 0, 10), ("a", 1, 51), ("a", 0, 11)])
    job(spark, root, "first", log)
    want = [("a", 0, 5, "abnormal"), ("a", 0, 6, "rejected"), ("a", 0, 8, "normal"), ("a", 0, 9, "abnormal"), ("a", 0, 10, "rejected")]

    def routed():
        return sorted((r.topic, r.partition, r.offset, r.route) for r in consumer.read_routed(spark, f"{root}/out").collect())

    assert routed() == sorted(want)
    assert sorted(map(tuple, group.offsets().collect())) == [("a", 0, 12), ("a", 1, 52), ("b", 0, 6)]
    # Another consumer of the group reads only what is new, now also in the partition that had no offset.
    add(3, [("a", 0, 12), ("b", 0, 9), ("a", 0, 9)])
    job(spark, root, "second", log, files=9)
    assert routed() == sorted([*want, ("a", 0, 12, "normal"), ("b", 0, 9, "abnormal")])
    assert sorted(bytes(r.key).decode() for r in log.read(spark, "hot").collect()) == ["a/0/5", "a/0/9", "b/0/9"]
    reasons = {r.reason for r in consumer.read_routed(spark, f"{root}/out").where("route = 'rejected'").collect()}
    assert reasons == {"bad_temperature"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    assert_same(consumers.resume_topic_consumer(spark, path), duck(path), consumers.RESUME_TOPIC_CONSUMER_SQL)
