"""Jobs of consumer groups on the gate topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch import tables
from gatewatch.plans.feeds import PARSED_LINES_SQL
from gatewatch.session import scratch_path
from gatewatch.sinks.topic import TopicLog
from gatewatch.streaming.consumer import ConsumerGroup, consume_readings, read_routed


def resume_topic_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that the group had not read, once, as a normal reading, an abnormal one or a rejected line."""
    root = scratch_path(spark, "consumer")
    group = ConsumerGroup(spark, f"{root}/offsets")
    group.commit(tables.read_table(spark, folder, tables.GROUP_OFFSETS), "before")
    messages = tables.stream_table(spark, folder, tables.MESSAGES)
    consume_readings(messages, group, f"{root}/routed", TopicLog(f"{root}/topics"), "abnormal", f"{root}/checkpoint")
    return read_routed(spark, f"{root}/routed").select("topic", "partition", "offset", "route", "value")


_UNREAD_SQL = """(SELECT DISTINCT ROW(m.partition, m.offset) AS seq, m.topic, m.value AS line
  FROM topic_messages m JOIN group_offsets g ON m.topic = g.topic AND m.partition = g.partition AND m.offset >= g.next_offset)"""

RESUME_TOPIC_CONSUMER_SQL = f"""
SELECT topic, seq[1] AS partition, seq[2] AS "offset",
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN temperature >= 36.3::DOUBLE AND temperature <= 37.2::DOUBLE THEN 'normal'
            ELSE 'abnormal' END AS route, line AS value
FROM ({PARSED_LINES_SQL.replace("thermo_lines", _UNREAD_SQL)})
"""
