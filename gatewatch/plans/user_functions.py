"""Jobs built around user-written functions: a predicate object, a rich map and a flat
map with per-task set-up and tear-down, a pairwise reducer and a per-task sink.

Each reads the given tables and returns its rows; the sink job returns the content of
the external table after the job.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gatewatch import tables
from gatewatch.functions import band
from gatewatch.functions.render import render_reading
from gatewatch.functions.user import (EqualsPredicate, PairwiseReducer, RichFunction, filter_by,
                                      fold_by_key, map_with)
from gatewatch.operators import joins, routing
from gatewatch.plans.readings import IN_BAND_SQL, READING_COLUMNS_SQL, READING_OUT, readings
from gatewatch.session import scratch_path
from gatewatch.sinks.task_files import TaskFileWriter
from gatewatch.sinks.topic import TopicLog

# -- user predicate ---------------------------------------------------------


def udf_filter_device(spark: SparkSession, folder: str, device: str = "thm-north-a0010") -> DataFrame:
    """Readings kept by a user predicate object constructed with a device id."""
    return filter_by(readings(spark, folder).select(*READING_OUT), EqualsPredicate("device_id", device))


UDF_FILTER_DEVICE_SQL = f"SELECT {READING_COLUMNS_SQL} FROM thermo_readings WHERE device_id = 'thm-north-a0010'"

# -- rich map with a lookup loaded in set-up ---------------------------------

_CONTROL_OR_SPACE = "".join(chr(i) for i in range(0x21))


class CodeLabeller(RichFunction):
    """Labels passengers from the code table file, loaded once per task in ``open``.

    Per code the entry with the largest ``entry_no`` wins; its label is stripped of
    characters up to U+0020 and cut to its first character. A miss gives ×.
    """

    def __init__(self, lookup_path: str, default: str = joins.MISS):
        self.lookup_path = lookup_path
        self.default = default
        self.labels: dict | None = None

    def open(self, context) -> None:
        import pyarrow.parquet as pq

        from gatewatch.sinks.task_files import filesystem_of

        filesystem, path = filesystem_of(self.lookup_path)
        table = pq.read_table(path, columns=["entry_no", "code", "label"], filesystem=filesystem).to_pandas()
        table = table.sort_values("entry_no", kind="stable").drop_duplicates("code", keep="last")
        self.labels = {int(c): str(lbl).strip(_CONTROL_OR_SPACE)[:1]
                       for c, lbl in zip(table["code"], table["label"])}

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        codes = batch["gender_code"]
        label = [self.labels.get(int(c), self.default) if pd.notna(c) else self.default for c in codes]
        return pd.DataFrame({"passenger_id": batch["passenger_id"], "name": batch["name"],
                             "label": label, "address": batch["address"]})

    def close(self) -> None:
        self.labels = None


LABELLED_SCHEMA = "passenger_id long, name string, label string, address string"


def udf_rich_map_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers labelled by a rich map function that loads the code table per task."""
    p = tables.read_table(spark, folder, tables.PASSENGERS).select("passenger_id", "name", "gender_code", "address")
    return map_with(p, CodeLabeller(tables.table_path(folder, tables.CODE_LABELS)), LABELLED_SCHEMA)


UDF_RICH_MAP_LOOKUP_SQL = """
SELECT passenger_id, name,
       coalesce((SELECT substring(regexp_replace(c.label, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), 1, 1)
                 FROM code_labels c WHERE c.code = p.gender_code ORDER BY entry_no DESC LIMIT 1), '×') AS label,
       address
FROM passengers p
"""

# -- flat map that publishes from the middle of the job -----------------------


class DivertToTopic(RichFunction):
    """Passes in-band rows on and publishes the others' rendered text to a topic.

    The producer is opened in ``open`` and committed in ``close``, once per task.
    """

    def __init__(self, log_root: str, topic: str, columns: list[str]):
        self.log_root = log_root
        self.topic = topic
        self.columns = columns

    def open(self, context) -> None:
        self.producer = TopicLog(self.log_root).producer(self.topic)
        self.producer.open(context.partitionId())

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        keep = batch["_in_band"].astype(bool)
        self.producer.send([t.encode("utf-8") for t in batch.loc[~keep, "_text"]])
        return batch.loc[keep, self.columns]

    def close(self) -> None:
        self.producer.close(commit=self.succeeded)


def divert_with_flat_map(df: DataFrame, log_root: str, topic: str) -> DataFrame:
    cols = df.columns
    staged = df.select(*cols, band.in_band("temperature").alias("_in_band"),
                       render_reading("Reading").alias("_text"))
    return map_with(staged, DivertToTopic(log_root, topic, cols), df.schema)


def udtf_divert(spark: SparkSession, folder: str, topic: str = "out_of_band") -> DataFrame:
    """In-band readings returned by a user flat map that publishes the rest to a topic."""
    log_root = scratch_path(spark, "topics")
    return divert_with_flat_map(readings(spark, folder).select(*READING_OUT), log_root, topic)


UDTF_DIVERT_SQL = f"SELECT {READING_COLUMNS_SQL} FROM thermo_readings WHERE {IN_BAND_SQL}"

# -- pairwise reducer -----------------------------------------------------------


class HottestEarliest(PairwiseReducer):
    """Keeps the highest usable temperature and the earliest ts, blanking name and location."""

    def reduce(self, before: dict, after: dict) -> dict:
        temps = [t for t in (before["temperature"], after["temperature"]) if t is not None and t == t]
        return {"seq": before["seq"], "device_id": before["device_id"],
                "temperature": max(temps) if temps else None, "name": "",
                "ts": min(before["ts"], after["ts"]), "location": ""}


def udaf_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's readings folded in arrival order with a user pairwise reducer."""
    df = readings(spark, folder).select("seq", "device_id", "temperature", "name", "ts", "location")
    folded = fold_by_key(df, "device_id", "seq", HottestEarliest())
    return folded.select("device_id", "temperature", "name", "ts", "location")


UDAF_REDUCE_SQL = """
SELECT device_id,
       CASE WHEN count(*) = 1 THEN any_value(temperature)
            ELSE max(CASE WHEN NOT isnan(temperature) THEN temperature END) END AS temperature,
       CASE WHEN count(*) = 1 THEN any_value(name) ELSE '' END AS name,
       CASE WHEN count(*) = 1 THEN any_value(ts) ELSE min(ts) END AS ts,
       CASE WHEN count(*) = 1 THEN any_value(location) ELSE '' END AS location
FROM thermo_readings GROUP BY device_id
"""

# -- user sink -----------------------------------------------------------------

ROW_SINK_COLUMNS = ["seq", "device_id", "temperature", "name", "ts", "location"]
ROW_SINK_SCHEMA = pa.schema([("seq", pa.int64()), ("device_id", pa.string()), ("temperature", pa.float64()),
                             ("name", pa.string()), ("ts", pa.int64()), ("location", pa.string())])


class KeyedRowSink(RichFunction):
    """Writes rows to an external table keyed by ``seq``: one connection per task.

    Here the table is a folder of per-task files (see ``TaskFileWriter``); reading
    it resolves a key written more than once to one row.
    """

    arrow = True

    def __init__(self, table_root: str):
        self.table_root = table_root

    def open(self, context) -> None:
        self.connection = TaskFileWriter(self.table_root, ROW_SINK_SCHEMA)
        self.connection.open(context.partitionId())
        self.written = 0

    def process(self, batch: pa.RecordBatch) -> None:
        self.connection.write(pa.Table.from_batches([batch]))
        self.written += batch.num_rows
        return None

    def close(self) -> None:
        self.connection.close(commit=self.succeeded)


def write_with_sink(df: DataFrame, sink: RichFunction) -> None:
    """Run a user sink over every partition (an action; its output rows are discarded)."""
    map_with(df, sink, "written long").write.format("noop").mode("overwrite").save()


def read_keyed_rows(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(table_root).dropDuplicates(["seq"])


def custom_row_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Abnormal readings written by a user sink to a table keyed by seq, read back after the job."""
    root = scratch_path(spark, "row-sink")
    abnormal = routing.filter_out_of_band(readings(spark, folder)).select(*ROW_SINK_COLUMNS)
    write_with_sink(abnormal, KeyedRowSink(root))
    return read_keyed_rows(spark, root)


CUSTOM_ROW_SINK_SQL = f"""
SELECT DISTINCT seq, device_id, temperature, name, ts, location FROM thermo_readings WHERE NOT {IN_BAND_SQL}
"""
