"""Passenger jobs: joins and lookups against the gender-code table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import tables
from gatewatch.functions.text import strip_controls
from gatewatch.operators import joins, parse
from gatewatch.session import scratch_path

# The code table does not grow; anything past this many rows is refused as a lookup.
MAX_CODE_ROWS = 100_000


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger roster."""
    return tables.read_table(spark, folder, tables.PASSENGERS)


def code_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The gender-code table, in entry order."""
    return tables.read_table(spark, folder, tables.CODE_LABELS)


def join_inner_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers matched with every code-table row of their gender code."""
    p = passengers(spark, folder)
    c = code_labels(spark, folder)
    return joins.join_inner(p, c, "gender_code", "code", MAX_CODE_ROWS) \
        .select("passenger_id", "name", "label", "address")


JOIN_INNER_CODES_SQL = """
SELECT passenger_id, name, label, address FROM passengers p JOIN code_labels c ON p.gender_code = c.code
"""


def last_label_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """One label per code: that of the entry with the largest entry number."""
    return joins.latest_per_key(code_labels(spark, folder), "code", "entry_no", ["label"])


def lookup_codes_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's gender code replaced by its label; the last entry wins; a miss gives ×."""
    p = passengers(spark, folder)
    labelled = joins.lookup(p, last_label_per_code(spark, folder), "gender_code", "code", "label", "label",
                            max_rows=MAX_CODE_ROWS)
    return labelled.select("passenger_id", "name", "label", "address")


LAST_LABEL_SQL = """
SELECT code, label FROM code_labels QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_no DESC) = 1
"""

LOOKUP_CODES_BROADCAST_SQL = f"""
SELECT passenger_id, name, coalesce(l.label, '×') AS label, address
FROM passengers p LEFT JOIN ({LAST_LABEL_SQL}) l ON p.gender_code = l.code
"""


def passenger_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per label after the lookup, misses included."""
    return lookup_codes_broadcast(spark, folder).groupBy("label").agg(F.count(F.lit(1)).alias("passengers"))


PASSENGER_LABEL_COUNTS_SQL = f"SELECT label, count(*) AS passengers FROM ({LOOKUP_CODES_BROADCAST_SQL}) GROUP BY label"

OUTER_COLUMNS = ["passenger_id", "name", "gender_code", "address", "entry_no", "code", "label"]


def _outer(spark: SparkSession, folder: str, how: str) -> DataFrame:
    p = passengers(spark, folder).select("passenger_id", "name", "gender_code", "address")
    return joins.join_outer(p, code_labels(spark, folder), "gender_code", "code", how, MAX_CODE_ROWS) \
        .select(*OUTER_COLUMNS)


def join_outer_left(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers left-outer-joined with the code table on gender code."""
    return _outer(spark, folder, "left")


def join_outer_right(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers right-outer-joined with the code table on gender code."""
    return _outer(spark, folder, "right")


def join_outer_full(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers full-outer-joined with the code table on gender code."""
    return _outer(spark, folder, "full")


def _outer_sql(how: str) -> str:
    return f"""
SELECT passenger_id, name, gender_code, address, entry_no, code, label
FROM passengers p {how} OUTER JOIN code_labels c ON p.gender_code = c.code
"""


JOIN_OUTER_LEFT_SQL = _outer_sql("LEFT")
JOIN_OUTER_RIGHT_SQL = _outer_sql("RIGHT")
JOIN_OUTER_FULL_SQL = _outer_sql("FULL")


def cross_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a passenger and a code-table row (the code table is broadcast)."""
    p = passengers(spark, folder).select("passenger_id")
    return joins.join_cross(p, code_labels(spark, folder), MAX_CODE_ROWS) \
        .select("passenger_id", "entry_no", "code", "label")


CROSS_CODES_SQL = "SELECT passenger_id, entry_no, code, label FROM passengers CROSS JOIN code_labels"


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw registration-line feed."""
    return tables.read_table(spark, folder, tables.PASSENGER_FEED)


def parse_passenger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed registrations from raw lines; rejected lines keep their text and reason."""
    parsed = parse.parse_passengers(feed(spark, folder), keep=["seq"])
    return parsed.select("seq", "line", "passenger_id", "name", "gender_code", "address", "reason")


_STRIP = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

PARSED_PASSENGERS_SQL = f"""
WITH b AS (SELECT seq, line, string_split(line, ',') AS p FROM passenger_feed WHERE regexp_matches(line, '[^\\x00-\\x20]')),
f AS (SELECT seq, line, len(p) AS n, {_STRIP.format(c='p[1]')} AS f1, {_STRIP.format(c='p[2]')} AS f2,
             {_STRIP.format(c='p[3]')} AS f3, {_STRIP.format(c='p[4]')} AS f4 FROM b),
t AS (SELECT *, CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS id0,
                CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS g0 FROM f),
r AS (SELECT *, CASE WHEN n < 4 THEN 'too_few_fields' WHEN id0 IS NULL THEN 'bad_id'
                     WHEN g0 IS NULL THEN 'bad_gender_code' END AS reason FROM t)
SELECT seq, line, CASE WHEN reason IS NULL THEN id0 END AS passenger_id, CASE WHEN reason IS NULL THEN f2 END AS name,
       CASE WHEN reason IS NULL THEN g0 END AS gender_code, CASE WHEN reason IS NULL THEN f4 END AS address, reason
FROM r
"""

PARSE_PASSENGER_LINES_SQL = PARSED_PASSENGERS_SQL


def accepted_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations parsed from the feed, blank and rejected lines dropped."""
    return parse.accepted(parse.parse_passengers(feed(spark, folder), keep=["seq"]))


def enrich_feed_changing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations labelled with the latest code update received at or before them."""
    updates = tables.read_table(spark, folder, tables.CODE_UPDATES)
    regs = accepted_registrations(spark, folder)
    labelled = joins.lookup_as_of(regs, updates, "gender_code", "seq", "label", "label",
                                  update_key="code")
    return labelled.select("seq", "passenger_id", "name", "label", "address")


ENRICH_FEED_CHANGING_CODES_SQL = f"""
SELECT p.seq, passenger_id, name, coalesce(u.label, '×') AS label, address
FROM (SELECT * FROM ({PARSED_PASSENGERS_SQL}) WHERE reason IS NULL) p
ASOF LEFT JOIN code_updates u ON p.gender_code = u.code AND p.seq >= u.seq
"""

def current_labels(labels: DataFrame, updates: DataFrame) -> DataFrame:
    """``code`` and ``label``: its last update, even one without a label, or else its last entry in the code table."""
    entries = labels.select("code", "label", F.lit(0).alias("source"), F.col("entry_no").cast("long").alias("at"))
    changes = updates.select("code", "label", F.lit(1).alias("source"), F.col("seq").alias("at"))
    return entries.union(changes).groupBy("code").agg(F.max_by("label", F.struct("source", "at")).alias("label"))


def merge_registrations(roster: DataFrame, lines: DataFrame) -> DataFrame:
    """The roster (``passenger_id, name, gender_code, address``) after the last accepted line of each passenger.

    A line gives name and gender code. Its address, which parsing cuts at a comma, counts only where the roster has none.
    Merging the same lines again changes nothing.
    """
    new = joins.latest_per_key(lines, "passenger_id", "seq", ["name", "gender_code", "address"]).withColumn("told", F.lit(True))
    both = roster.alias("old").join(new.alias("new"), "passenger_id", "full")

    def told(column: str) -> Column:
        return F.when(F.col("told"), F.col(f"new.{column}")).otherwise(F.col(f"old.{column}")).alias(column)

    return both.select("passenger_id", told("name"), told("gender_code"), F.coalesce("old.address", "new.address").alias("address"))


def refresh_roster(roster: DataFrame, feed_lines: DataFrame, quarantine: str) -> DataFrame:
    """The roster after the registration lines (``seq, line``); rejected lines go to the folder ``quarantine`` with their reason."""
    parsed = parse.parse_passengers(feed_lines, keep=["seq"])
    parse.rejected(parsed).select("seq", "line", "reason").write.mode("overwrite").parquet(quarantine)
    return merge_registrations(roster, parse.accepted(parsed))


def refresh_passenger_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The roster brought up to date from the registration feed, with the current label of each gender code."""
    root = scratch_path(spark, "roster")
    merged = refresh_roster(passengers(spark, folder), feed(spark, folder), f"{root}/rejected")
    labels = current_labels(code_labels(spark, folder), tables.read_table(spark, folder, tables.CODE_UPDATES))
    labelled = joins.lookup(merged, labels, "gender_code", "code", "label", "label", max_rows=MAX_CODE_ROWS)
    return labelled.select("passenger_id", "name", "gender_code", "label", "address")


REFRESH_PASSENGER_ROSTER_SQL = f"""
WITH l AS (SELECT * FROM ({PARSED_PASSENGERS_SQL}) WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY seq DESC) = 1),
m AS (SELECT passenger_id, CASE WHEN l.seq IS NULL THEN p.name ELSE l.name END AS name,
             CASE WHEN l.seq IS NULL THEN p.gender_code ELSE l.gender_code END AS gender_code, coalesce(p.address, l.address) AS address
      FROM passengers p FULL JOIN l USING (passenger_id)),
u AS (SELECT code, label FROM code_updates QUALIFY row_number() OVER (PARTITION BY code ORDER BY seq DESC) = 1)
SELECT passenger_id, name, gender_code, coalesce(CASE WHEN u.code IS NULL THEN e.label ELSE u.label END, '×') AS label, address
FROM m LEFT JOIN u ON m.gender_code = u.code LEFT JOIN ({LAST_LABEL_SQL}) e ON m.gender_code = e.code
"""

FIRST_CHAR_LABEL_SQL = f"""
SELECT code, substring({_STRIP.format(c='label')}, 1, 1) AS label FROM code_labels
QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_no DESC) = 1
"""


def first_character_labels(labels: DataFrame) -> DataFrame:
    """Labels stripped of characters up to U+0020 and cut to one code point."""
    return labels.select("code", F.substring(strip_controls("label"), 1, 1).alias("label"))
