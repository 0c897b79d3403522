"""Text folder sources and the word-count file job, on small files written by the test."""

import os

from gatewatch.operators.running import tokenize


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_tokenize_positions(spark):
    # A no-break space stays inside a word; a vertical tab separates words.
    df = spark.createDataFrame([(1, "  a\u00a0b \t c\x0bd  "), (2, "   ")], "line_id long, line string")
    got = [(r.line_id, r.position, r.word) for r in tokenize(df, "line", ["line_id"]).orderBy("position").collect()]
    assert got == [(1, 1, "a\u00a0b"), (1, 2, "c"), (1, 3, "d")]
