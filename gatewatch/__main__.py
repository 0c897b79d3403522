"""Command-line jobs: ``python -m gatewatch <job> <arguments>`` (or through spark-submit).

  word-count INPUT_FOLDER OUTPUT_FOLDER
      Count words over every text file of INPUT_FOLDER and write ``(word,count)``
      lines to OUTPUT_FOLDER, replacing it.
  change-alerts DATA_FOLDER OUTPUT_FOLDER
      Change alerts per traveller over the typed reading feed, written as parquet.
  screen-lines DATA_FOLDER OUTPUT_FOLDER
      Parse the reading lines, keep out-of-band readings and write them as parquet,
      with rejected lines and their reasons in OUTPUT_FOLDER/rejected.
"""

from __future__ import annotations

import sys

from gatewatch.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in ("word-count", "change-alerts", "screen-lines"):
        print(__doc__)
        return 2
    job, source, target = argv
    spark = build_session(f"gatewatch-{job}")
    if job == "word-count":
        from gatewatch.plans.text_jobs import word_count_job

        word_count_job(spark, source, target)
    elif job == "change-alerts":
        from gatewatch.plans.alerts import change_alerts

        change_alerts(spark, source).write.mode("overwrite").parquet(target)
    else:
        from gatewatch.functions.band import outside_numeric
        from gatewatch.operators import parse
        from gatewatch.plans.feeds import lines

        parsed = parse.parse_readings(lines(spark, source)).persist()
        parse.accepted(parsed).filter(outside_numeric("temperature")) \
            .write.mode("overwrite").parquet(f"{target}/out_of_band")
        parse.rejected(parsed).write.mode("overwrite").parquet(f"{target}/rejected")
        parsed.unpersist()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
