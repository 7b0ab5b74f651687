"""Streaming feeds and keyed upserts on small made-up exports, with a stop and restart."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from shiftboard.streaming import report_upsert as ru

CASES = "source_file string, case_no string, closed_at timestamp_ntz, owner string, status string"


def cases(spark, rows):
    return spark.createDataFrame(rows, CASES)


def test_report_store_reads_a_batch_once(spark):
    root, read = tempfile.mkdtemp(prefix="store-"), spark.sparkContext.accumulator(0)

    def count(owner):
        read.add(1)
        return owner

    # Not deterministic for Spark, so that no filter calls it a second time.
    counted = F.udf(count, "string").asNondeterministic()
    roster = spark.createDataFrame([("T", "adt_x", "Ann X")], "team string, login string, attendance_name string")
    for day in (3, 4):
        batch = cases(spark, [(f"f{day}", f"c{i}", dt.datetime(2024, 6, day, 9), "ADT_X", "Spam") for i in range(5)])
        ru.apply_batch(spark, {"closed_cases": batch.withColumn("owner", counted("owner"))}, roster, root, f"b{day}")
    assert read.value == 10
    assert [(r.date.day, r.agent, r.cases_spam) for r in ru.read_report(spark, root).collect()] == [(3, "ann x", 5), (4, "ann x", 5)]
