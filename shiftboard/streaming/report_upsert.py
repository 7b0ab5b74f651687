"""Incremental maintenance of the canonical daily report.

Exports arrive as batches of source files.  For each batch the store keeps:

* ``partials/``: additive per-(source file, date, login) aggregates, one
  partition per source file, so re-applying a file overwrites its own
  partials instead of adding to them;
* ``calls/``: the call feed rows of the call statistics sheets received so
  far, one partition per sheet (a sheet arrives whole and is parsed once);
* ``report/``: the canonical report by day, with the login kept as key;
* ``ledger/``: which source files of which table were applied, and when.

Only the (date, login) keys touched by a batch are recomputed, from the
partials of all files received so far, and merged into the report: changed
keys are replaced, new keys inserted and all other keys left untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.operators.broadcast import bounded_broadcast, fits_broadcast
from shiftboard.operators.combine import restrict_to_logins
from shiftboard.plans import feeds as fd
from shiftboard.plans import report as rp
from shiftboard.sources.tables import TABLE_TYPES
from shiftboard.streaming.upsert import table_exists, upsert_by_key

ACTIVITY_TABLES = tuple(t for t in rp.REPORT_TABLES if t != "roster")
REPORT_STORE_SCHEMA = rp.REPORT_SCHEMA + ", login string, gone boolean"
LEDGER_SCHEMA = "table_name string, source_file string, batch_id string"


def _ddl(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in TABLE_TYPES[name].items())


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], _ddl(name))


def applied_files(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/ledger"
    if table_exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def apply_batch(spark: SparkSession, batch: dict[str, DataFrame], roster: DataFrame, root: str,
                batch_id: str) -> int:
    """Merge one batch of newly arrived export rows into the report store; returns new files applied.

    ``batch`` maps raw table names to the rows of the batch's source files
    (tables without new files may be absent); ``roster`` is the raw roster.
    """
    done = applied_files(spark, root)
    fresh = {}
    for name in ACTIVITY_TABLES:
        rows = batch.get(name)
        if rows is None:
            fresh[name] = _empty(spark, name)
            continue
        seen = done.where(F.col("table_name") == name).select("source_file")
        fresh[name] = rows.join(seen, "source_file", "left_anti")
    new_files = reduce(lambda a, b: a.unionByName(b), [
        fresh[name].select(F.lit(name).alias("table_name"), "source_file").distinct() for name in ACTIVITY_TABLES])
    new_files = new_files.checkpoint(eager=True)
    n_new = new_files.count()
    if n_new == 0:
        return 0

    snapshot = fd.roster_snapshot(roster)
    small = fits_broadcast(snapshot)
    good = rp.unique_roster(snapshot)
    logins = bounded_broadcast(good.select("login"), small=small)
    # Two tables may use one file name, so partial counts are kept by table and file.
    tables = {name: df.withColumn("source_file", F.concat_ws(":", F.lit(name), "source_file")) for name, df in fresh.items()}
    tables["roster"] = roster
    rows = restrict_to_logins(rp.canonical_source_rows(tables, rp.roster_names(snapshot), small_roster=small), logins)
    # The batch's rows are read and its sheets parsed once; all that follows uses the results.
    partials = rp.canonical_partials(rows, extra_keys=("source_file",)).checkpoint(eager=True)
    calls = fd.call_metrics(fresh["call_grid"], keep=("source_file",)).checkpoint(eager=True)
    for name, part in (("partials", partials), ("calls", calls)):
        (part.hint("rebalance", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(f"{root}/{name}"))

    call_keys = restrict_to_logins(calls.select("date", "agent"), logins)
    touched = partials.select("date", "agent").unionByName(call_keys).distinct().checkpoint(eager=True)

    all_partials = spark.read.schema(partials.schema).parquet(f"{root}/partials")
    all_calls = spark.read.schema(calls.schema).parquet(f"{root}/calls")
    key_match = lambda df: [df["date"].eqNullSafe(touched["date"]), df["agent"] == touched["agent"]]
    metrics = rp.canonical_finalize(all_partials.join(touched, key_match(all_partials), "left_semi"))
    unique_calls = rp.unique_calls(all_calls.join(touched, key_match(all_calls), "left_semi"))
    updates = rp.assemble_canonical(metrics, unique_calls, good, keep_login=True, small_roster=small)
    updates = updates.withColumn("gone", F.lit(False)).checkpoint(eager=True)
    # A key may lose its row, when its only call row turns out to be repeated.
    lost = touched.join(updates, [touched["date"].eqNullSafe(updates["date"]), touched["agent"] == updates["login"]], "left_anti")
    updates = updates.unionByName(lost.select("date", F.col("agent").alias("login"), F.lit(True).alias("gone")), allowMissingColumns=True)
    upsert_by_key(updates, f"{root}/report", ["date", "login"], partition_col="date", schema=REPORT_STORE_SCHEMA)
    new_files.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{root}/ledger")
    return n_new


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The maintained report, sorted like the batch report."""
    if not table_exists(spark, f"{root}/report"):
        return spark.createDataFrame([], rp.REPORT_SCHEMA)
    report = spark.read.schema(REPORT_STORE_SCHEMA).parquet(f"{root}/report")
    return rp.sort_report(report.where("NOT gone").select(*rp.REPORT_COLUMNS))
