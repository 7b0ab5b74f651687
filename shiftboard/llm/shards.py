"""Training shards that all hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shiftboard.session import shared_dir


def _numbered(rows: DataFrame, group: list[str], cell: str, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 within their group, in the order of (cell, order).

    Only rows of one cell are sorted together; the rows of earlier cells are
    counted.  Groups of any size are thus spread over tasks.
    """
    cells = rows.groupBy(*group, cell).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    within = F.row_number().over(Window.partitionBy(*group, cell).orderBy(*order))
    return rows.withColumn("_within", within).join(cells, [*group, cell]).withColumn(name, F.col("_before") + F.col("_within") - 1).drop("_before", "_within", cell)


def interleave_sources(docs: DataFrame, n_shards: int = 40, seed: int = 17, cell_rows: int = 20_000) -> DataFrame:
    """Deal documents into shards of equal row counts with the same share of every source.

    Rows are shuffled by a seeded hash and ranked within their source.  A row
    at rank r of n gets the fraction (r + 0.5) / n, and the corpus in order of
    that fraction is cut into ``n_shards`` stretches.

    ``docs`` needs doc_id, text and source.  Returns doc_id, source, size (UTF-8
    bytes plus 16), text_crc32, shard and slot (from 0 without gaps).  Null text
    has no bytes, rows without source form a source of their own, repeated rows
    are dealt one by one, and shard counts differ by one at most.
    """
    shared_dir(docs.sparkSession)
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    # Small rows without text; both passes below read them from the shared folder.
    rows = docs.select("doc_id", "source", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                       F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source")).checkpoint()
    total = rows.count()
    cells = max(1024, total // cell_rows)
    mixed = F.xxhash64("doc_id", "text_crc32", F.lit(seed))
    rows = rows.withColumn("_mixed", mixed).withColumn("_cell", F.pmod(F.shiftrightunsigned("_mixed", 20), F.lit(cells)))
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_of"))
    rows = _numbered(rows, ["_source"], "_cell", ["_mixed", "doc_id"], "_rank").join(sizes, "_source")
    rows = rows.withColumn("_part", (F.col("_rank") + 0.5) / F.col("_of")).withColumn("_cell", F.floor(F.col("_part") * cells)).withColumn("_all", F.lit(0))
    rows = _numbered(rows, ["_all"], "_cell", ["_part", "_source"], "_place")
    shard = F.expr(f"(_place * {n_shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {n_shards - 1}L) div {n_shards}L")
    return rows.withColumn("shard", shard).withColumn("slot", F.col("_place") - first).select(
        "doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")


def balanced_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards with equal row counts and the same source mixture."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return interleave_sources(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"), "source")
