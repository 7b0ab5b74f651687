"""Column profiling of whole tables as Spark jobs.

Every profile takes a mapping ``{table_name: DataFrame}`` and returns one long
DataFrame keyed by table and column.  Statistics of all columns of a table
come from one aggregation (or one long "unpivoted" pass), and the tables are
unioned into a single plan, so a profile is one job whatever the column count.

Order statistics (quartiles, ranks) use :func:`value_ranks`, which ranks
values with a range-partitioned sort and per-partition offsets, so no column
is ever gathered into a single task.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftboard.session import shared_dir

NUMERIC_TYPES = ("bigint", "double")
TIME_TYPES = ("timestamp", "timestamp_ntz", "date")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used where one intermediate feeds several branches of a plan, so the raw
    tables behind it are scanned once instead of once per branch.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def columns_of(df: DataFrame, types: tuple[str, ...] | None = None) -> list[tuple[int, str, str]]:
    """(1-based position, name, type name) of top-level columns, optionally of some types only."""
    out = []
    for pos, field in enumerate(df.schema.fields, start=1):
        tname = field.dataType.simpleString()
        if types is None or tname in types:
            out.append((pos, field.name, tname))
    return out


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame], types: tuple[str, ...] | None = None) -> DataFrame:
    """(table_name, column_name, position, data_type) for the tables' columns (schema metadata only)."""
    rows = [(t, name, pos, tname) for t, df in tables.items() for pos, name, tname in columns_of(df, types)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_col(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def per_column_aggregate(tables: dict[str, DataFrame], stats: dict[str, tuple], types: tuple[str, ...] | None = None,
                         table_stats: dict[str, str] | None = None) -> DataFrame | None:
    """One aggregation per table computing ``stats`` for each column, unioned into long rows.

    ``stats`` maps an output field to ``(f(column_sql, type_name) -> aggregate SQL, output type)``;
    ``table_stats`` maps a field to a per-table aggregate SQL added to every row.  Each table is
    aggregated in a single pass and the one wide result row is unpivoted with ``stack``; the
    expressions are handed to Spark as SQL text, which keeps planning cheap for wide tables.
    """
    frames = []
    table_stats = table_stats or {}
    for table, df in tables.items():
        cols = columns_of(df, types)
        if not cols:
            continue
        aggs, stacked = [], []
        for i, (_, name, tname) in enumerate(cols):
            stacked.append(_sql_str(name))
            for key, (make, out_type) in stats.items():
                expr = make(_sql_col(name), tname)
                if out_type:
                    expr = f"CAST({expr} AS {out_type})"
                aggs.append(f"{expr} AS _{i}_{key}")
                stacked.append(f"_{i}_{key}")
        aggs += [f"{expr} AS _t_{key}" for key, expr in table_stats.items()]
        wide = df.agg(*[F.expr(a) for a in aggs])
        fields = ", ".join(["column_name", *stats])
        frames.append(wide.selectExpr(
            f"{_sql_str(table)} AS table_name", f"stack({len(cols)}, {', '.join(stacked)}) AS ({fields})",
            *[f"_t_{k} AS {k}" for k in table_stats]))
    return _union(frames) if frames else None


def long_values(tables: dict[str, DataFrame], types: tuple[str, ...], value,
                value_type: str = "double") -> DataFrame:
    """(table_name, column_name, value) for every non-null cell of the columns of ``types``.

    ``value(column_sql, type_name)`` gives SQL converting a cell to the common ``value_type``.
    """
    frames = []
    for table, df in tables.items():
        cols = columns_of(df, types)
        if not cols:
            continue
        args = ", ".join(f"{_sql_str(name)}, CAST({value(_sql_col(name), tname)} AS {value_type})"
                         for _, name, tname in cols)
        frames.append(df.selectExpr(f"{_sql_str(table)} AS table_name",
                                    f"stack({len(cols)}, {args}) AS (column_name, value)")
                      .where(F.col("value").isNotNull()))
    return _union(frames)


# --------------------------------------------------------------------------- ranks and quantiles

def value_ranks(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Distinct values per key with their count and the number of smaller values.

    Returns ``keys, value, n_value, n_below``.  Values are counted first (a
    hot value is one row), range-partitioned by (keys, value) so each task
    holds a contiguous slice of the sorted values, and every slice learns how
    many values precede it from a small per-partition total table.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n_value"))
    return ranks_from_counts(materialize(counts), keys, value)


def exact_quantiles(values: DataFrame, keys: list[str], probs: tuple[float, ...], value: str = "value",
                    counts: DataFrame | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per key.

    For p, h = (n - 1) p and the result is v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]).
    ``counts`` (values counted per distinct value, column ``n_value``) may be
    passed when already computed.  Returns ``keys, p, q``.
    """
    if counts is None:
        counts = materialize(values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n_value")))
    ranks = ranks_from_counts(counts, keys, value)
    sizes = counts.groupBy(*keys).agg(F.sum("n_value").alias("_n"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = (sizes.select(*keys, "_n", F.explode(p_arr).alias("p"))
               .withColumn("_h", (F.col("_n") - 1) * F.col("p"))
               .withColumn("_lo", F.floor("_h"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1)))
    # Both order statistics of every p in one range join against the ranked values.
    wanted = targets.select(*keys, "p", (F.col("_h") - F.col("_lo")).alias("_frac"),
                            F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("_lo").alias("rank")),
                                              F.struct(F.lit(1).alias("side"), F.col("_hi").alias("rank"))))
                            .alias("t")).select(*keys, "p", "_frac", "t.side", "t.rank")
    hit = wanted.alias("t").join(
        ranks.alias("r"),
        [F.col(f"t.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
        + [F.col("r.n_below") <= F.col("t.rank"), F.col("t.rank") < F.col("r.n_below") + F.col("r.n_value")])
    picked = hit.groupBy(*[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.p").alias("p")).agg(
        F.first("t._frac").alias("_frac"),
        F.max(F.when(F.col("t.side") == 0, F.col(f"r.{value}"))).alias("_v_lo"),
        F.max(F.when(F.col("t.side") == 1, F.col(f"r.{value}"))).alias("_v_hi"))
    return picked.select(*keys, "p", (F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))).alias("q"))


def count_statistics(counts: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """n, mean, min, max and sample deviation per key from values counted per distinct value.

    The deviation takes a second pass around the mean, which stays accurate
    for large values such as epoch seconds.
    """
    v, w = F.col(value), F.col("n_value")
    first = counts.groupBy(*keys).agg(
        F.sum(w).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
        (F.sum(v * w) / F.sum(w)).alias("mean"))
    around = counts.join(first.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.sum(w * (v - F.col("mean")) * (v - F.col("mean"))).alias("_ss"))
    return first.join(around, keys).withColumn(
        "stddev", F.when(F.col("n") >= 2, F.sqrt(F.col("_ss") / (F.col("n") - 1)))).drop("_ss")


def _quartile_columns(quantiles: DataFrame, keys: list[str], prefix: str = "q", suffix: str = "") -> DataFrame:
    return quantiles.groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(f"{prefix}{int(p * 100)}{suffix}") for p in (0.25, 0.5, 0.75)])


# --------------------------------------------------------------------------- basic counts

def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of every table."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(t).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        for t, df in tables.items()])


def column_info(tables: dict[str, DataFrame]) -> DataFrame:
    """Position, type and non-null count of every column."""
    spark = next(iter(tables.values())).sparkSession
    counts = per_column_aggregate(tables, {"non_null": (lambda c, t: f"count({c})", "bigint")})
    cat = column_catalog(spark, tables)
    return cat.join(counts, ["table_name", "column_name"]).select(
        "table_name", "column_name", "position", "data_type", "non_null")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null values per column."""
    return per_column_aggregate(tables, {"nulls": (lambda c, t: f"count_if({c} IS NULL)", "bigint")})


def rows_with_nulls(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each row's keys and whether any of its columns is null."""
    any_null = reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in df.columns])
    return df.select(*keys, any_null.alias("has_null"))


def duplicate_row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows repeating an earlier row in every column, per table (null equals null)."""
    frames = []
    for t, df in tables.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
        frames.append(groups.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
                      .select(F.lit(t).alias("table_name"), "duplicate_rows"))
    return _union(frames)


def duplicate_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct values per column, null counted as one value when present."""
    out = per_column_aggregate(tables, {
        "_distinct": (lambda c, t: f"count(DISTINCT {c})", "bigint"),
        "_has_null": (lambda c, t: f"max(CAST({c} IS NULL AS INT))", "int"),
    }, table_stats={"_rows": "count(1)"})
    return out.select("table_name", "column_name",
                      (F.col("_rows") - F.col("_distinct") - F.coalesce(F.col("_has_null"), F.lit(0)))
                      .cast("bigint").alias("repeats"))


# --------------------------------------------------------------------------- descriptive statistics

def _seconds(c: str, tname: str) -> str:
    """SQL: seconds since 1970-01-01 00:00:00 of a date or zone-less timestamp, no zone applied."""
    if tname == "date":
        return f"CAST(unix_date({c}) AS DOUBLE) * 86400"
    return (f"(CAST(unix_date(to_date({c})) AS DOUBLE) * 86400 + hour({c}) * 3600 + minute({c}) * 60 "
            f"+ CAST(date_part('SECOND', {c}) AS DOUBLE))")


def _describe(tables: dict[str, DataFrame], types: tuple[str, ...], value) -> tuple[DataFrame, DataFrame]:
    """Basic statistics and quartiles of the columns of ``types``, from one pass over the tables."""
    keys = ["table_name", "column_name"]
    values = long_values(tables, types, value)
    counts = materialize(values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n_value")))
    basic = count_statistics(counts, keys)
    quart = exact_quantiles(values, keys, (0.25, 0.5, 0.75), counts=counts)
    return basic, quart


def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of numeric columns."""
    spark = next(iter(tables.values())).sparkSession
    keys = ["table_name", "column_name"]
    basic, quart = _describe(tables, NUMERIC_TYPES, lambda c, t: c)
    quart = _quartile_columns(quart, keys)
    cat = column_catalog(spark, tables, NUMERIC_TYPES).select(*keys)
    out = cat.join(basic, keys, "left").join(quart, keys, "left")
    return out.select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "stddev",
                      F.col("min").cast("double").alias("min"), "q25", "q50", "q75",
                      F.col("max").cast("double").alias("max"))


def describe_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, range, mean and interpolated quartiles of date and timestamp columns, in epoch seconds."""
    spark = next(iter(tables.values())).sparkSession
    keys = ["table_name", "column_name"]
    basic, quart = _describe(tables, TIME_TYPES, _seconds)
    quart = _quartile_columns(quart, keys, suffix="_s")
    cat = column_catalog(spark, tables, TIME_TYPES).select(*keys)
    out = cat.join(basic, keys, "left").join(quart, keys, "left")
    return out.select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("min").alias("min_s"),
                      "q25_s", "q50_s", "q75_s", F.col("max").alias("max_s"), F.col("mean").alias("mean_s"))


# --------------------------------------------------------------------------- distributions

def value_frequencies(tables: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """The ``top`` most frequent values of every text column, with counts and shares of all rows."""
    keys = ["table_name", "column_name"]
    values = long_values(tables, ("string",), lambda c, t: c, "string")
    counts = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("value").asc())))
    rows = table_shape(tables).select("table_name", "n_rows")
    return (ranked.where(F.col("rank") <= top).join(F.broadcast(rows), "table_name")
            .select(*keys, F.col("rank").cast("int").alias("rank"), "value", "n",
                    (F.col("n") / F.col("n_rows")).alias("share")))


def numeric_histograms(tables: dict[str, DataFrame], bins: int = 10) -> DataFrame:
    """Equal-width bins of every double column; the maximum falls in the last bin."""
    keys = ["table_name", "column_name"]
    values = long_values(tables, ("double",), lambda c, t: c)
    ranges = values.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                       F.count(F.lit(1)).alias("_n"))
    width = (F.col("hi") - F.col("lo"))
    binned = values.join(F.broadcast(ranges), keys).select(
        *keys, F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(
            F.least(F.lit(bins), (1 + F.floor(bins * (F.col("value") - F.col("lo")) / width)).cast("int")))
        .alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = ranges.select(*keys, "lo", "hi", F.explode(F.when(F.col("lo") == F.col("hi"), F.array(F.lit(1)))
                                                          .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    lower = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width / bins)
    upper = F.when((F.col("lo") == F.col("hi")) | (F.col("bin") == bins), F.col("hi")).otherwise(
        F.col("lo") + F.col("bin") * width / bins)
    return all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


# --------------------------------------------------------------------------- associations

def _double_pairs(df: DataFrame) -> list[tuple[str, str]]:
    return list(combinations([name for _, name, _ in columns_of(df, ("double",))], 2))


def pearson_correlations(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Pearson correlation of every pair of double columns, over rows where both are present."""
    frames = []
    for t, df in tables.items():
        pairs = _double_pairs(df)
        if not pairs:
            continue
        aggs = []
        for i, (a, b) in enumerate(pairs):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [F.count_if(both).alias(f"n{i}"), F.covar_samp(x, y).alias(f"c{i}"),
                     F.stddev_samp(x).alias(f"sx{i}"), F.stddev_samp(y).alias(f"sy{i}")]
        wide = df.agg(*aggs)
        rows = F.explode(F.array(*[F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"n{i}").alias("n_pairs"),
            F.when((F.col(f"n{i}") >= 2) & (F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0),
                   F.col(f"c{i}") / (F.col(f"sx{i}") * F.col(f"sy{i}"))).alias("pearson"))
            for i, (a, b) in enumerate(pairs)]))
        frames.append(wide.select(F.lit(t).alias("table_name"), rows.alias("r")).select("table_name", "r.*"))
    return _union(frames) if frames else None


def spearman_correlations(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Spearman correlation: Pearson correlation of average ranks, per pair of double columns."""
    frames, listed = [], []
    for t, df in tables.items():
        pairs = _double_pairs(df)
        if not pairs:
            continue
        listed += [(t, a, b) for a, b in pairs]
        cells = F.explode(F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                             F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs]))
        frames.append(df.select(F.lit(t).alias("table_name"), cells.alias("p")).select("table_name", "p.*")
                      .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    if not frames:
        return None
    keys = ["table_name", "column_a", "column_b"]
    pairs = materialize(_union(frames).groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("w")))
    side = lambda v, tag: pairs.select(*keys, F.lit(tag).alias("side"), F.col(v).alias("value"), "w")
    weighted = side("x", "a").unionByName(side("y", "b"))
    # value_ranks counts rows; here each distinct (x, y) row stands for w rows.
    counts = materialize(weighted.groupBy(*keys, "side", "value").agg(F.sum("w").alias("n_value")))
    ranks = ranks_from_counts(counts, [*keys, "side"])
    avg_rank = (F.col("n_below") + (F.col("n_value") + 1) / 2.0)
    ra = ranks.where("side = 'a'").select(*keys, F.col("value").alias("x"), avg_rank.alias("rx"))
    rb = ranks.where("side = 'b'").select(*keys, F.col("value").alias("y"), avg_rank.alias("ry"))
    joined = pairs.join(ra, [*keys, "x"]).join(rb, [*keys, "y"])
    # Ranks are centred on their mean, (n + 1) / 2, before summing; a column of one value is then exactly 0.
    totals = pairs.groupBy(*keys).agg(F.sum("w").alias("n"))
    mean = (F.col("n") + 1) / 2.0
    w, x, y = F.col("w").cast("double"), F.col("rx") - mean, F.col("ry") - mean
    s = joined.join(F.broadcast(totals), keys).groupBy(*keys).agg(
        F.first("n").alias("n"), F.sum(w * x * x).alias("vx"), F.sum(w * y * y).alias("vy"), F.sum(w * x * y).alias("cov"))
    rho = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cov") / F.sqrt("vx") / F.sqrt("vy"))
    return _with_all_pairs(s.select(*keys, F.col("n").cast("bigint").alias("n_pairs"), rho.alias("spearman")), listed)


def _with_all_pairs(found: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Add the column pairs that have no row in common, with ``n_pairs`` 0 and no coefficient."""
    keys = ["table_name", "column_a", "column_b"]
    names = found.sparkSession.createDataFrame(pairs, "table_name string, column_a string, column_b string")
    return names.join(found, keys, "left").na.fill(0, ["n_pairs"])


def ranks_from_counts(counts: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Ranks of values already counted per distinct value (column ``n_value``); see :func:`value_ranks`."""
    # Stored after the split into ranges: both branches below must see the same ranges.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(counts.repartitionByRange(tasks, *keys, value).withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid", *keys).agg(F.sum("n_value").alias("_slice"))
    before_slice = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, F.coalesce(F.sum("_slice").over(before_slice), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("n_value").over(within), F.lit(0)))
    return (local.join(F.broadcast(offsets), ["_pid", *keys])
            .select(*keys, value, "n_value", (F.col("_offset") + F.col("_local")).alias("n_below")))


def distinct_text_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null values of every text column (exact)."""
    values = long_values(tables, ("string",), lambda c, t: c, "string")
    return values.distinct().groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def cramers_v(tables: dict[str, DataFrame], min_values: int = 2, max_values: int = 50) -> DataFrame:
    """Cramér's V (no bias correction) of every pair of low-cardinality text columns of a table; no pairs give no rows.

    Candidates are text columns with ``min_values`` to ``max_values`` distinct
    values; the list of candidate column names is planning metadata and is
    the only thing brought back to the driver.
    """
    distinct = distinct_text_counts(tables).where(
        F.col("n_distinct").between(min_values, max_values)).collect()
    candidates: dict[str, set[str]] = {}
    for r in distinct:
        candidates.setdefault(r["table_name"], set()).add(r["column_name"])
    frames, listed = [], []
    for t, df in tables.items():
        names = [name for _, name, _ in columns_of(df, ("string",)) if name in candidates.get(t, set())]
        pairs = list(combinations(names, 2))
        if not pairs:
            continue
        listed += [(t, a, b) for a, b in pairs]
        cells = F.explode(F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                             F.col(f"`{a}`").alias("x"), F.col(f"`{b}`").alias("y"))
                                    for a, b in pairs]))
        frames.append(df.select(F.lit(t).alias("table_name"), cells.alias("p")).select("table_name", "p.*")
                      .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    if not frames:
        return next(iter(tables.values())).sparkSession.createDataFrame(
            [], "table_name string, column_a string, column_b string, n_pairs bigint, cramers_v double")
    keys = ["table_name", "column_a", "column_b"]
    observed = materialize(_union(frames).groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("o")))
    row_tot = observed.groupBy(*keys, "x").agg(F.sum("o").alias("r"))
    col_tot = observed.groupBy(*keys, "y").agg(F.sum("o").alias("c"))
    cells = observed.join(row_tot, [*keys, "x"]).join(col_tot, [*keys, "y"])
    # chi2 = sum over all cells of (O - E)^2 / E = sum over observed cells of O^2 / E - n.
    per_pair = cells.groupBy(*keys).agg(
        F.sum("o").alias("n"), F.sum(F.col("o").cast("double") / F.col("r") * F.col("o") / F.col("c")).alias("_s"),
        F.count_distinct("x").alias("_r"), F.count_distinct("y").alias("_c"))
    k = F.least("_r", "_c")
    chi2 = F.col("n") * F.col("_s") - F.col("n")
    v = F.when(k >= 2, F.sqrt(F.greatest(chi2, F.lit(0.0)) / (F.col("n") * (k - 1))))
    return _with_all_pairs(per_pair.select(*keys, F.col("n").cast("bigint").alias("n_pairs"), v.alias("cramers_v")), listed)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing, distinct and zero shares, skewness, kurtosis and warning flags per column."""
    numeric = lambda t: t in NUMERIC_TYPES
    out = per_column_aggregate(tables, {
        "n_missing": (lambda c, t: f"count_if({c} IS NULL)", "bigint"),
        "n_distinct": (lambda c, t: f"count(DISTINCT {c})", "bigint"),
        "n_zero": (lambda c, t: f"count_if({c} = 0)" if numeric(t) else "NULL", "bigint"),
        "skewness": (lambda c, t: f"skewness({c})" if numeric(t) else "NULL", "double"),
        "kurtosis": (lambda c, t: f"kurtosis({c})" if numeric(t) else "NULL", "double"),
    }, table_stats={"n_rows": "count(1)"})
    present = F.col("n_rows") - F.col("n_missing")
    return out.select(
        "table_name", "column_name", "n_rows", "n_missing",
        F.try_divide("n_missing", "n_rows").alias("missing_share"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.when(present > 0, F.col("n_distinct") / present).alias("distinct_share"),
        F.col("n_zero").cast("bigint").alias("n_zero"),
        F.try_divide("n_zero", "n_rows").alias("zero_share"),
        "skewness", "kurtosis",
        (F.col("n_distinct") <= 1).alias("is_constant"),
        ((F.col("n_distinct") == present) & (present > 0)).alias("is_unique"),
        F.coalesce(F.try_divide("n_missing", "n_rows") > 0.5, F.lit(False)).alias("mostly_missing"))


# --------------------------------------------------------------------------- estimates

def _sketch_input(c: str, tname: str) -> str:
    """SQL for a value the HLL sketch accepts that is equal exactly when the cells are equal."""
    if tname in ("bigint", "int"):
        return c
    if tname == "string":
        return f"concat('_', {c})"  # the sketch skips empty text
    if tname.startswith(("array", "struct", "map")):
        return f"to_json({c})"
    return f"CAST({c} AS STRING)"


def approx_column_profile(tables: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column from an HLL sketch per column.

    A sketch of 2^``lg_config_k`` buckets (relative standard error about
    0.8% at the default) is a few kilobytes whatever the data volume, and
    sketches of partitions merge before anything is shuffled.
    """
    return per_column_aggregate(tables, {"approx_distinct": (
        lambda c, t: f"coalesce(hll_sketch_estimate(hll_sketch_agg({_sketch_input(c, t)}, {lg_config_k})), 0)",
        "double")})


def approx_quantiles(tables: dict[str, DataFrame], probs=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of double columns (rank error at most n / ``accuracy``)."""
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    p_sql = "array(" + ", ".join(repr(float(p)) for p in probs) + ")"
    out = per_column_aggregate(tables, {
        "n": (lambda c, t: f"count({c})", "bigint"),
        "_q": (lambda c, t: f"percentile_approx({c}, {p_sql}, {accuracy})", "array<double>"),
    }, types=("double",))
    return out.select("table_name", "column_name", F.posexplode(p_arr).alias("_i", "p"), "n", "_q") \
        .select("table_name", "column_name", "p", "n", F.col("_q")[F.col("_i")].alias("value"))


def approx_top_values(tables: dict[str, DataFrame], k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Estimated ``k`` most frequent values of every text column, from one frequent-items sketch pass.

    Each column keeps a sketch of at most ``tracked`` items, so memory is
    fixed whatever the data volume; the count error is at most a few
    ten-thousandths of the column's non-null values.
    """
    out = per_column_aggregate(tables, {
        "_top": (lambda c, t: f"approx_top_k({c}, {k}, {tracked}) FILTER (WHERE {c} IS NOT NULL)", None)}, types=("string",))
    return out.select("table_name", "column_name", F.explode("_top").alias("t")).select(
        "table_name", "column_name", F.col("t.item").alias("value"), F.col("t.count").cast("bigint").alias("est_n"))
