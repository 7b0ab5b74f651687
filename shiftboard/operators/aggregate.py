"""Daily aggregations of activity rows.

Every aggregation here drops rows whose grouping key is null first: a row
without a date or an agent cannot be attributed to anybody's day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftboard.functions import is_present, norm_key, to_day


def guarded_sum(value: Column, in_group: Column) -> Column:
    """Sum of ``value`` over the rows where ``in_group`` holds.

    0 when those rows exist but all values are null; null when there are no
    such rows.  This is how channel scores behave in the daily feeds.
    """
    return F.when(F.count_if(in_group) > 0, F.coalesce(F.sum(F.when(in_group, value)), F.lit(0).cast("double")))


def guarded_count(value: Column, in_group: Column) -> Column:
    """Non-null count of ``value`` over the rows where ``in_group`` holds; null without such rows."""
    return F.when(F.count_if(in_group) > 0, F.count(F.when(in_group, value)))


def guarded_count_if(cond: Column, in_group: Column) -> Column:
    """Rows in the group where ``cond`` holds; null when the group has no rows."""
    return F.when(F.count_if(in_group) > 0, F.count_if(in_group & cond))


@dataclass(frozen=True)
class CountSpec:
    """A per-day, per-agent count of one column of one raw table.

    ``present`` decides what counts: by default a non-null value, optionally
    excluding the missing-value tokens of spreadsheet exports.
    ``raw_agent`` keeps the agent text as stored while grouping and normalizes
    it afterwards, so two spellings of one login stay two rows; otherwise the
    login is normalized before grouping and spellings merge.
    """

    metric: str
    date_col: str
    agent_col: str
    count_col: str
    where: Column | None = None
    tokens_missing: bool = False
    raw_agent: bool = True

    def apply(self, df: DataFrame) -> DataFrame:
        if self.where is not None:
            df = df.where(self.where)
        counted = F.col(self.count_col)
        counted = F.when(is_present(counted), counted) if self.tokens_missing else counted
        agent = F.col(self.agent_col) if self.raw_agent else norm_key(self.agent_col)
        keyed = df.select(to_day(self.date_col).alias("date"), agent.alias("agent"), counted.alias("_v"))
        out = keyed.where(F.col("date").isNotNull() & F.col("agent").isNotNull()) \
            .groupBy("date", "agent").agg(F.count("_v").alias(self.metric))
        if self.raw_agent:
            out = out.withColumn("agent", norm_key("agent"))
        return out


def daily_count(df: DataFrame, spec: CountSpec) -> DataFrame:
    return spec.apply(df)


def pivot_counts(df: DataFrame, keys: list[str], column: str, values: dict[str, str],
                 total: str | None = "total") -> DataFrame:
    """Rows per key and label, one output column per wanted label (0 when absent), plus a total.

    ``values`` maps an output column to the label counted in ``column``; the
    total counts every row of the key, labels not listed and nulls included.
    Fixed labels are counted in one aggregation, so no pivot value discovery
    pass is needed.
    """
    aggs = [F.count_if(F.col(column) == F.lit(label)).alias(name) for name, label in values.items()]
    if total:
        aggs.append(F.count(F.lit(1)).alias(total))
    return df.groupBy(*keys).agg(*aggs)
