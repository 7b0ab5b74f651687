"""Joins that line daily feeds up by (date, agent) and translate agent keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftboard.operators.broadcast import bounded_broadcast
from shiftboard.session import fresh_dir

KEYS = ("date", "agent")


def align_outer(left: DataFrame, right: DataFrame, keys: tuple[str, ...] = KEYS, null_safe: bool = True) -> DataFrame:
    """Full outer join of two feeds on ``keys`` with merged key columns.

    With ``null_safe`` two keys match when each part is equal or both are null.
    Repeated keys multiply: m rows on one side and n on the other give m x n.
    """
    cond = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    merged = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
    rest_l = [left[c] for c in left.columns if c not in keys]
    rest_r = [right[c] for c in right.columns if c not in keys]
    return left.join(right, cond, "full").select(*merged, *rest_l, *rest_r)


@dataclass(frozen=True)
class FeedGroups:
    """Feeds gathered per key: one row per key with one list of rows per feed."""

    groups: DataFrame
    keys: tuple[str, ...]
    metric_sets: tuple[tuple[str, ...], ...]


def _tagged_rows(feeds: list[DataFrame], keys: tuple[str, ...], null_safe: bool) -> tuple[DataFrame, tuple[tuple[str, ...], ...]]:
    """All feeds' rows in one layout: the keys and one struct per feed, null but for the row's own; and each feed's metrics."""
    metric_sets = tuple(tuple(c for c in f.columns if c not in keys) for f in feeds)
    payload_types = [T.StructType([T.StructField(c, f.schema[c].dataType, True) for c in metrics])
                     for f, metrics in zip(feeds, metric_sets)]
    tagged = []
    for i, (f, metrics) in enumerate(zip(feeds, metric_sets)):
        payload = [F.lit(None).cast(payload_types[j]).alias(f"_f{j}") for j in range(len(feeds))]
        payload[i] = F.struct(*[F.col(c) for c in metrics]).cast(payload_types[i]).alias(f"_f{i}")
        extra = []
        if not null_safe:
            # A row with a null key part matches no row of another feed: it gets a group of
            # its own feed, spread by a hash of its content (equal rows may share a group,
            # which expands to the same rows).
            lone = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
            extra = [F.when(lone, F.xxhash64(F.lit(i), *[F.col(c) for c in f.columns])).alias("_lone")]
        tagged.append(f.select(*keys, *payload, *extra))
    return reduce(lambda a, b: a.unionByName(b), tagged), metric_sets


def group_feeds(feeds: list[DataFrame], keys: tuple[str, ...] = KEYS, null_safe: bool = True) -> FeedGroups:
    """Gather each feed's rows per key in one shuffle, for feeds with few rows per key.

    ``null_safe`` keeps null key parts as their own key value; otherwise a
    row with a null key part is matched by nothing and forms a group alone.
    """
    union, metric_sets = _tagged_rows(feeds, keys, null_safe)
    group_keys = list(keys) + ([] if null_safe else ["_lone"])
    groups = union.groupBy(*group_keys).agg(*[F.collect_list(f"_f{j}").alias(f"_l{j}") for j in range(len(feeds))])
    return FeedGroups(groups.drop("_lone") if not null_safe else groups, tuple(keys), metric_sets)


def group_in_parts(feeds: list[DataFrame], keys: tuple[str, ...] = KEYS, most: int = 256, slots: int = 64) -> FeedGroups:
    """Gather each feed's rows per key in lists of about ``most`` rows, one output row per combination of lists.

    Expanding all combinations of a key gives the same rows as expanding the key
    whole, but no task ever holds a whole key, however many rows it has.
    ``_part`` numbers the combinations.  Null key parts are key values of their own.

    The rows are written to the shared folder first: each feed is computed once,
    and a row keeps its number, and so its list, when a lost task runs again.
    Only keys with more than ``most`` rows of a feed are looked up, and their rows
    meet the lookup table in ``slots`` places.
    """
    union, metric_sets = _tagged_rows(feeds, keys, null_safe=True)
    spark, n = union.sparkSession, len(feeds)
    folder = fresh_dir(spark, "feed-rows")
    union.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    lists = [f"_n{j}" for j in range(n)]
    busy = rows.groupBy(*keys).agg(*[F.ceil(F.count(f"_f{j}") / most).alias(c) for j, c in enumerate(lists)])
    busy = busy.where(reduce(lambda a, b: a | b, [F.col(c) > 1 for c in lists])).select(
        *[F.col(k).alias(f"_busy_{k}") for k in keys], *lists, F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("_busy_slot"))
    rows = rows.withColumn("_row", F.xxhash64(F.monotonically_increasing_id())).withColumn("_slot", F.pmod("_row", F.lit(slots)).cast("int"))
    # Files hold very different numbers of rows for their size, so the rows are dealt evenly before they are gathered.
    rows = rows.repartition("_row")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_busy_{k}")) for k in keys], F.col("_slot") == F.col("_busy_slot"))
    rows = rows.join(busy, same, "left")
    # A combination is a number whose digit j, in base "lists of feed j", names a list of feed j.
    bases = [F.greatest(F.coalesce(F.col(c), F.lit(1)), F.lit(1)).cast("bigint") for c in lists]
    steps = [reduce(lambda a, b: a * b, bases[:j], F.lit(1).cast("bigint")) for j in range(n)]
    of_feed = lambda values: F.coalesce(*[F.when(F.col(f"_f{j}").isNotNull(), v) for j, v in enumerate(values)])
    rows = rows.withColumns({"_base": of_feed(bases), "_step": of_feed(steps), "_all": steps[-1] * bases[-1]})
    rows = rows.withColumn("_rest", F.explode(F.expr("sequence(0L, _all div _base - 1)")))
    part = F.expr("(_rest div _step) * _step * _base + pmod(shiftright(_row, 8), _base) * _step + _rest % _step")
    groups = rows.groupBy(*keys, part.alias("_part"), *lists).agg(*[F.collect_list(f"_f{j}").alias(f"_l{j}") for j in range(n)])
    # A list that got no row adds nothing, unlike a feed without rows.
    whole = reduce(lambda a, b: a & b, [(F.coalesce(F.col(c), F.lit(0)) <= 1) | (F.size(f"_l{j}") > 0) for j, c in enumerate(lists)])
    return FeedGroups(groups.where(whole).drop(*lists), tuple(keys), metric_sets)


def cut_groups(groups: DataFrame, n_lists: int, most: int = 256) -> DataFrame:
    """Cut every group with more than ``most`` combinations into groups with at most so many.

    They expand to the same rows, but each stands for similar work, so tasks that
    get equally many groups also write about equally many rows.  ``_cut`` tells
    the groups of one key apart.
    """
    out = groups.withColumn("_cut", F.lit(0).cast("bigint"))
    size = lambda j: F.greatest(F.size(f"_l{j}"), F.lit(1)).cast("double")
    for j in range(n_lists):
        others = reduce(lambda a, b: a * b, [size(i) for i in range(n_lists) if i != j], F.lit(1.0))
        out = out.withColumn("_length", F.greatest(F.floor(F.lit(most) / others), F.lit(1)).cast("int"))
        out = out.withColumn("_place", F.explode(F.expr(f"sequence(0L, greatest(size(_l{j}) - 1, 0) div _length)")))
        out = out.withColumns({f"_l{j}": F.expr(f"slice(_l{j}, cast(_place * _length AS int) + 1, _length)"), "_cut": F.xxhash64("_cut", "_place")})
    return out.drop("_length", "_place")


def expand_groups(groups: DataFrame, metric_sets: tuple[tuple[str, ...], ...], carry: list[str]) -> DataFrame:
    """Every combination of one row per feed list (an empty list gives one null row).

    A key whose lists hold m_0, m_1, ... rows yields the product of
    max(1, m_j) rows: each list is exploded in turn (``explode_outer`` keeps
    one null row for an empty list) and dropped once exploded.
    """
    out = groups
    for j in range(len(metric_sets)):
        out = out.withColumn(f"_p{j}", F.explode_outer(f"_l{j}")).drop(f"_l{j}")
    return out.select(*carry, *[F.col(f"_p{j}.`{c}`").alias(c) for j, ms in enumerate(metric_sets) for c in ms])


def consolidate(feeds: list[DataFrame], keys: tuple[str, ...] = KEYS, null_safe: bool = True,
                busy_keys: bool = False) -> DataFrame:
    """Side-by-side combination of several feeds, equal to a fold of :func:`align_outer`.

    For a key with m_i rows in feed i the fold yields the product of
    max(1, m_i) rows.  Here all feeds are unioned and grouped by key, each feed
    computed once, and the groups are expanded into that product.  Set
    ``busy_keys`` where a key can have very many rows of a feed: they are then
    grouped in parts (null-safe keys only).  Feed metric column names must not clash.
    """
    if len(feeds) == 1:
        return feeds[0]
    grouped = group_in_parts(feeds, keys) if busy_keys else group_feeds(feeds, keys, null_safe)
    return expand_groups(grouped.groups, grouped.metric_sets, list(keys))


def consolidate_unique(feeds: list[DataFrame], keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Side-by-side combination of feeds whose keys are unique: one union and one aggregation."""
    metrics = [c for f in feeds for c in f.columns if c not in keys]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    return union.groupBy(*keys).agg(*[F.max(c).alias(c) for c in metrics]).select(*keys, *metrics)


def attach_left(base: DataFrame, others: list[DataFrame], keys: tuple[str, ...]) -> DataFrame:
    """Add the metrics of ``others`` to the rows of ``base``; keys missing from base are lost."""
    return reduce(lambda acc, o: acc.join(o, list(keys), "left"), others, base)


def restrict_to_logins(feed: DataFrame, logins: DataFrame, agent: str = "agent") -> DataFrame:
    """Keep feed rows whose agent is a known login (``logins`` has one column ``login``).

    ``logins`` is used as given; pass it through :func:`bounded_broadcast` once
    and reuse it for every feed.
    """
    return feed.join(logins, feed[agent] == logins["login"], "left_semi")


def enrich_with_roster(feed: DataFrame, roster: DataFrame, agent: str = "agent", small: bool | None = None) -> DataFrame:
    """Replace the login by the attendance name and add the team.

    Every roster row whose login equals the agent matches (k matches give k
    rows); agents absent from the roster, and null agents, are dropped.
    """
    r = bounded_broadcast(roster.select(F.col("login").alias("_login"), F.col("name").alias("_name"),
                                        F.col("team").alias("_team")), small=small)
    joined = feed.join(r, feed[agent] == r["_login"], "inner")
    cols = [F.col("_name").alias(agent) if c == agent else feed[c] for c in feed.columns]
    return joined.select(*cols, F.col("_team").alias("team"))


def name_to_login(rows: DataFrame, roster: DataFrame, name: str = "_name", agent: str = "agent",
                  small: bool | None = None) -> DataFrame:
    """Replace an attendance name by the login of every roster row carrying that name.

    ``roster`` is a roster snapshot; k rows with the name give k rows, and
    unknown or null names are dropped.
    """
    names = bounded_broadcast(roster.select(F.col("name").alias(name), F.col("login").alias(agent)), small=small)
    return rows.join(names, name, "inner").drop(name)
