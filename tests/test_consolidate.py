"""Consolidation equals the fold of null-safe full outer joins, repeated and null keys included."""

import datetime as dt
import re
from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st

from shiftboard.operators.combine import align_outer, consolidate, cut_groups, expand_groups, group_in_parts
from tests.oracle import multiset

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]
AGENTS = ["a", "b", None]


def feed(spark, rows, metric):
    return spark.createDataFrame(rows, f"date date, agent string, {metric} bigint")


keys = st.tuples(st.sampled_from(DAYS), st.sampled_from(AGENTS), st.integers(0, 9))


@settings(max_examples=8, deadline=None)
@given(st.lists(keys, max_size=6), st.lists(keys, max_size=6), st.lists(keys, max_size=6))
def test_consolidate_matches_fold_of_outer_joins(spark, a, b, c):
    feeds = [feed(spark, rows, f"m{i}") for i, rows in enumerate([a, b, c])]
    expected = reduce(lambda x, y: align_outer(x, y, null_safe=True), feeds)
    got = consolidate(feeds, null_safe=True)
    assert multiset(got.collect()) == multiset(expected.collect())


@settings(max_examples=5, deadline=None)
@given(st.lists(keys, max_size=6), st.lists(keys, max_size=6))
def test_plain_keys_leave_null_keys_alone(spark, a, b):
    feeds = [feed(spark, rows, f"m{i}") for i, rows in enumerate([a, b])]
    expected = align_outer(feeds[0], feeds[1], null_safe=False)
    got = consolidate(feeds, null_safe=False)
    assert multiset(got.collect()) == multiset(expected.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(keys, max_size=12), st.lists(keys, max_size=12), st.lists(keys, max_size=6))
def test_small_parts_match_fold_of_outer_joins(spark, a, b, c):
    feeds = [feed(spark, rows, f"m{i}") for i, rows in enumerate([a, b, c])]
    expected = reduce(lambda x, y: align_outer(x, y, null_safe=True), feeds)
    grouped = group_in_parts(feeds, most=2, slots=3)
    got = expand_groups(grouped.groups, grouped.metric_sets, ["date", "agent"])
    assert multiset(got.collect()) == multiset(expected.collect())


def test_no_task_holds_a_key_with_very_many_rows(spark):
    """100,000 undated, equal hours rows of one agent meet two tally rows in many short lists."""
    hours = spark.range(100_000).selectExpr("cast(null as date) AS date", "'a' AS agent", "7.0 AS h")
    tally = feed(spark, [(None, "a", 1), (None, "a", 2), (DAYS[0], "b", 3)], "t")
    grouped = group_in_parts([hours, tally])
    sizes = [(r.agent, r.n) for r in grouped.groups.selectExpr("agent", "size(_l0) AS n").collect()]
    assert len(sizes) > 300 and max(n for _, n in sizes) < 512 and ("b", 0) in sizes
    rows = expand_groups(grouped.groups, grouped.metric_sets, ["agent"]).groupBy("agent", "t").count().collect()
    assert sorted(map(tuple, rows)) == [("a", 1, 100_000), ("a", 2, 100_000), ("b", 3, 1)]


def test_rows_of_one_file_are_gathered_by_many_tasks(spark):
    counts = spark.range(20_000, numPartitions=1).selectExpr("cast(null as date) AS date", "string(id) AS agent", "1 AS n")
    plan = group_in_parts([counts, feed(spark, [(None, "1", 1)], "t")]).groups._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(_row#\d+L, \d+\)", plan)


def test_cut_groups_are_small_and_expand_to_the_same_rows(spark):
    lists = ", ".join(f"transform(sequence(1, {n}), x -> named_struct('m{j}', x)) AS _l{j}" for j, n in enumerate((30, 7, 1, 20)))
    groups = spark.sql(f"SELECT 'a' AS agent, {lists}, array_repeat(named_struct('m4', 1), 0) AS _l4")
    sets = tuple((f"m{j}",) for j in range(5))
    cut = cut_groups(groups, 5, most=50)
    sizes = cut.selectExpr("size(_l0) * size(_l1) * size(_l2) * size(_l3) AS n", "_cut").collect()
    assert max(r.n for r in sizes) <= 50 and len({r._cut for r in sizes}) == len(sizes)
    whole, parts = (sorted(tuple(r)[:5] for r in expand_groups(g, sets, ["agent"]).collect()) for g in (groups, cut))
    assert len(whole) == 30 * 7 * 20 and parts == whole
