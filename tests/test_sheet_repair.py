"""Suggestions for misspelt names and the order of typed dates, on rows made up for the tests."""

import random

from shiftboard.operators.similar import within_edits
from shiftboard.plans.sheet_repair import dated_sheet_rows, name_match_suggestions, plain_name


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_join_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aabcé ") for _ in range(rng.choice([0, 1, 2, 3, 5, 6, 8, 9])))
    lefts, rights = [word() for _ in range(150)] + ["x" * 3000], [word() for _ in range(150)] + ["x" * 2998]
    left, right = (spark.createDataFrame([*enumerate(x), (None, None)], f"{n}_id int, {n} string") for x, n in ((lefts, "a"), (rights, "b")))
    for most in (1, 2):
        found = sorted((r.a_id, r.b_id, r.distance) for r in within_edits(left, right, ("a", "b"), most).collect())
        expected = [(i, j, edits(a, b)) for i, a in enumerate(lefts[:-1]) for j, b in enumerate(rights[:-1]) if edits(a, b) <= most]
        assert found == sorted(expected + ([(150, 150, 2)] if most == 2 else []))


def test_suggestions_equal_a_comparison_of_all_names(spark, sf_small):
    norm = lambda x: x and x.lower().strip()
    timesheet, roster = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("timesheet", "roster"))
    names = sorted({norm(r.attendance_name) for r in roster.collect()} - {None})
    # Misspelt forms of rostered names; the last two are no misspellings of one.
    typed = [names[0][1:], names[1] + "ab", names[2].upper().replace(" ", "  "), f"\t{names[3][:3]}x{names[3][4:]}", "nobody at all", None]
    extra = spark.createDataFrame([("f", i, None, x, 1.5, None, 2.0) for i, x in enumerate(typed * 2)], timesheet.schema)
    rows = timesheet.union(extra)
    expected, lost = {}, {}
    for r in rows.collect():
        if r.pseudo is not None and norm(r.pseudo) not in names:
            n, hours = lost.get(norm(r.pseudo), (0, 0.0))
            lost[norm(r.pseudo)] = n + 1, hours + (r.hours_fr or 0) + (r.hours_befr or 0) + (r.hours_other or 0)
    for pseudo, (n, hours) in lost.items():
        for name in names:
            if (distance := edits(plain_name(pseudo), plain_name(name))) <= 2:
                expected[pseudo, name] = distance, n, round(hours, 6)
    found = name_match_suggestions(rows, roster).collect()
    assert len(expected) >= 4 and len(found) == len(expected)
    assert {(r.pseudo, r.name): (r.distance, r.n_rows, round(r.hours, 6)) for r in found} == expected


def test_dates_are_read_in_the_order_of_their_file(spark):
    sheets = {
        "e/s/2024-01/day": ["05/01/2024", "13/01/2024", "31/12/2023", "0", None, "2024-01-02", "1/2/24"],
        "e/s/2024-02/month": ["02/05/2024", "02/13/2024", "02/30/2024"],
        "e/s/2024-03/inside": ["01/03/2024", "2/3/2024", "04/05/2024"],
        "e/s/2024-04/unclear": ["05/06/2024", "04/04/2024"],
        "short": ["01/02/2024"],
    }
    rows = [(f, i, x, None, None, None, None) for f, dates in sheets.items() for i, x in enumerate(dates)]
    table = spark.createDataFrame(rows, "source_file string, row_no long, work_date string, pseudo string, hours_fr double, hours_befr double, hours_other double")
    found = {}
    for r in dated_sheet_rows(table.repartition(3)).orderBy("row_no").collect():
        found.setdefault((r.source_file[-5:], r.date_order), []).append(r.date and r.date.isoformat())
    assert found == {
        ("1/day", "day first"): ["2024-01-05", "2024-01-13", "2023-12-31", None, None, None, None],
        ("month", "month first"): ["2024-02-05", "2024-02-13", None],
        ("nside", "day first"): ["2024-03-01", "2024-03-02", "2024-05-04"],
        ("clear", "unclear"): ["2024-05-06", "2024-04-04"],
        ("short", "unclear"): ["2024-01-02"],
    }
    assert dated_sheet_rows(table.limit(0)).count() == 0
