"""A small hand-written set of raw tables (made up for the tests) covering every feed rule."""

import datetime as dt

from shiftboard.sources.tables import TABLE_TYPES

D2 = dt.datetime(2023, 1, 2)
D3 = dt.datetime(2023, 1, 3)
F = "exports/site00/2023-01/x.xlsx"


def _ddl(name):
    return ", ".join(f"`{c}` {t}" for c, t in TABLE_TYPES[name].items())


def golden_tables(spark):
    rows = {
        "roster": [("Team A", " ADT_Ana ", "Ana R"), ("Team B", "adt_bob", "Bob K "), ("Team B", "adt_cy", "Cy M")],
        "timesheet": [
            (F, 3, "2023-01-02 00:00:00", "ANA R", 7.0, None, 1.0),
            (F, 4, "2023-01-03 00:00:00", "Ana R", None, None, None),
            (F, 5, None, "Bob K", 0.0, None, None),
            (F, 6, "2023-01-02 00:00:00", "Ghost", 8.0, None, None),
        ],
        "voucher_requests": [(F, D2, "ADT_ANA", "retard"), (F, D2, "ADT_ANA", None)],
        "backoffice_tally": [
            (F, D2, "adt_bob", 2.0, None, None, None, None, None, None, 5.0),
            (F, D3, "adt_bob", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 9.0),
        ],
        "order_tally": [(F, D2.replace(hour=9), "ADT_BOB", "C1"), (F, D2.replace(hour=17), "adt_bob ", "C1")],
        "request_tally": [(F, D3, "adt_ana", None)],
        "mail_messages": [
            (F, "BEFR", D2.replace(hour=8), "adt_ana", "100"), (F, "BEFR", D2.replace(hour=9), "adt_ana", "100"),
            (F, "FR", D2, "adt_bob", "101"), (F, "FR", D2, "adt_zed", "102"),
        ],
        "archived_mails": [(F, "A1", D3, "adt_ana", "Fermée")],
        "csat_surveys": [
            (1, F, D2, "ADT_ANA", "TÃ©lÃ©phone", 4.0, 1.0, None), (2, F, D2, "ADT_ANA", "TÃ©lÃ©phone", 5.0, 0.0, None),
            (3, F, D2, "ADT_BOB", "E-mail", None, 1.0, None), (4, F, D3, "ADT_BOB", "Chat", 5.0, 1.0, None),
        ],
        "evaluations": [
            (F, D2, "ADT_ANA", " Mail 2021 ", "V1", 80.0), (F, D2, "adt_ana", "Mail 2021", None, 10.0),
            (F, D3, "adt_ana", "Call entrant 2021", "V3", 70.0),
        ],
        "closed_cases": [(F, f"C{i}", D2, "adt_bob", s) for i, s in enumerate(
            ["Fermée", " Fermée", "Fermée en attente retour client", "Doublon", "Spam", "Escaladée"])],
    }
    month = dt.date(2023, 1, 1)
    blank = [None] * 4
    grid = [
        ["Traités", "2", "3", "Total"], ["ADT_ANA Ana R", "10", None, "10"], ["Total", "10", None, "10"], blank,
        ["Durée moy de traitement", "2", "3", "Total"], ["ADT_ANA Ana R", "00:03:25", None, "00:03:25"], blank,
        ["Durée moy com", "2", "3", "Total"], ["ADT_ANA Ana R", "00:02:00", None, "00:02:00"], blank,
        ["Sortants effectués", "2", "3", "Total"], ["ADT_ANA Ana R", "1", "4", "5"], ["ADT_BOB Bob K", "6", None, "6"],
    ]
    rows["call_grid"] = [("exports/site00/2023-01/STAT.xlsx", month, i + 1, cells) for i, cells in enumerate(grid)]
    return {name: spark.createDataFrame(data, _ddl(name)) for name, data in rows.items()}


N = None
# The expected report: date, name, 27 metrics in feed order, team.
EXPECTED_REPORT = [
    (dt.date(2023, 1, 2), "ana r", 7.0, 0.0, 1.0, 1, N, N, N, 2, 0, 0, 9.0, 1.0, N, N, 1, 90.0, N, N,
     N, N, N, N, N, 10, 205.0, 120.0, 1, "team a"),
    (dt.date(2023, 1, 3), "ana r", N, N, N, N, N, N, 0, 0, 0, 1, N, N, N, N, N, N, 1, 70.0,
     N, N, N, N, N, N, N, N, 4, "team a"),
    (dt.date(2023, 1, 2), "bob k", N, N, N, N, 5.0, 2, N, 0, 1, 0, N, N, 0.0, 1.0, N, N, N, N,
     2, 1, 1, 1, 6, N, N, N, N, "team b"),
]
