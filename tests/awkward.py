"""Synthetic edge-case tables with low-cardinality columns, so that all tie and null cases occur.

Some dates, CSV lines and request payloads are intentionally malformed.
"""

import csv
import io
import random

from sidewatch.schema import REPORT_COLUMNS
from tests.builders import CSV_HEADER, at, make_month_request, report, make_risk_request

_DRUGS = (
    ["alpha"] * 8
    + ["beta"] * 3
    + ["gamma", "delta", "Alpha", " alpha", "é", "ﬁ", "🌿", "", None]
)
_EVENTS = ["rash"] * 4 + [
    "cough",
    "itch",
    "fever",
    "Rash",
    'say "ah", \\',
    "null",
    "",
    " ",
    None,
]
_EDGE_CASE_DATES = [
    "2024",
    "2024-3",
    "2024-3-4",
    " 2024-03-04\t",
    "2024-03-04T23:30:00Z",
    "2024-02-30",
]
_EDGE_CASE_DATES += [
    "04/03/2024",
    "20240304",
    "0000-00-00",
    "1500-06-15",
    "2099-12-31",
    "",
    None,
]
_COLUMN_VALUES = {
    "drug_class": ["blocker", "blocker", "agonist", "", None],
    "severity": [
        "Severe",
        "High",
        "Grave",
        "Mild",
        "Critical",
        "severe",
        " Severe",
        None,
    ],
    "outcome": [
        "Hospitalized",
        "HOSPITALIZED",
        "Not hospitalized",
        "HOSPİTAL",
        "Died",
        "Well",
        None,
    ],
    "age_group": ["Minor", "Elderly", "", None],
    "country": ["Norland", "Sudmark", None],
    "manufacturer": ["Acme", "Bolt, Ltd.", "Cura", None],
    "source_type": ["Doctor", "Nurse", None],
    "seriousness_score": [*range(1, 11), 0, -1, 99, None, None],
}
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "{",
    "[]",
    "{}",
    "{'type': 'risk'}",
    '{"type": "risk"} x',
]
_EDGE_CASE_CSV_LINES = [
    "",
    " \t ",
    "short,line",
    ",,,,,,,,,,,",
    "a,b,c,d,e,f,g,h,i,j,k,+07,extra",
    CSV_HEADER,
]
_EDGE_CASE_CSV_LINES += [
    f"a,b,c,d,e,f,g,h,i,j,k,{score}" for score in (" 6", "7.0", "2147483648", '"3,5"')
]


def generate_edge_case_tables(seed=0):
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "reports": _generate_archive(rng),
        "report_feed": _generate_feed(rng),
        "inbox_files": _generate_inbox(rng),
        "override_requests": _generate_requests(rng),
        "drug_catalog": [
            {"drug_name": name, "drug_class": "blocker", "manufacturer": "Acme"}
            for name in (
                "alpha",
                "Alpha",
                "beta",
                "gamma",
                "delta",
                "🌿",
                "ﬁ",
                "never reported",
            )
        ],
        "report_withdrawals": _generate_withdrawals(rng),
    }


def _generate_report(rng, year):
    report_date = f"{year}-{rng.randint(1, 12):02}-{rng.choice([1, 2, 28]):02}"
    return {name: rng.choice(values) for name, values in _COLUMN_VALUES.items()} | {
        "report_id": rng.choice(
            [None, "", "hot", *(f"R{rng.randrange(400)}" for _ in range(9))]
        ),
        "report_date": (
            report_date if rng.random() < 0.85 else rng.choice(_EDGE_CASE_DATES)
        ),
        "drug_name": rng.choice(_DRUGS),
        "adverse_event": rng.choice(_EVENTS),
    }


def _generate_edge_case_reports(rng, year):
    return [
        dict.fromkeys(REPORT_COLUMNS),
        _generate_report(rng, year)
        | {"drug_name": "no ids", "report_id": None, "severity": "High"},
        _generate_report(rng, year)
        | {"drug_name": "no scores", "seriousness_score": None},
        _generate_report(rng, year)
        | {"drug_name": f"only {year}", "seriousness_score": 2**31 - 1},
    ] * 2


def _generate_archive(rng):
    rows = [_generate_report(rng, rng.choice([2023, 2024])) for _ in range(1200)]
    spike = {
        "drug_name": "beta",
        "adverse_event": "bleeding",
        "outcome": "Hospitalized",
    }
    rows += [
        _generate_report(rng, 2024) | spike | {"report_date": "2024-06-02"}
        for _ in range(40)
    ]
    rare_case = report(drug_name="rare", adverse_event="hiccups", country="Farland")
    rows += [
        rare_case | {"report_id": report_id}
        for report_id in ("first sender", "second sender")
    ]
    return rows + rng.choices(rows, k=100) + _generate_edge_case_reports(rng, 2024)


def _generate_feed(rng):
    rows = [_generate_report(rng, rng.choice([2024, 2025])) for _ in range(900)]
    rows += [
        _generate_report(rng, 2025) | {"adverse_event": "unheard of"} for _ in range(30)
    ]
    rows += rng.choices(rows, k=200) + _generate_edge_case_reports(rng, 2025)
    lines = []
    for line_id, row in zip(rng.sample(range(-5000, 5000), len(rows)), rows):
        day = rng.randrange(120)
        file_name = f"{day}-{rng.randrange(2)}.csv"
        lines.append(
            row
            | {"line_id": line_id, "file_name": file_name, "arrived_at": at(24 * day)}
        )
    return lines


def _generate_inbox(rng):
    csv_texts = [
        "",
        "\n \n",
        CSV_HEADER,
        CSV_HEADER + ",more\nx",
        "\ufeff" + CSV_HEADER + "\nx",
    ]
    csv_texts += [f"{CSV_HEADER}\nlost line breaks{',x' * 30_000}\nx", "\ufeff"]
    for _ in range(12):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, REPORT_COLUMNS, quoting=rng.choice([csv.QUOTE_ALL, 0])
        )
        writer.writeheader()
        writer.writerows(_generate_report(rng, 2025) for _ in range(8))
        lines = buffer.getvalue().splitlines()[rng.random() < 0.2 :] + rng.sample(
            _EDGE_CASE_CSV_LINES, 4
        )
        csv_texts.append(
            rng.choice(["\n", "\r\n", "\r"]).join([" "] * rng.randrange(2) + lines)
        )
    csv_texts += csv_texts[:8]
    file_names = [
        f"batch {i}+%{'.tmp' if i % 7 == 6 else '.csv'}" for i in range(len(csv_texts))
    ]
    return [
        {"file_name": name, "arrived_at": at(rng.randrange(2)), "csv_text": text}
        for name, text in zip(file_names, csv_texts)
    ]


def _generate_requests(rng):
    numeric_inputs = [
        0,
        7,
        -3,
        " 12 ",
        "+40",
        "007",
        1.5,
        "1e2",
        "",
        None,
        "nan",
        "1d",
        [3],
    ]
    months = [
        "2024-03",
        "2025-01",
        " 2025-02\n",
        "2025-06",
        "2031-01",
        "last month",
        "\u00a0",
        None,
    ]
    requests = []
    for request_id in rng.sample(range(1000), 300):
        hours = 24 * rng.randrange(-3, 130)
        type_selector = rng.random()
        if type_selector < 0.4:
            drug = rng.choice([*_DRUGS, "no ids", "unknown", "\tbeta\u2003"])
            requests.append(
                make_risk_request(request_id, hours, drug, rng.choice(numeric_inputs))
            )
        else:
            counts = rng.choices(numeric_inputs, k=2)
            requests.append(
                make_month_request(request_id, hours, rng.choice(months), *counts)
            )
        if type_selector > 0.9:
            requests[-1]["payload"] = rng.choice(_EDGE_CASE_PAYLOADS)
    return requests


def _generate_withdrawals(rng):
    report_ids = [
        None,
        "",
        "hot",
        "hot",
        "r1",
        " R1",
        "unknown",
        "first sender",
        "second sender",
    ]
    report_ids += [f"R{rng.randrange(400)}" for _ in range(300)]
    return [
        {
            "withdrawal_id": i,
            "report_id": report_id,
            "withdrawn_at": at(24 * rng.randrange(-3, 130)),
        }
        for i, report_id in enumerate(report_ids)
    ]
