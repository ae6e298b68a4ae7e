"""Small test tables covering as many edge cases as their schemas allow.

All data is synthetic, and much of it is deliberately corrupted. One hot key holds a third of the
raw rows, row IDs span the full 64-bit range, loaded dates fall in mid-month, loaded amounts
may be negative, and loaded activity may have no matching member.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from milekeeper.schema import ACTIVITY_FEED, LOYALTY, MEASURES, MEMBER_FEED
from tests.support import make_member, month

LOYALTY_NUMBERS = [*range(1, 60), 0, -5, 2**53 + 1, 2**63 - 1, -(2**63)]
HOT_KEY = 7

LABELS = {
    "country": ["Farland", "FARLAND"],
    "province": ["Évora", "E\u0301vora", "evora", "North Cape", "North  Cape", "Ost"],
    "city": [
        "Alton",
        'The "Old" Town',
        "Upper,\nLower",
        "C:\\dir\\",
        "#5",
        "\U0001f600" * 100,
    ],
    "postal_code": ["007", "7", "A1"],
    "gender": ["Female", "female", "Male"],
    "education": ["College", "college", "Master", "Unpaid"],
    "marital_status": ["Single", "Married"],
    "loyalty_card": ["Blue", "BLUE", "Doré", "dore", "Trial"],
    "enrollment_type": ["Regular", "REGULAR", "Régular", "Offer", "offer", "Gift"],
}
EDGE_CASE_STRINGS = [
    None,
    "",
    "NA",
    " NA ",
    " nan ",
    "\tNone",
    "NONE",
    "\\N",
    "\xa0",
    "x" * 101,
    " a\u3000",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "NaN",
        "inf",
        "1,000",
        "0x10",
        "1d",
        "１２",
        "--1",
        ".",
        "1.2.3",
        "1e",
        "1e40",
    ),
    *(
        "-0",
        "+07",
        ".5",
        "5.",
        "1E-3",
        "-3",
        "\xa02.5\n",
        "1.015",
        "0.125",
        "0.00000000005",
    ),
    *("2147483647.5", "9999999999.995", "999999999999999999", "1000000000000000000"),
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    return {
        "raw_members": _add_duplicates_and_row_ids(
            rng, [_random_raw_member(rng) for _ in range(240)]
        ),
        "raw_activity": _add_duplicates_and_row_ids(
            rng, [_random_raw_activity(rng) for _ in range(900)]
        ),
        "raw_calendar": _add_duplicates_and_row_ids(
            rng, [_random_raw_calendar_row(rng) for _ in range(120)]
        ),
        "raw_dictionary": _add_duplicates_and_row_ids(
            rng, [_random_raw_dictionary_entry(rng) for _ in range(120)]
        ),
        "csv_files": _random_csv_files(rng),
        "loaded_members": [
            _random_member(rng, loyalty_number)
            for loyalty_number in LOYALTY_NUMBERS[5:]
        ],
        "loaded_activity": _random_activity_rows(rng),
        "key_changes": _random_key_changes(rng),
        "delete_requests": _add_duplicates(
            rng, [_random_delete_request(rng, i) for i in range(40)]
        ),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _add_duplicates_and_row_ids(rng, rows):
    id_offsets = [-(2**63), -70_000, 0, 65_500, 2**40 - 50, 2**62]
    return [
        row | {"row_id": rng.choice(id_offsets) + i}
        for i, row in enumerate(_add_duplicates(rng, rows))
    ]


def _maybe_edge_case(rng, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_key(rng):
    key = _maybe_edge_case(rng, rng.choice(LOYALTY_NUMBERS), [HOT_KEY], 1 / 3)
    edge_cases = [
        f"{key}.0",
        f" {key}\xa0",
        f"{key}0e-1",
        "12.5",
        str(2**63),
        "none",
        None,
    ]
    return _maybe_edge_case(rng, str(key), edge_cases)


def _random_period(rng, year_col, month_col):
    return {
        year_col: _maybe_edge_case(
            rng, str(rng.randint(2022, 2024)), ["1677", "1678", "2261", "2023.5", None]
        ),
        month_col: _maybe_edge_case(
            rng, str(rng.randint(1, 12)), ["0", "13", "101", "03", "1.0", "1.5", ""]
        ),
    }


def _random_raw_member(rng):
    row = {
        name: _maybe_edge_case(rng, rng.choice(LABELS[name]), EDGE_CASE_STRINGS, 0.08)
        for name in LOYALTY.texts
    }
    omit_salary = row["education"] == "Unpaid" or row["loyalty_card"] == "Trial"
    salary = _maybe_edge_case(
        rng, str(rng.randrange(10**8) / 1000), EDGE_CASE_NUMBERS, 0.3
    )
    row |= {
        "loyalty_number": _random_key(rng),
        "salary": None if omit_salary else salary,
    }
    row |= {
        "clv": _maybe_edge_case(rng, str(rng.randrange(9000)), EDGE_CASE_NUMBERS, 0.2)
    }
    row |= _random_period(rng, "enrollment_year", "enrollment_month")
    return _maybe_edge_case(
        rng,
        row,
        [row | _random_period(rng, "cancellation_year", "cancellation_month")],
        0.4,
    )


def _random_raw_activity(rng):
    row = {
        name: _maybe_edge_case(rng, str(rng.randrange(40) / 8), EDGE_CASE_NUMBERS)
        for name in MEASURES
    }
    row |= {
        "loyalty_number": _random_key(rng),
        **_random_period(rng, "activity_year", "activity_month"),
    }
    cutoff = datetime(rng.randint(2022, 2024), rng.randint(1, 12), 11)
    return row | {
        "delivered_at": rng.choice([None, cutoff, cutoff - timedelta(microseconds=1)])
    }


def _random_date(rng):
    return date(
        rng.randint(2021, 2023),
        rng.randint(1, 12),
        _maybe_edge_case(rng, 1, [15, 28], 0.2),
    )


def _random_raw_calendar_row(rng):
    day = _random_date(rng)
    row = {
        "calendar_date": day,
        "start_of_year": date(day.year, 1, 1),
        "start_of_quarter": date(day.year, day.month - (day.month - 1) % 3, 1),
        "start_of_month": day.replace(day=1),
    }
    edge_cases = [
        None,
        "NA",
        "2023-02-30",
        "2023-2-1",
        "2023-02-01T00",
        "1677-12-31",
        "\xa02023-02-01 ",
    ]
    return {
        name: _maybe_edge_case(rng, str(value), edge_cases, 0.15)
        for name, value in row.items()
    }


def _random_raw_dictionary_entry(rng):
    return {
        "table_name": _maybe_edge_case(
            rng, None, ["Trips", "trips", "People", *EDGE_CASE_STRINGS], 0.25
        ),
        "field_name": _maybe_edge_case(
            rng, rng.choice(["Member", "MEMBER", "Café", "cafe"]), EDGE_CASE_STRINGS
        ),
        "description": _maybe_edge_case(
            rng, "A key", ['Two\r\n"lines"', "é" * 32768, *EDGE_CASE_STRINGS[:4]], 0.4
        ),
    }


def _random_csv_text(rng, feed):
    make_row = _random_raw_member if feed is MEMBER_FEED else _random_raw_activity
    columns = list(zip(feed.headers, feed.columns))
    columns += _maybe_edge_case(
        rng, [], [[("Réf, no.", "")], [("#", "")], [("LOYALTY number", "")]], 0.3
    )
    columns = rng.sample(columns, len(columns) - _maybe_edge_case(rng, 0, [1, 2]))
    format_header = rng.choice(
        [str, str.upper, lambda name: f" {name.replace('_', '--')} (#)"]
    )
    records = [[format_header(header) for header, _ in columns]]
    for row in (make_row(rng) for _ in range(rng.randrange(12))):
        cells = [row.get(column) for _, column in columns]
        records.append(
            _maybe_edge_case(rng, cells, [cells[:-2], [*cells, "extra"], [], [""]], 0.2)
        )
    text = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    csv.writer(
        text, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    ).writerows(records)
    text = text.getvalue()
    edge_cases = [
        None,
        "",
        "\n",
        f"\ufeff{text}",
        f"\n{text}",
        text[:-7],
        f'{text}a"b',
        f"{text}\rx",
    ]
    return _maybe_edge_case(rng, text, edge_cases, 0.3)


def _random_csv_files(rng):
    feeds = [rng.choice([MEMBER_FEED, ACTIVITY_FEED]) for _ in range(80)]
    files = [
        {
            "feed": _maybe_edge_case(rng, feed.name, [None, "Members"]),
            "csv_text": _random_csv_text(rng, feed),
        }
        for feed in feeds
    ]
    return [
        f | {"file_id": i, "file_name": f"{i}.csv"}
        for i, f in enumerate(_add_duplicates(rng, files))
    ]


def _random_member(rng, loyalty_number):
    edge_cases = ["", " padded ", "NA", "\\N"]
    return make_member(
        loyalty_number,
        **{
            name: _maybe_edge_case(rng, rng.choice(LABELS[name]), edge_cases, 0.05)
            for name in LOYALTY.texts
        },
        salary=_maybe_edge_case(
            rng, Decimal(rng.randrange(10**7)) / 100, ["9999999999.99", "-0.01"]
        ),
        clv=_maybe_edge_case(
            rng, Decimal(rng.randrange(-500, 10**5)) / 100, ["250"], 1 / 3
        ),
        enrollment_date=_maybe_edge_case(
            rng, _random_date(rng), [date(2021, 3, 1)], 0.4
        ),
        cancellation_date=_maybe_edge_case(rng, None, [_random_date(rng)], 0.4),
    )


def _random_activity_rows(rng):
    keys = sorted(
        {
            (rng.choice(LOYALTY_NUMBERS[:40] + LOYALTY_NUMBERS[-4:]), _random_date(rng))
            for _ in range(700)
        }
    )
    return [
        month(
            *key,
            flights=rng.choice([0, 0, 1, 2, 5, -1]),
            distance=_maybe_edge_case(
                rng, rng.choice([0, 100, 200, 250]), [-7, 5000, 2**31 - 1], 0.05
            ),
            earned=_maybe_edge_case(
                rng, Decimal(rng.randrange(5000)) / 100, ["9999999999.99", "-1"], 0.02
            ),
            redeemed=_maybe_edge_case(rng, 0, [90, 2**31 - 1]),
            cost=Decimal(rng.randrange(500)) / 100,
        )
        for key in keys
    ]


def _random_key_changes(rng):
    chain = rng.sample(range(1000, 2000), 70)
    pairs = [
        *zip(chain, chain[1:]),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 300),
        (9, 9),
    ]
    pairs += [(old_number, HOT_KEY) for old_number in range(500, 560)]
    pairs += [
        (rng.choice(LOYALTY_NUMBERS), rng.choice([*range(100, 130), None, 1, 20]))
        for _ in range(40)
    ]
    pairs += [(None, 5), (21, 22), (22, 21)]
    rng.shuffle(pairs)
    columns = ("change_id", "old_number", "new_number")
    return _add_duplicates(
        rng, [dict(zip(columns, (i, *pair))) for i, pair in enumerate(pairs)]
    )


def _random_delete_request(rng, request_id):
    return {
        "request_id": request_id,
        "loyalty_number": rng.choice([*LOYALTY_NUMBERS, None, 999]),
    }
