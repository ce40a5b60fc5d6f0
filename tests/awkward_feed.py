"""Small synthetic tables covering the edge cases that the schemas allow.

Values are drawn from short lists, so ties, duplicates and boundary values are common. The data is
skewed: one listing and one raw line each make up about a third of their table.
"""

import math
import random
from datetime import datetime, timedelta

from tests.support import day, make_line_rows, make_quote

_PROVINCES = ["山东", "山西", "吉林", "辽宁", "山西省", "Ｚ", "z"]
_MARKETS = [
    "hub",
    "Hub",
    "ｈｕｂ",
    "north\xa0gate",
    "northgate",
    'say "x",',
    "\U00020bb7",
    "～",
]
_PRODUCTS = [
    "土豆",
    "樱桃",
    "蛤蜊",
    "土豆\u3000",
    "土豆片",
    "\U00020bb7",
    "Ａ",
    "a",
    "b",
    "c",
    "d",
    "e",
]
_PRICES = [
    1.0,
    1.005,
    1.01,
    2.0,
    2.0,
    4.0,
    0.25,
    8.0,
    0.001,
    0.0,
    -0.004,
    -1.005,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
_PRICE_TOKENS = ["2.0", "2.00", "1.005", "+3.5", ".8", "5.", "1.2e+01", "-1.005", "0"]
_PRICE_TOKENS += ["1e999", "NaN", "3d", "0x1p2", "３"]
_MICROSECOND = timedelta(microseconds=1)
_TIMESTAMPS = [
    *(
        day(day_index) + offset
        for day_index in (0, 7, 28, 31, 60)
        for offset in (-_MICROSECOND, timedelta(), _MICROSECOND)
    ),
    *(day(day_index, hours=9) for day_index in (1, 2, 3, 14, 15, 29, 45, 130)),
    *(
        datetime(2024, month, 1) + offset
        for month in (7, 10)
        for offset in (-_MICROSECOND, timedelta())
    ),
    # The first of these falls in the daylight saving time gap of the session time zone.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 15),
]
_DELAYS = [
    timedelta(),
    timedelta(),
    timedelta(hours=72),
    timedelta(hours=72) + _MICROSECOND,
    -_MICROSECOND,
    timedelta(days=40),
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    province_lines = [
        "山东",
        "山西\tremark",
        "山西",
        " 吉林",
        "",
        " \t",
        "辽宁 x",
        "海南",
        "海南",
        "z\u3000x",
    ]
    return {
        "quote_lines": _make_quote_lines(rng),
        "province_lines": [
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(province_lines)
        ],
        "price_quotes": _make_price_quotes(rng),
        "quote_changes": _make_quote_changes(rng),
        "watchlists": _make_watchlists(rng),
    }


def _make_line(rng):
    fields = [
        rng.choice(values)
        for values in (_PRODUCTS, _PRICE_TOKENS, "xy", _MARKETS, _PROVINCES, "cd")
    ]
    position = rng.randrange(6)
    fields[position] = rng.choice(
        [fields[position]] * 8 + ["", f" {fields[position]} ", "two words"]
    )
    separator = rng.choice(["\t"] * 10 + [" ", "\t\t", "\v", "\f", ",", "\u3000"])
    return (
        rng.choice([""] * 12 + [" ", "\t"])
        + separator.join(fields)
        + rng.choice([""] * 6 + ["\t", " ", "\x85"])
    )


def _make_quote_lines(rng):
    hot_line = "土豆\t1.01\tx\thub\t山西\tc"
    files = {
        f"feed-{i}": [_make_line(rng) for _ in range(150)]
        + [hot_line] * 75
        + ["", " \t"]
        for i in range(5)
    }
    base_lines = files["feed-0"]
    files |= {
        "again": base_lines[::-1],
        "and-again": base_lines,
        "cut": base_lines[:-1],
        "padded": [*base_lines, hot_line],
    }
    files |= {"aab": ["a", "a", "b"], "abb": ["a", "b", "b"]}
    rows = []
    for name, lines in files.items():
        rows += make_line_rows(
            lines, name, day(rng.randrange(5)), first_id=len(rows) - 100
        )
    return rows


def _make_fields(rng):
    return {
        "product": rng.choice([*_PRODUCTS, "", None]),
        "price": rng.choice(_PRICES[:9] * 2 + _PRICES),
        "extra": rng.choice(["x", None]),
        "market": rng.choice([*_MARKETS, "", None]),
        "province": rng.choice([*_PROVINCES, "", None]),
        "city": rng.choice(["c", "d", "", None]),
        "quoted_at": rng.choice([*_TIMESTAMPS, None]),
    }


def _make_price_quotes(rng):
    payloads = [_make_fields(rng) for _ in range(1800)]
    payloads += [
        _make_fields(rng) | {"province": "山东", "market": "hub", "product": "土豆"}
        for _ in range(1000)
    ]
    payloads += [
        _make_fields(rng) | {"province": "辽宁", "product": "speciality"}
        for _ in range(5)
    ]
    payloads += [
        _make_fields(rng) | {"province": "海南", "product": "coconut"} for _ in range(5)
    ]
    # Build a chain of markets where each duplicates five quotes from the previous one (only four for the last).
    for link in range(6):
        for product in _PRODUCTS[: 5 if link < 5 else 4]:
            shared_fields = {
                "product": product,
                "price": 2.0,
                "quoted_at": day(20, minutes=link),
                "province": "吉林",
            }
            payloads += [
                shared_fields | {"market": f"mirror-{(link + offset) * 3 % 7}"}
                for offset in (0, 1)
            ]
    quote_ids = rng.sample(range(-2000, 2000), len(payloads))
    rows = [
        make_quote(
            quote_id,
            **fields,
            received_at=(fields["quoted_at"] or day(5)) + rng.choice(_DELAYS),
        )
        for quote_id, fields in zip(quote_ids, payloads, strict=True)
    ]
    return rows + rng.choices(rows, k=300)


def _make_quote_changes(rng):
    change_types = ["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", "review", None]
    rows = [
        {
            "change_id": change_id,
            "quote_id": rng.randrange(-150, 150),
            "kind": rng.choice(change_types),
        }
        | {"changed_at": day(rng.randrange(3))}
        | _make_fields(rng)
        for change_id in range(600)
    ]
    return rows + rng.choices(rows, k=40)


def _make_watchlists(rng):
    def sample_nullable_array(values):
        return rng.choice(
            [
                None,
                *(
                    rng.choices([*values, "", "unknown", None], k=count)
                    for count in range(6)
                ),
            ]
        )

    return [
        {
            "watch_id": i,
            "provinces": sample_nullable_array(_PROVINCES),
            "products": sample_nullable_array(_PRODUCTS),
        }
        for i in range(60)
    ]
