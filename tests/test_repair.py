"""Tests for malformed line repair. All corruption is synthetic, so the expected output is known."""

import random

import pandas as pd
import pytest

from quotemill.definitions import sql_definition
from quotemill.plans.quality.repair import repair_broken_lines
from quotemill.sources.tables import PROVINCE_LINES
from tests.support import make_line_rows, query, write_data_folder

VALID_LINES = [
    "pear\t2.0\tk1\tHarbour,Hall\tNorth\tAlton",
    "redplum\t3.0\tk1\tHarbour,Hall\tNorth\tAlton",
    "plum\t3.0\tk1\tHillside\tNorth\tBury",
    "plum\t3.0\tk1\tCentral\tNorth\tBury",
    "plum\t3.0\tk1\tCentral\tSouth\tCobh",
]
HARBOUR = ("Harbour,Hall", "North", "Alton")
HILLSIDE = ("Hillside", "North", "Bury")
REPAIR_CASES = {
    "pear\t2.5\tk2\tHillside\tNorth\t": [
        ("pear", 2.5, "k2", *HILLSIDE, ["missing_field"])
    ],
    "pear\t\tk2\tHillside\tNorth\tBury": [
        ("pear", None, "k2", *HILLSIDE, ["missing_field"])
    ],
    "pear\t2.5\t\tHillside\tNorth\tBury": [
        ("pear", 2.5, None, *HILLSIDE, ["missing_field"])
    ],
    "pear\t2.5\tk2\tCentral\t\tCobh": [
        ("pear", 2.5, "k2", "Central", "South", "Cobh", ["missing_field"])
    ],
    "pear\t2.5\tk2\tNewcomer\tSouth\t": [
        ("pear", 2.5, "k2", "Newcomer", "South", None, ["missing_field"])
    ],
    "pear\t2.5\tk2\tHill": [("pear", 2.5, "k2", *HILLSIDE, ["missing_field"])],
    "  quince\t2.5\tk2\tHillside\tNorth\tBury": [
        ("quince", 2.5, "k2", *HILLSIDE, ["indent"])
    ],
    "red plum\t2.5\tk2\tHillside\tNorth\tBury": [
        ("redplum", 2.5, "k2", *HILLSIDE, ["split_field"])
    ],
    "pear\t2.5\tk2\tHill side\tNorth\t": [
        ("pear", 2.5, "k2", *HILLSIDE, ["split_field", "missing_field"])
    ],
    "pear\t2.5\tk2\tHillsideNorth\tBury": [
        ("pear", 2.5, "k2", *HILLSIDE, ["joined_fields"])
    ],
    "pear\t2.5\tk2\tHillside\tNorth\tBury\tlate": [
        ("pear", 2.5, "k2", *HILLSIDE, ["surplus_field"])
    ],
    "pear,2.5,k2,Harbour,Hall,North,Alton": [
        ("pear", 2.5, "k2", *HARBOUR, ["separators", "split_field"])
    ],
    "\u3000".join(["pear", "2.5", "k2", *HILLSIDE]): [
        ("pear", 2.5, "k2", *HILLSIDE, ["separators"])
    ],
    "pear\t２,５元\tk2\tHillside\tNorth\tBury": [
        ("pear", 2.5, "k2", *HILLSIDE, ["price_format"])
    ],
    "pear\t2.5\tk2\tHillside\tNorth\tBuryredplum\t4\tk3\tHarbour,Hall\tNorth\tAlton": [
        ("pear", 2.5, "k2", *HILLSIDE, ["run_together"]),
        ("redplum", 4.0, "k3", *HARBOUR, ["run_together"]),
    ],
    "pear\t2.5\tk2\tHillside\tNorth\tBury\tsent very late": [
        ("pear", 2.5, "k2", *HILLSIDE, ["surplus_field"])
    ],
    "re d pl um\t2.5\tk2\tHillside\tNorth\tBury": [
        ("redplum", 2.5, "k2", *HILLSIDE, ["split_field"])
    ],
    "r e d p l u m\t2.5\tk2\tHillside\tNorth\tBury": [
        ("redplum", 2.5, "k2", *HILLSIDE, ["split_field"])
    ],
    "pear\t2.5\tlot k 2\tHillside\tNorth\tBury": [
        ("pear", 2.5, "lot k 2", *HILLSIDE, ["split_field"])
    ],
    "pear, 2.5, k2, Hillside, North, Bury": [
        ("pear", 2.5, "k2", *HILLSIDE, ["separators"])
    ],
    "pear\t2.5\tk2\tUnheard\tOf\tHill": [],
    "pear\t2.5\tk2\tCentral": [],
    "\t2.5\tk2\tHillside\tNorth\tBury": [],
    "pear\tn/a\tk2\tHillside\tNorth\tBury": [],
    "name\tprice\tnote\tmarket\tprovince\tcity": [],
    "<td>junk</td> " * 3: [],
    "": [],
    VALID_LINES[0]: [],
}


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("damaged"),
        quote_lines=make_line_rows([*REPAIR_CASES, *VALID_LINES * 40], first_id=0),
        province_lines=[
            {"line_no": 1, "line": "North remark"},
            {"line_no": 2, "line": " South省"},
        ],
    )
    return repair_broken_lines(spark, data_dir).orderBy("line_id", "part").collect()


@pytest.mark.parametrize(("line_id", "line"), list(enumerate(REPAIR_CASES)))
def test_handles_each_corruption_type(repaired, line_id, line):
    assert [row[2:] for row in repaired if row.line_id == line_id] == REPAIR_CASES[line]


def make_corrupt_line(rng, product, price, extra, market, province, city):
    valid_line = "\t".join([product, str(price), extra, market, province, city])
    midpoint = len(market) // 2
    return rng.choice(
        [
            f" {valid_line}",
            f"{valid_line}\tremark",
            valid_line + valid_line,
            valid_line.replace("\t", ","),
            valid_line.removesuffix(city),
            valid_line.replace(f"\t{province}\t", "\t\t"),
            valid_line.replace(market, f"{market[:midpoint]} {market[midpoint:]}"),
            valid_line.replace(
                market, f"{market[:midpoint]} {market[midpoint:]}"
            ).removesuffix(city),
        ]
    )


def test_recovers_randomly_corrupted_sample_lines(spark, sample_dir, tmp_path):
    rng = random.Random(3)
    sql = f"FROM ({sql_definition('ingest_quotes')}) WHERE price > 0 AND product <> '' ORDER BY ALL"
    quotes = query(sample_dir, sql).fetchall()
    rng.shuffle(quotes)
    originals = quotes[:2000]
    intact_quotes = quotes[2000:]
    lines = [make_corrupt_line(rng, *fields) for fields in originals] + [
        "\t".join(map(str, fields)) for fields in intact_quotes
    ]
    provinces = pd.read_parquet(PROVINCE_LINES.path(sample_dir)).to_dict("records")
    data_dir = write_data_folder(
        tmp_path,
        quote_lines=make_line_rows(lines, first_id=0),
        province_lines=provinces,
    )

    rows = repair_broken_lines(spark, data_dir).where("line_id < 2000").collect()
    assert len({row.line_id for row in rows}) >= 0.98 * len(originals)
    assert sum(row[2:8] == originals[row.line_id] for row in rows) >= 0.98 * len(rows)


def test_repairs_long_names_and_many_concatenated_records(spark, tmp_path):
    market, city = "m" * 8000, "c" * 3000
    lines = [
        f"pear 1 x {market} North {city}",
        VALID_LINES[2],
        f"pear 2 x {market[:5000]}",
        VALID_LINES[2] * 300,
    ]
    data_dir = write_data_folder(
        tmp_path,
        quote_lines=make_line_rows(lines),
        province_lines=[{"line_no": 1, "line": "North"}],
    )
    truncated_row, *concatenated_rows = (
        repair_broken_lines(spark, data_dir).orderBy("line_id", "part").collect()
    )
    assert truncated_row[2:8] == ("pear", 2.0, "x", market, "North", city)
    assert [row[2:8] for row in concatenated_rows] == [
        ("plum", 3.0, "k1", *HILLSIDE)
    ] * 300
