"""Tests for parsing cells into typed values. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.samples import NBSP
from tillhouse.functions import cells

MALFORMED = "malformed"
CASES = {
    "DATE": {
        "2026-02-01 23:59:59": date(2026, 2, 1),
        "2024-02-29  ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                None,
                "",
                "  ",
                "01.02.2026",
                " 2026-02-01",
                "2026-2-1",
                "2026-02-1 10:00",
                "٢٠٢٦-02-01",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-13-45",
                "2025-02-29",
                "0000-01-01",
                "2026-02-011",
                "2026-02-01 25:00",
            ],
            MALFORMED,
        ),
    },
    "TIMESTAMP": {
        "2026-02-01": datetime(2026, 2, 1),
        "2026-02-01T10:05": datetime(2026, 2, 1, 10, 5),
        "2026-01-31 10:05:06": datetime(2026, 1, 31, 10, 5, 6),
        "2026-03-08 02:30:00.12 ": datetime(2026, 3, 8, 2, 30, 0, 120000),
        **dict.fromkeys(
            [None, "", "10:05", " 2026-02-01 10:05:06", "2026-2-01 10:05:06."]
        ),
        **dict.fromkeys(
            [
                "2026-02-01 24:00:00",
                "2026-02-30 10:05:06",
                "2026-04-31 10:05:06",
                "2026-02-01 10:05:60",
                "2026-02-01 1:05",
                "2026-02-01 10",
                "2026-02-01T",
                "2026-02-01 10:05:06.",
                "2026-02-01 10:05:06.1234567",
                "2026-02-01 10:05:06Z",
                "2026-02-01 10:05:6Z",
                "2026-02-01 10:05:06\n",
                "2026-02-01  10:05",
            ],
            MALFORMED,
        ),
    },
    "INT": {
        "7": 7,
        " +007 ": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys([None, "", "  "]),
        **dict.fromkeys(
            ["2147483648", "7.0", "1e2", "\t7", "7\n", "\t", "8 ч", "-", "７"],
            MALFORMED,
        ),
    },
    "BIGINT": {str(2**63 - 1): 2**63 - 1, "0" * 30 + "1": 1, str(2**63): MALFORMED},
    "AMOUNT_OR_ZERO": {
        " 12,5 ": Decimal("12.5"),
        "+.5": Decimal("0.5"),
        "5.": Decimal(5),
        "1,5E2": Decimal(150),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "0.00004" + "9" * 60: Decimal(0),
        "1." + "3" * 60: Decimal("1.3333"),
        "9999999999.99994": Decimal("9999999999.9999"),
        **dict.fromkeys([None, "", " ", "1e-06", "0e99", "1e-999999999"], Decimal(0)),
        **dict.fromkeys(
            [
                "9999999999.99995",
                "1e10",
                "1e999999999",
                "1e99999999999",
                "1e2147483647",
            ],
            MALFORMED,
        ),
        **dict.fromkeys(
            [
                "1 250,00",
                "1,250.00",
                ".",
                "-",
                "1e",
                "NaN",
                "Infinity",
                "1d",
                "1\n",
                NBSP,
            ],
            MALFORMED,
        ),
    },
    "AMOUNT_OR_NULL": {"0": Decimal(0), None: None, "  ": None, "нет": MALFORMED},
    "NAME": {
        None: "",
        "  Чай  с мёдом ": "Чай  с мёдом",
        f"\tЧай{NBSP}": f"\tЧай{NBSP}",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind_name", CASES)
def test_cell_is_parsed_or_flagged_as_malformed(spark, kind_name, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parser = getattr(cells, kind_name)
    expected = CASES[kind_name]
    raw_df = session.createDataFrame([(text,) for text in expected], "cell string")
    parsed_df = raw_df.select(
        "cell",
        parser.malformed("cell").alias("malformed"),
        parser.value("cell").alias("value"),
    )
    rows = [row.values() for row in parsed_df.toArrow().to_pylist()]
    assert all(is_malformed is not None for _, is_malformed, _ in rows)
    assert {
        text: MALFORMED if is_malformed else value for text, is_malformed, value in rows
    } == expected
