"""Test parsing and coercion of raw extract fields. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailflow.functions import cleaning
from retailflow.functions.coercion import coerce_field
from retailflow.schema import Domain, Field
from tests.building import frame

# Staged text and its expected parsed value, by domain.
VALUES = {
    Domain.ID: {
        "7": 7,
        "007": 7,
        " 7 ": 7,
        "7\r\r": 7,
        "0" * 30: 0,
        str(2**63 - 1): 2**63 - 1,
    },
    Domain.ZIP: {"02134": 2134, "0000002134 ": 2134, "99999": 99999},
    Domain.COUNT: {" -3 ": -3, "+7": 7, "-2147483648": -(2**31)},
    Domain.PRICE: {
        "$1,200.50": Decimal("1200.50"),
        ".99": Decimal("0.99"),
        "$ 7. ": Decimal("7.00"),
        "-$3.005": Decimal("-3.01"),
        "9,999.994": Decimal("9999.99"),
    },
    Domain.DATE: {
        "1990-3-7": date(1990, 3, 7),
        "02/29/2024": date(2024, 2, 29),
        "7-4-2001\r": date(2001, 7, 4),
        "1-12-2001": date(2001, 1, 12),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    },
    Domain.TEXT: {" a\r ": " a\r ", "😀😀😀😀\r": "😀😀😀😀"},
}
# Non-empty inputs that parse as null without being flagged as invalid.
PARSED_AS_NULL = {
    Domain.PRICE: ["$", ",$"],
    Domain.DATE: [
        "0000-00-00",
        "00/00/0000",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:15:00",
        "1/2-2020",
        "6/17/50",
        "Cancelled",
    ],
}
INVALID_VALUES = {
    Domain.ID: [
        " ",
        "-1",
        "-0",
        "+1",
        "1.0",
        "1e3",
        "\t1",
        "1\n",
        "1\r ",
        "٣",
        str(2**63),
    ],
    Domain.ZIP: ["100000", "02134-1234", "-1", "21.4"],
    Domain.COUNT: ["3.5", "1,200", "2147483648", "-", "- 1"],
    Domain.PRICE: ["9999.995", "$ ", "1e2", "1.2.3", ".", "€4", "NaN", "9" * 50],
    Domain.DATE: ["2021-02-30", "13/1/2020", "00-00-0000", "0000-01-01"],
}
COERCIONS = {
    Domain.TEXT: {"Texas": "Texa", "TX": "TX"},
    Domain.ID: {"+5": "5", "6.0": "6", "007": "007"}
    | dict.fromkeys(["12ab", "1.2E+7", "-1", "x", str(2**63)]),
    Domain.ZIP: {"02134-1234": "2134", "123456": "99999", "-4": "0", "none": "0"},
    Domain.COUNT: {
        "3.5": "4",
        "1,200": "1",
        "-" + "9" * 50: "-2147483648",
        "3000000000": "2147483647",
    },
    Domain.PRICE: {
        "$10,000.00": "9999.99",
        "4.5 each": "4.50",
        "ask staff": "0.00",
        "$": "$",
    },
    Domain.DATE: {"2021-02-30": None, "soon": "soon", "1/2/2020": "1/2/2020"},
}


def evaluate(spark, texts, field, column):
    staged_df = frame(
        spark, [(text, text) for text in texts], given="string", value="string"
    )
    cleaned_df = staged_df.withColumn("value", cleaning.clean_field(field))
    return dict(cleaned_df.select("given", column).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("domain", Domain)
def test_parses_values_and_flags_domain_violations(spark, configure, domain, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    field = Field("value", "value", domain, max_length=4)
    result_col = F.struct(cleaning.parse_field(field), cleaning.breaks_domain(field))
    expected = {text: (value, False) for text, value in VALUES[domain].items()}
    expected |= dict.fromkeys(
        [None, "", "\r\r", *PARSED_AS_NULL.get(domain, [])], (None, False)
    )
    expected |= dict.fromkeys(INVALID_VALUES.get(domain, []), (None, True))
    assert evaluate(spark, expected, field, result_col) == expected


@pytest.mark.parametrize("domain", COERCIONS)
def test_coercion_changes_only_invalid_values(spark, domain):
    field = Field("value", "value", domain, max_length=4)
    assert (
        evaluate(spark, COERCIONS[domain], field, coerce_field(field))
        == COERCIONS[domain]
    )
