"""Tests for CSV record splitting and field type casting."""

from itertools import product

import pytest

from tests.builders import frame, rows
from tillmart.functions import csv
from tillmart.schemas import MONEY_TYPE


def reference_split_record(text: str) -> list[str] | None:
    """Split an RFC 4180 record character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def split(spark, lines: list[str], delimiter: str = ",") -> dict[str, list[str] | None]:
    lines_df = frame(spark, "line string", [(text,) for text in lines])
    return dict(lines_df.select("line", csv.split_record("line", delimiter)).collect())


def test_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('é,"\\', repeat=length)
    ]
    assert split(spark, lines) == {text: reference_split_record(text) for text in lines}


def test_splits_long_and_wide_lines_without_truncation(spark):
    lines = [
        '"' + 'a""' * 100_000 + '",b',
        ",".join(['"x"'] * 50_000),
        '"' + "a," * 100_000,
    ]
    assert split(spark, lines) == {text: reference_split_record(text) for text in lines}


@pytest.mark.parametrize("delimiter", [";", "\t", "|"])
def test_custom_delimiter_preserves_commas(spark, delimiter):
    unquoted = f"a,b{delimiter}"
    quoted = f'"a{delimiter}b"{delimiter}c,d'
    assert split(spark, [unquoted, quoted], delimiter) == {
        unquoted: ["a,b", ""],
        quoted: [f"a{delimiter}b", "c,d"],
    }


CONVERSIONS = {
    "bigint": {
        " +007 ": 7,
        "0" * 50 + "1": 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "1.0", "1e3", "\t1", "1\n", "٣", "+", " ", "1L"]
        ),
    },
    "int": {"-2147483648": -(2**31), "2147483648": None},
    MONEY_TYPE: {
        "5": "5.00",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004" + "9" * 60: "0.00",
        "0" * 60 + "2.5": "2.50",
        "9999999999999999.994": "9999999999999999.99",
        **dict.fromkeys(
            ["9999999999999999.995", "9" * 60, ".5", "5.", "1,250.00", "1e2", "NaN"]
        ),
    },
    "date": {
        " 2024-02-29 ": "2024-02-29",
        "1582-10-10": "1582-10-10",
        **dict.fromkeys(
            ["2025-02-29", "2025-3-01", "2025-03", "2025-03-01 10:00", "0000-01-01"]
        ),
    },
    "string": {" 007 ": " 007 "},
}


@pytest.mark.parametrize("data_type", CONVERSIONS)
def test_safe_cast_accepts_only_supported_formats(spark, data_type):
    expected = CONVERSIONS[data_type]
    input_df = frame(spark, "text string", [(text,) for text in expected])
    assert (
        dict(rows(input_df.select("text", csv.safe_cast("text", data_type))))
        == expected
    )
