"""Tests for column functions, using fixed cases and comparisons with Python equivalents."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.functions import dates, keys, numbers, strict_json, text
from tests.support.checks import evaluate

few_batches = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def text_batch_strategy(alphabet: str):
    return st.lists(st.text(alphabet, max_size=9), min_size=100, max_size=100)


CASES = {
    text.trim: {
        " \t\xa0a b\N{EM SPACE}\n": "a b",
        "\x1fa": "\x1fa",
        " ": "",
        None: None,
    },
    text.clean_cell: {
        " NaN\xa0": "",
        "None": "",
        "nat x": "nat x",
        "nano": "nano",
        None: "",
    },
    text.fold_name: {"Sender_E-mail 2": "senderemail2", "É": ""},
    numbers.to_whole_number: {
        "2.9": 2,
        "-2.9": -2,
        "+007": 7,
        "9223372036854775807.5": 2**63 - 1,
        **dict.fromkeys(("9223372036854775808", "1e3", "3.", ".5", "3\n", "٣", "")),
    },
    numbers.to_amount: {
        " 1.005\xa0": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "0" * 60 + "7": Decimal("7.00"),
        **dict.fromkeys(("9999999999999999.995", "1,5", "nan", "1e2", "")),
    },
    dates.to_export_date: {
        " 2025-07-04 23:59:59": date(2025, 7, 4),
        **dict.fromkeys(
            ("2025-07-04T10:00:00", "2025-07-04 24:00:00", "2025-7-4", "2025-02-29")
        ),
        "0000-01-01": None,
    },
    dates.to_sheet_date: {
        **dict.fromkeys(
            ("2025-07-04", "4/7/2025", "04/07/2025", "45842"), date(2025, 7, 4)
        ),
        **dict.fromkeys(("31/6/2025", "4584", "45842.0", "4/7/25", "2025", "")),
    },
    dates.to_utc_time: {
        "2025-03-09": datetime(2025, 3, 9),
        # This time falls in the session time zone's DST gap.
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:11.9999999999-23:30": datetime(2025, 3, 10, 2, 0, 11),
        "2025-03-09T00:10+00:30": datetime(2025, 3, 8, 23, 40),
        "9/3/2025 07:05:01": datetime(2025, 3, 9, 7, 5, 1),
        **dict.fromkeys(
            ("2025-03-09T24:00", "2025-03-09T10:00:60", "2025-03-09T10", "30/2/2025")
        ),
        "0001-01-01T00:00:00+01:00": None,
    },
    strict_json.is_valid: {
        **dict.fromkeys(('{"a":1,"a":2}', " null\n", '"x"', "-0.5e3", "[[]]"), True),
        **dict.fromkeys(
            ("", None, "{} x", "1,2", '{},"x"]', "[NaN]", "{'a':1}", "[1,]"), False
        ),
        **dict.fromkeys(("\N{BYTE ORDER MARK}{}", '["\t"]', "01", "{}{}"), False),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    expected = CASES[function]
    assert (
        dict(zip(expected, evaluate(spark, function, expected), strict=True))
        == expected
    )


@few_batches
@given(text_batch_strategy("aIiSsKk ßẞſﬆİıΣσςÉ\N{KELVIN SIGN}"))
def test_casefold_matches_python(spark, texts):
    assert evaluate(spark, text.casefold, texts) == [
        value.casefold() for value in texts
    ]


@few_batches
@given(text_batch_strategy('aAuF\\"/\n\b\x00\x1f\x7fé€\N{PAPERCLIP}'))
@example([r"\uABCD", r"\\uABCD"])
def test_canonical_json_matches_python(spark, texts):
    actual = evaluate(
        spark, lambda col: keys.to_canonical_json(b=col, a=F.lit(3)), texts
    )
    assert actual == [
        json.dumps({"a": 3, "b": value}, separators=(",", ":")) for value in texts
    ]


@few_batches
@given(text_batch_strategy('[]{}",:1 \\'))
def test_json_validation_matches_python(spark, texts):
    def is_valid_json(candidate: str) -> bool:
        try:
            json.loads(candidate)
        except ValueError:
            return False
        return True

    assert evaluate(spark, strict_json.is_valid, texts) == list(
        map(is_valid_json, texts)
    )


def test_marked_values_preserve_json_type(spark):
    def extract_type_and_text(document):
        value = strict_json.extract_fields(strict_json.mark(document), ["a"])["a"]
        return F.struct(strict_json.is_string(value), strict_json.as_text(value))

    long_text = '\\"' * 200_000
    documents = [
        '{"a":1}',
        '{"a":"1"}',
        '{"a":1,"\\u0061":"\'"}',
        f'{{"a":"{long_text}"}}',
        "{}",
    ]
    assert list(map(tuple, evaluate(spark, extract_type_and_text, documents))) == [
        (False, "1"),
        (True, "1"),
        (True, "'"),
        (True, '"' * 200_000),
        (False, None),
    ]


def test_supplier_key_falls_back_from_domain_to_slug_to_digest(spark):
    # Synthetic sender data.
    senders = [
        "AP@Acme.Example.||",
        "x@ .|Acme Ltd|Inv #7",
        "|NaN|" + "a" * 70,
        " Scan |none|--",
    ]
    columns = ["sender_email", "sender_name", "subject"]
    df = spark.createDataFrame([sender.split("|") for sender in senders], columns)
    assert [row[0] for row in df.select(keys.supplier_key()).collect()] == [
        "acme.example",
        "name-subject:acme-ltd-inv-7",
        "name-subject:" + "a" * 60,
        "unknown:" + hashlib.sha256(b"scan||--").hexdigest()[:16],
    ]


def test_elapsed_days_rounds_half_up_and_clamps_to_zero(spark):
    ends = [
        "2025-03-09 00:07:11.999999",
        "2025-03-09 00:07:12",
        "2025-03-11 16:12",
        "2025-03-01",
    ]
    start = dates.timestamp_literal(datetime(2025, 3, 9))
    days = evaluate(
        spark, lambda end: dates.elapsed_days(start, end.cast("timestamp_ntz")), ends
    )
    assert days == [Decimal("0.00"), Decimal("0.01"), Decimal("2.68"), Decimal("0.00")]
