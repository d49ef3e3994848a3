"""Unit tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from depotwise.functions import dates, identifiers, messages
from depotwise.functions.typed_text import parse_as
from depotwise.plans.defect_fact import document_label
from tests.builders import at, make_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, input_type: str, cases: dict) -> None:
        input_df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
        results = [
            row[0] for row in input_df.select(expression(col("value"))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_date_from_key_uses_first_eight_digits(check):
    valid = {
        20230213: date(2023, 2, 13),
        2023021399: date(2023, 2, 13),
        15821010: date(1582, 10, 10),
    }
    invalid = dict.fromkeys(
        [None, 0, -1, -20220131, 202201, 2022011, 20220230, 20221301, 15000229]
    )
    check(dates.date_from_key, "int", valid | invalid)


def test_strict_date_from_key_raises_only_on_malformed_key(check):
    def parse_strict(key):
        return dates.date_from_key(key, strict=True)

    check(parse_strict, "int", {None: None, 20240229: date(2024, 2, 29)})
    with pytest.raises(PySparkException, match="malformed date key 20230230"):
        check(parse_strict, "int", {20230230: None})


def test_guid_text_supports_both_byte_orders(check):
    binary = bytes.fromhex("00112233445566778899AABBCCDDEEFF")
    invalid = dict.fromkeys([None, b"", binary[:15], binary + b"0"])
    check(
        identifiers.guid_text,
        "binary",
        {binary: "00112233-4455-6677-8899-aabbccddeeff"} | invalid,
    )
    check(
        lambda value: identifiers.guid_text(value, mixed_endian=True),
        "binary",
        {binary: "33221100-5544-7766-8899-aabbccddeeff"} | invalid,
    )


def test_is_guid_is_case_insensitive_and_requires_full_match(check):
    guid = "00112233-4455-6677-8899-aabbccddeeff"
    malformed = dict.fromkeys(
        [f"{guid}\n", f" {guid}", guid[1:], guid.replace("-", ""), ""], False
    )
    check(identifiers.is_guid, "string", {guid: True, guid.upper(): True} | malformed)


def test_clean_serial_only_lowercases_and_trims_padding(check):
    check(
        identifiers.clean_serial,
        "string",
        {" \tЁЖ 1\u00a0": "ёж 1", "A\n": "a\n", None: None},
    )


def test_calendar_days_between_ignores_time_of_day(check):
    end_time = dates.timestamp_ntz_literal(at("2023-03-01 00:01"))
    cases = {at("2023-02-28 23:59"): 1, at("2023-03-01 23:59"): 0, at("2023-03-02"): -1}
    check(
        lambda value: dates.calendar_days_between(value, end_time),
        "timestamp_ntz",
        cases,
    )


def test_local_time_literal_converts_to_business_time_zone(spark):
    local_time = dates.local_time_literal(datetime(2023, 2, 28, 21, 30, tzinfo=UTC))
    assert spark.range(1).select(local_time).first()[0] == at("2023-03-01 00:30")
    with pytest.raises(ValueError, match="needs a time zone"):
        dates.local_time_literal(at("2023-02-28 21:30"))


def test_dst_transition_in_session_time_zone_has_no_effect(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = at("2021-03-14 02:30:09.5")
    midnight = dates.timestamp_ntz_literal(date(2021, 3, 14))
    check(
        dates.day_first_text,
        "timestamp_ntz",
        {dst_gap_time: "14.03.2021 02:30:09", None: None},
    )
    check(
        lambda value: dates.seconds_between(midnight, value),
        "timestamp_ntz",
        {dst_gap_time: Decimal("9009.5"), at("2021-03-15"): Decimal(86400)},
    )


def test_document_label_omits_null_number(check):
    time = dates.timestamp_ntz_literal(at("2023-02-13 14:05:09"))
    cases = {
        "042": "Работа с браком 042 от 13.02.2023 14:05:09",
        None: "Работа с браком  от 13.02.2023 14:05:09",
    }
    check(lambda number: document_label(number, time), "string", cases)


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "int",
            {"3": 3, "3.00": 3, "-007": -7},
            ["3.7", "3.", " 3", "+3", "2147483648", "٣"],
        ),
        (
            "decimal(5,2)",
            {"-12.5": Decimal("-12.50"), "0999.990": Decimal("999.99")},
            ["1000", "1.005", "1 250,40", "nan", "1e2", ".5", "1.", "1\n"],
        ),
        ("double", {"1.5": 1.5, "-2": -2.0}, ["Infinity", "1d", "1e3"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-2-1", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"3999-11-01 00:00:09": at("3999-11-01 00:00:09")},
            [
                "2023-01-31",
                "2023-01-31T14:05:09",
                "2023-01-31 23:59:60",
                "2023-01-31 24:00:00",
            ],
        ),
    ],
)
def test_parse_as_accepts_only_strict_formats(check, kind, good, bad):
    check(
        lambda text: parse_as(text, DataType.fromDDL(kind)),
        "string",
        good | dict.fromkeys(bad),
    )


def test_response_must_be_a_single_json_array_of_objects(check):
    valid = {
        " [] ": [],
        "[{}]": [(None, None, None)],
        '[{"NomenclatureID": "p", "SN": "\\u0451\\n", "SupplierID": null, "x": [1]}]': [
            ("p", "ё\n", None)
        ],
        '[{"sn": "wrong case", "SN": 12, "SupplierID": true}]': [(None, "12", "true")],
    }
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}] x",
        "[{}]]",
        "[{}, 5]",
        "[null]",
        "[[{}]]",
    ]
    invalid += [
        '[{}],"x":1',
        '[{}],"complete":true}] junk',
        "[{}],[{}]",
        "[{}],[{}]] junk",
    ]
    check(
        messages.decode_answer,
        "string",
        valid | dict.fromkeys([*invalid, "[{'SN': 1}]"]),
    )


def test_decode_request_returns_distinct_complete_keys(check):
    key = '{"nomenclatureGuid": "p", "serialNumber": ""}'
    request = f'{{"requested_products": [{key}, {key}, {{"serialNumber": "s"}}, null]}}'
    cases = {request: [("p", "")], request[:-1]: [], "{}": [], None: []}
    check(messages.decode_request, "string", cases)
