"""Tests for schema conformance under schema drift and for feed payload parsing."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import NAN, at, create_df, create_df_from_tuples
from tripmart.quality.profiles import check_schema_conformance
from tripmart.schema import PICKUP, TRIP_COLUMNS, conform, declared
from tripmart.sources.feed import parse_messages


def test_conform_nulls_doubles_not_representable_as_bigint(spark):
    values = [2.0, -3.0, -(2.0**63), 1.5, NAN, None, 2.0**63, -1e30, float("inf")]
    counts = create_df_from_tuples(
        spark, [(value,) for value in values], passenger_count="double"
    )
    assert [row[0] for row in conform(counts).collect()] == [2, -3, -(2**63)] + [
        None
    ] * 6


def test_conform_keeps_undeclared_columns_and_declared_drops_them(spark):
    columns = {"VendorID": "int", "fare_amount": "bigint", "Airport_fee": "double"}
    source = create_df(
        spark, [{"VendorID": 2, "fare_amount": 7, "Airport_fee": NAN}], columns
    )
    source = source.withColumn("odd.name", F.lit("x"))

    expected = {"vendorid": 2, "fare_amount": 7.0, "Airport_fee": None, "odd.name": "x"}
    assert conform(source).first().asDict() == expected
    assert dict(declared(source).dtypes) == TRIP_COLUMNS
    assert declared(source).first().congestion_surcharge is None


def test_conformance_report_counts_values_lost_on_load(spark):
    columns = {"source_month": "string", "Passenger_Count": "double", "note": "string"}
    records = [("2022-12", 1.0, "x"), ("2022-12", 1.5, None), ("2022-12", NAN, None)]
    report = check_schema_conformance(
        create_df_from_tuples(spark, records, **columns).withColumn("extra", F.lit(0.5))
    )
    actual = {row.column_name: tuple(row[2:]) for row in report.collect()}
    assert actual.keys() == {*TRIP_COLUMNS, "note"}
    assert actual["passenger_count"] == ("double", "converted", 2, 1)
    assert actual["extra"] == ("double", "as_declared", 3, 0)
    assert actual["note"] == ("string", "undeclared", 1, 1)
    assert actual["vendorid"] == (None, "absent", 0, 0)


def test_conform_converts_timestamp_to_ntz_in_utc(spark):
    timestamps = spark.sql(f"SELECT TIMESTAMP '2023-11-05 06:30:00.25Z' AS {PICKUP}")
    assert conform(timestamps).first()[0] == at("2023-11-05 06:30:00.25")


def parse_payloads(spark, payloads):
    messages = create_df_from_tuples(
        spark, [(payload,) for payload in payloads], payload="string"
    )
    return parse_messages(messages).collect()


def test_payload_must_be_a_single_valid_json_object(spark):
    # Synthetic payloads, deliberately malformed.
    malformed = [
        None,
        "",
        " ",
        "null",
        "17",
        '"x"',
        "[]",
        '[{"vendorid":1}]',
        "<html>",
        "{",
        "{}}",
    ]
    malformed += [
        '{"vendorid":1',
        '{"vendorid":1,}',
        "{'vendorid':1}",
        '{"extra":NaN}',
        '{"a":01}',
    ]
    malformed += [
        '{"vendorid":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},{}]",
        '{},"a":1',
        '{"a":[1}',
    ]
    malformed += [
        '{"vendorid":1,,"extra":2}',
        '{"store_and_fwd_flag":"N',
        '{"a":"\\x"}',
    ]
    malformed += [
        '{"store_and_fwd_flag":"\\x","vendorid":1}',
        f'{{"{PICKUP}":"a\tb","vendorid":1}}',
    ]
    malformed += [
        '{"fare_amount":5},{"end_of_payload":true}] junk',
        '{},{"end_of_payload":""}]',
    ]
    valid = [
        "{}",
        ' {"vendorid": 1}\n',
        '{"a":{"b":[1,{"vendorid":"}"}]}}',
        '{"a":1,"a":2}',
    ]

    results = parse_payloads(spark, malformed + valid)
    assert [row.payload for row in results if row.is_malformed] == malformed
    assert all(row.vendorid is None for row in results if row.is_malformed)


@pytest.mark.parametrize(
    ("column", "accepted", "refused"),
    [
        (
            "pulocationid",
            {7: 7, -1: -1},
            [2.0, 1.5, "7", "", True, 2**63, [7], {"a": 7}],
        ),
        (
            "fare_amount",
            {7: 7.0, 2.5: 2.5, 10**30: 1e30},
            ["2.5", "NaN", "", False, [2.5]],
        ),
        (
            "store_and_fwd_flag",
            {" y": " y", "": "", "Ｎ": "Ｎ"},
            [1, True, ["N"], {"a": "N"}],
        ),
        (
            PICKUP,
            {
                "2023-03-12 02:30:00": at("2023-03-12 02:30"),
                "2024-02-29 23:59:59.25": at("2024-02-29 23:59:59.25"),
            },
            [
                "2023-02-29 10:00:00",
                "2023-01-01 24:00:00",
                "2023-01-01 10:00:60",
                "2023-01-01",
            ]
            + [
                "2023-01-01T10:00:00",
                "2023-01-01 10:00:00Z",
                "2023-01-01 10:00:00\n",
                1672531200,
            ],
        ),
    ],
)
def test_type_mismatch_nulls_only_the_affected_column(spark, column, accepted, refused):
    values = [*accepted, *refused, None]
    payloads = [
        json.dumps({"vendorid": 1, column: value, "extra": 0.5}) for value in values
    ]
    results = parse_payloads(spark, payloads)
    assert [row[column] for row in results] == [*accepted.values()] + [None] * (
        len(refused) + 1
    )
    assert {(row.is_malformed, row.vendorid, row.extra) for row in results} == {
        (False, 1, 0.5)
    }


def test_payload_keys_are_case_sensitive(spark):
    assert parse_payloads(spark, ['{"VendorID": 1}'])[0].vendorid is None
