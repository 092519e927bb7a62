"""Tests for strict parsing and ingestion of JSON row dictionaries. The malformed payloads are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from seekframe import vector_field
from seekframe.functions.row_dictionaries import parse_row_dictionaries, unsigned_field
from seekframe.plans.ingest import IngestReport, ingest_lines
from tests.support import ID_AND_VECTOR, values

FIELDS = StructType([ID_AND_VECTOR["id"], vector_field("v", 2)])
VALID_PAYLOAD = '{"id": ["a"], "v": [1, 2]}'
REJECTED = object()


def parse(spark, payloads, schema):
    lines_df = spark.createDataFrame(
        list(enumerate(payloads)), "line int, payload string"
    ).coalesce(1)
    return parse_row_dictionaries(lines_df, "payload", schema).orderBy("line")


def test_accepts_any_key_order_whitespace_and_escapes(spark):
    long_text = 'x\\"' * 50_000
    irregular_payload = ' {\n"v":[ -2E-3,1e39 ] ,"\\u0069d":[ "]}\\n\\u00e9" ]}\r\n'
    payloads = [VALID_PAYLOAD, irregular_payload, f'{{"id": ["{long_text}"], "v": []}}']
    assert values(parse(spark, payloads, FIELDS), "reason", "id", "v") == [
        (None, "a", [1.0, 2.0]),
        (None, "]}\né", [pytest.approx(-0.002), float("inf")]),
        (None, 'x"' * 50_000, []),
    ]


def test_reports_rejection_reason_for_each_invalid_payload(spark):
    expected_reasons = {
        None: "no payload",
        "": "not a JSON object",
        VALID_PAYLOAD[:-1]: "not a JSON object",
        f"[{VALID_PAYLOAD}]": "not a JSON object",
        VALID_PAYLOAD + VALID_PAYLOAD: "not a single object of lists",
        VALID_PAYLOAD.replace('"', "'"): "not a single object of lists",
        VALID_PAYLOAD.replace('["a"]', '"[\\"a\\"]"'): "not a single object of lists",
        VALID_PAYLOAD.replace("[1, 2]", "[[1, 2]]"): "not a single object of lists",
        VALID_PAYLOAD.replace("id", "ID"): "unknown field ID",
        '{"id": ["a"]}': "missing field v",
        VALID_PAYLOAD.replace("{", '{"id": ["b"], '): "repeated field",
        **{
            VALID_PAYLOAD.replace('["a"]', bad): "bad value in id"
            for bad in ("[]", "[7]", "[null]", '["a", "b"]')
        },
        **{
            VALID_PAYLOAD.replace("1,", bad): "bad value in v"
            for bad in ("null,", '"1",', '"NaN",', '"",', "true,")
        },
    }
    assert (
        dict(values(parse(spark, list(expected_reasons), FIELDS), "payload", "reason"))
        == expected_reasons
    )


def test_rejects_non_standard_json(spark):
    payloads = [
        VALID_PAYLOAD.replace("1,", bad)
        for bad in ("NaN,", "Infinity,", "01,", "+1,", ".5,", "1.,", "1,,", "/* */1,")
    ]
    payloads += [
        VALID_PAYLOAD.replace("]}", "],}"),
        VALID_PAYLOAD.replace("a", "a\tb"),
        VALID_PAYLOAD.replace("a", "\\x41"),
        "\ufeff" + VALID_PAYLOAD,
    ]
    assert (
        values(parse(spark, payloads, FIELDS).where("reason IS NULL"), "payload") == []
    )


@pytest.mark.parametrize(
    ("field", "readings", "refused"),
    [
        (
            unsigned_field("x", 8),
            {"0": 0, "255": 255, "null": None},
            ["256", "-1", "1.0", "1e1"],
        ),
        (
            unsigned_field("x", 64),
            {str(2**64 - 1): Decimal(2**64 - 1)},
            [str(2**64), f"{2**63}.0", '"1"'],
        ),
        (
            "x double",
            {"4": 4.0, "0.1": 0.1, "-1E+300": -1e300},
            ["1e400", '"4"', "true"],
        ),
        ("x boolean", {"false": False}, ['"true"', "1"]),
        (
            "x date",
            {'"2024\\u002d02-29"': date(2024, 2, 29)},
            ['"2025-02-29"', '"2025-2-1"', '"2025-02-01 "'],
        ),
        (
            "x timestamp_ntz",
            {'"2025-03-30T02:30:00"': datetime(2025, 3, 30, 2, 30)},
            ['"2025-03-30T02:30:60"'],
        ),
        ("x binary", {'"AP8="': b"\0\xff"}, ['"?"']),
    ],
)
def test_values_are_never_coerced(spark, field, readings, refused):
    schema = (
        StructType.fromDDL(field) if isinstance(field, str) else StructType([field])
    )
    parsed = values(
        parse(spark, [f'{{"x": [{text}]}}' for text in [*readings, *refused]], schema),
        "reason",
        "x",
    )
    outcomes = [REJECTED if reason else value for reason, value in parsed]
    assert outcomes == [*readings.values()] + [REJECTED] * len(refused)


def test_every_line_is_written_dropped_or_rejected(spark, database):
    lines_df = spark.createDataFrame(
        [
            (VALID_PAYLOAD,),
            (VALID_PAYLOAD,),
            (VALID_PAYLOAD.replace("1, ", ""),),
            ("{",),
        ],
        "payload string",
    )
    table = database.create_table("rows", FIELDS)
    quarantine = database.create_table(
        "rejected", StructType.fromDDL("payload string, reason string")
    )
    assert ingest_lines(lines_df, FIELDS, table, quarantine, "drop") == IngestReport(
        written=2, dropped=1, rejected=1
    )
    assert values(quarantine.read(), "payload", "reason") == [
        ("{", "not a JSON object")
    ]
