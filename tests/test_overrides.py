"""Test validation of correction requests. The malformed payloads are synthetic."""

import json
import random

from pyspark.sql import functions as F

from sidewatch.functions.text import parse_json_fields
from sidewatch.jobs import request_screening
from sidewatch.operators.overrides import check_requests
from sidewatch.schema import REQUEST_SCHEMA
from sidewatch.storage.store import Delivery
from tests.builders import (
    START_TIME,
    create_df,
    collect_as_dict,
    make_risk_request,
    collect_sorted_rows,
)

VALID_PAYLOAD = '{"type":"risk","drug_name":"a","custom_risk_score":1}'


def risk(drug_name, score):
    return f'{{"type": "risk", "drug_name": {drug_name}, "custom_risk_score": {score}}}'


def temporal(month, total, severe):
    counts = f'"total_reports": {total}, "severe_reports": {severe}'
    return f'{{"type": "temporal", "report_month": {month}, {counts}}}'


def validate_payloads(spark, payloads):
    rows = [
        (request_id, START_TIME, payload) for request_id, payload in enumerate(payloads)
    ]
    return check_requests(create_df(spark, rows, REQUEST_SCHEMA))


def test_malformed_payloads_and_unknown_types_are_rejected_as_invalid_type(spark):
    payloads = [
        None,
        "",
        "null",
        "7",
        '"risk"',
        "{bad",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD.replace('"', "'"),
    ]
    payloads += [
        VALID_PAYLOAD + suffix
        for suffix in (
            " x",
            "}",
            "]",
            "]}",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
            ',"a":1',
        )
    ]
    payloads += [
        risk('"a"', score) for score in ("NaN", "01", "+1", "1.", "1,", "1, 2: 3")
    ]
    payloads += [
        '{"type":"RISK"}',
        '{"type":" risk"}',
        '{"type":["risk"]}',
        "\ufeff" + VALID_PAYLOAD,
    ]
    actual = collect_as_dict(
        validate_payloads(spark, payloads),
        "payload",
        "reason",
        "override_type",
        "drug_name",
    )
    assert actual == dict.fromkeys(payloads, ("invalid_type", None, None))


def test_json_parsing_matches_stdlib_on_fuzzed_payloads(spark):
    rng = random.Random(13)
    valid_json = '{"b": [1, {"c": "x\\"2\\\\"}], "a": -10.50e+3, "d": null}'

    def mutate_payload():
        chars = list(valid_json)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(3)] = rng.choice(
                ["", *'{}[]",:\\ \t\f/01-+.e']
            )
        return "".join(chars)

    def parse_with_stdlib(payload):
        try:
            parsed = json.loads(payload, parse_int=str, parse_float=str)
        except ValueError:
            return False, None
        return (True, parsed.get("a")) if isinstance(parsed, dict) else (False, None)

    payloads = {mutate_payload() for _ in range(5000)}
    parsed = parse_json_fields(F.col("text"), ["a"])
    parsed_df = create_df(spark, zip(payloads), "text string").withColumns(
        {"ok": parsed.isNotNull(), "a": parsed["a"]}
    )
    assert collect_as_dict(parsed_df, "text", "ok", "a") == {
        payload: parse_with_stdlib(payload) for payload in payloads
    }


def test_rejection_reason_is_first_validation_error(spark):
    reasons = {
        risk('"  "', '"x"'): "missing_field",
        risk('"\\u00a0\\t"', 1): "missing_field",
        risk('"a"', "null"): "missing_field",
        temporal('"2025-02"', '"x"', "null"): "missing_field",
        '{"type": "temporal", "drug_name": "a", "custom_risk_score": 1}': "missing_field",
    }
    for score in ('""', '"nan"', '"1d"', "1e999", "true", "[3]", '{"value": 3}'):
        reasons[risk('"a"', score)] = "not_a_number"
    for count in ('""', '"3.7"', "12.0", "1e3", str(2**63)):
        reasons[temporal('"2025-02"', 1, count)] = "not_an_integer"
    assert (
        collect_as_dict(validate_payloads(spark, reasons), "payload", "reason")
        == reasons
    )


def test_accepted_values_are_trimmed_and_cast(spark):
    long_note = '"note": "' + '1 \\" 2 \\\\' * 20_000 + '", "type"'
    expected = {
        risk('" a b\\u2003\\n"', '" -1.5e1 "'): ("a b", -15.0, None, None, None),
        risk("1.10", 0).replace('"type"', long_note): ("1.10", 0.0, None, None, None),
        temporal("2024.10", '"+007"', -(2**63)): (None, None, "2024.10", 7, -(2**63)),
        "\n " + temporal('"someday"', 1, 2) + "\t": (None, None, "someday", 1, 2),
    }
    columns = (
        "drug_name",
        "custom_risk_score",
        "report_month",
        "total_reports",
        "severe_reports",
    )
    assert (
        collect_as_dict(validate_payloads(spark, expected), "payload", *columns)
        == expected
    )


def test_nested_key_preserves_number_formatting(spark):
    keys = ["[1,2]", '[1.50,"2",-3E+2]', '{"a":[0.10],"b":"","c":7}', "[]", "true"]
    payloads = {risk(key, 1): key for key in keys}
    assert (
        collect_as_dict(validate_payloads(spark, payloads), "payload", "drug_name")
        == payloads
    )


def test_extra_field_allows_arbitrary_nesting_depth(spark):
    nested_json = "[" * 50_000 + "1" + "]" * 50_000
    reasons = {
        VALID_PAYLOAD.replace('"type"', f'"note":{nested_json},"type"'): None,
        VALID_PAYLOAD.replace(
            '"type"', f'"note":{nested_json[:-1]},"type"'
        ): "invalid_type",
        nested_json: "invalid_type",
    }
    assert collect_as_dict(
        validate_payloads(spark, reasons), "request_id", "reason"
    ) == dict(enumerate(reasons.values()))
    assert (
        validate_payloads(spark, [risk('"a"', nested_json)]).first().reason is not None
    )


def test_validation_writes_each_request_once_to_accepted_or_rejected_table(
    spark, store
):
    rows = [
        make_risk_request(1, 0, "alpha", 5),
        make_risk_request(2, 0, "alpha", "high"),
    ]
    for _ in range(2):
        request_screening.validate_requests(
            store, create_df(spark, rows, REQUEST_SCHEMA), Delivery("a")
        )
    assert collect_sorted_rows(
        store.read(request_screening.ACCEPTED_REQUESTS), "request_id"
    ) == [(1,)]
    rejected_df = store.read(request_screening.REJECTED_REQUESTS)
    assert collect_sorted_rows(rejected_df, "payload", "reason") == [
        (rows[1]["payload"], "not_a_number")
    ]
