"""Tool calls with their results, on calls made up for the test."""

from __future__ import annotations

import json

import pytest

from dnstally.llm.tool_calls import argument_errors, canonical_record, link_tool_calls

CALLS = "conv_id bigint, call_id string, name string, arguments string, after string"


def test_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "c", "add", '{"b": 2, "a": 1}', "b"),
        (1, "b", "add", '{"a": "1"}', "a"),
        (1, "a", "add", '{"a": 1, "b": 2, "c": 3}', None),
        (1, "a", "add", '{"a": 1, "b": 2, "c": 3}', None),
        (2, "x", "other", "no json", "y"),
        (2, "y", "add", '{"a": 1, "b": 2}', "x"),
        (3, None, "add", "{}", None),
    ]
    results = [(1, "c", "3"), (1, "b", "?"), (1, "a", "3"), (2, "y", "3"), (9, "c", "lost")]
    schema = json.dumps({"properties": {"a": {"type": "integer"}, "b": {"type": "integer"}}, "required": ["a", "b"]})
    got = link_tool_calls(
        spark.createDataFrame(calls, CALLS),
        spark.createDataFrame(results, "conv_id bigint, call_id string, content string"),
        spark.createDataFrame([("add", schema)], "name string, schema string"),
    ).collect()
    assert {(r["conv_id"], r["call_id"]): (r["depth"], r["errors"]) for r in got} == {
        (1, "a"): (0, ["unexpected c"]),
        (1, "b"): (1, ["missing b", "a is not of type integer"]),
        (1, "c"): (2, []),
        (2, "x"): (None, ["unknown tool", "no result", "builds on itself"]),
        (2, "y"): (None, ["builds on itself"]),
        (3, None): (0, ["missing a", "missing b", "no identifier"]),
        (9, "c"): (None, ["no call"]),
    }
    record = next(r["record"] for r in got if r["call_id"] == "c")
    assert record == '{"arguments":{"a":1,"b":2},"id":"c","name":"add","result":"3"}'


def test_calls_and_results_that_share_an_identifier_all_stay(spark):
    calls = [(1, "a", "add", '{"a": 1}', None), (1, "a", "add", '{"a": 2}', "a"), (1, "b", "add", '{"a": 3}', "a"), (1, "c", "add", '{"a": 4}', "b")]
    results = [(1, "a", "1"), (1, "b", "3"), (1, "c", "4"), (1, "c", "5"), (1, "c", "5")]
    got = link_tool_calls(
        spark.createDataFrame(calls, CALLS),
        spark.createDataFrame(results, "conv_id bigint, call_id string, content string"),
        spark.createDataFrame([("add", '{"properties": {"a": {"type": "integer"}}}')], "name string, schema string"),
    ).collect()
    rows = [(json.loads(r["record"]), r["depth"], r["errors"]) for r in got]
    shared = ["identifier is not unique"]
    found = [(r["id"], str(r["arguments"]), r["result"], depth, errors) for r, depth, errors in rows]
    assert sorted(found, key=lambda r: (r[1] == "None", r[:2], r[2] or "")) == [
        ("a", "{'a': 1}", None, 0, shared),
        ("a", "{'a': 2}", None, 1, shared),
        ("b", "{'a': 3}", "3", 1, []),
        ("c", "{'a': 4}", None, 2, shared),
        ("a", "None", "1", None, shared),
        ("c", "None", "4", None, shared),
        ("c", "None", "5", None, shared),
    ]
    assert len({(r["call_id"], r["number"]) for r in got}) == len(got)


@pytest.mark.parametrize(
    ("arguments", "schema", "errors"),
    [
        ('{"a": null}', '{"properties": {"a": {"type": ["string", "null"]}}}', []),
        ('{"a": 1}', '{"properties": {"a": {"type": ["string", "null"]}}}', ["a is not of type string or null"]),
        ('{"a": null}', '{"properties": {"a": {"type": "null"}}}', []),
        ('{"a": true}', '{"properties": {"a": {"type": "integer"}}}', ["a is not of type integer"]),
        ('{"a": 1}', '{"properties": {"a": {"type": "made-up"}}}', []),
        ('{"a": 1}', '{"properties": {"a": true}, "required": null}', []),
        ('{"a": 1}', "no json", ["schema is not a JSON object"]),
        ('{"a": ' + "[" * 200_000, "{}", ["arguments are not a JSON object"]),
        ('{"\\ud800": 1}', "{}", ["unexpected \\ud800"]),
    ],
)
def test_odd_schemas_and_arguments_give_errors(arguments, schema, errors):
    assert argument_errors(arguments, schema) == errors
    record = canonical_record("c", "tool", arguments, None)
    assert record.encode() and json.loads(record)["id"] == "c"
