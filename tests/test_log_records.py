"""Which log lines count as records; the lines are made up, some broken on purpose."""

from __future__ import annotations

import datetime as dt

import pytest

from marketflow.sources import applog

GOOD = {
    '{"common":{"mid":"a"},"ts":1}': 1,
    ' {"common":{"mid":"a"},"ts":1} ': 1,
    '{"common":{"mid":"a"},"ts":1500.5}': 1500,
    '{"common":{"mid":"a"},"ts":2e3}': 2000,
    '{"common":{"mid":"a"},"ts":3,"page":5}': 3,
}
BAD = {
    "heartbeat": "not_json",
    "": "not_json",
    "{'common':{'mid':'a'},'ts':1}": "not_json",
    '{"common":{"mid":"a"},"ts":1': "not_json",
    '{"common":{"mid":"a"},"ts":1} ok': "not_json",
    '{"common":{"mid":"a"},"ts":1}{"b":1}': "not_json",
    '{"common":{"mid":"a"},"ts":1},{"b":1}': "not_json",
    '[{"common":{"mid":"a"},"ts":1}]': "not_json",
    '{"common":{"mid":5},"ts":1}': "missing_field",
    '{"common":{"mid":null},"ts":1}': "missing_field",
    '{"common":{"mid":"a"},"ts":"1"}': "missing_field",
    '{"common":{"mid":"a"}}': "missing_field",
    '{"ts":1}': "missing_field",
    "{}": "missing_field",
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, dt.datetime(2026, 3, 2), line) for i, line in enumerate([*GOOD, *BAD])]
    return spark.createDataFrame(rows, applog.RAW_LOG_SCHEMA)


def test_only_whole_objects_with_typed_fields_are_records(raw):
    parsed = applog.parse_app_log(raw).where("usable").select("line", applog.device().alias("mid"), applog.event_ms().alias("ts")).collect()
    assert {r.line: r.ts for r in parsed} == GOOD and {r.mid for r in parsed} == {"a"}


def test_all_other_lines_are_listed_with_a_reason(raw):
    assert {r.line: r.reason for r in applog.malformed_lines(raw).collect()} == BAD


def test_each_line_is_parsed_once(spark):
    lines = spark.range(1).selectExpr("id AS log_id", "timestamp_millis(id) AS received_at", "string(id) AS line")
    plan = applog.records(lines, dedupe=False)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
