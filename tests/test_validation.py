"""Tests for strict JSON schema validation. The invalid documents are synthetic."""

import json

from orderflow.operators.validation import validate_documents
from orderflow.sources.registry import RecordSchema
from orderflow.streaming.ingest import EventFileIngest, read_landing_lines
from tests import wire
from tests.support import frame, collect_sorted

SCHEMA = RecordSchema(
    "Reading", {"name": "string", "size.count": "int", "size.weight": "double"}
)
VALID_JSON = '{"name": "a", "size": {"count": 1, "weight": 2}}'


def test_validation_reports_schema_violations(spark):
    cases = {
        f" {VALID_JSON}\n": "",
        '{"size": {"weight": 1e400, "count": -2147483648, "more": []}, "na\\u006de": ""}': "",
        '{"name": 1, "size": 1, ' + VALID_JSON[1:]: "",
        VALID_JSON[:-1] + ', "name": null}': "missing:name",
        VALID_JSON[:-1] + ', "size": {}}': "missing:size.count,missing:size.weight",
        '{"Name": "a", "size.count": 1}': "missing:name,missing:size",
        '{"name": 1, "size": "{}"}': "type:name,type:size",
        '{"name": ["a"], "size": {"count": 1.5, "weight": "2"}}': "type:name,type:size.count,type:size.weight",
        '{"name": "a", "size": {"count": 2147483648, "weight": true}}': "type:size.count,type:size.weight",
    }
    malformed = [
        None,
        "",
        "null",
        "7",
        f"[{VALID_JSON}]",
        VALID_JSON[:-1],
        VALID_JSON + "}",
        VALID_JSON + "]",
        VALID_JSON + VALID_JSON,
    ]
    malformed += [
        f'{VALID_JSON},"x"]',
        VALID_JSON.replace('"', "'"),
        VALID_JSON.replace("2", "NaN"),
        VALID_JSON.replace("2", "02"),
    ]
    malformed += [
        VALID_JSON[:-1] + ",}",
        VALID_JSON + " // note",
        VALID_JSON.replace('"a"', '"a\tb"'),
    ]
    cases |= dict.fromkeys(malformed, "malformed")
    validated_df = validate_documents(
        frame(spark, "text string", [(text,) for text in cases]), "text", SCHEMA
    )
    assert dict(collect_sorted(validated_df, "text", "violations")) == cases


def test_ingest_accounts_for_every_line_and_reads_each_file_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(filename: str, lines: list[str]) -> EventFileIngest:
        (landing_dir / filename).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
        job = EventFileIngest(spark, str(tmp_path / "job"))
        job.run(read_landing_lines(spark, str(landing_dir)))
        return job

    january_json = json.dumps(
        wire.make_order_event(customer="клиент", amount=0.1), ensure_ascii=False
    )
    write_and_ingest(
        "first.json",
        [
            january_json,
            january_json,
            "",
            json.dumps(wire.make_order_event(timestamp="2025-02-30")),
        ],
    )
    february_json = json.dumps(
        wire.make_order_event(timestamp="2025-02-01T00:00:00.000999+03:00")
    )
    job = write_and_ingest(
        "second.json", [february_json, json.dumps(wire.make_order_event(version=1))]
    )

    assert collect_sorted(
        job.events.read(), "event_month", "string(event_ts)", "customer_id", "amount"
    ) == [
        (202501, "2025-01-31 23:59:00", "клиент", 0.1),
        (202501, "2025-01-31 23:59:00", "клиент", 0.1),
        (202502, "2025-02-01 00:00:00", "customer-1", 100.0),
    ]
    assert collect_sorted(
        job.quarantine.read(), "reason", "substring_index(file, '/', -1)", "line = ''"
    ) == [
        ("invalid:timestamp", "first.json", False),
        ("malformed", "first.json", True),
        ("type:version", "second.json", False),
    ]
    assert job.events.counters()["lines"] + job.quarantine.counters()["lines"] == 6
