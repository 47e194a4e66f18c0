"""Test the wire format against a reference encoder, golden bytes and the Java Avro library."""

import json
import struct
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.model import EVENTS_TOPIC, RECORD_TOPICS, TOTALS_TOPIC
from orderflow.operators.avro_arrays import (
    ARROW_TYPES,
    Field,
    read_fields,
    write_records,
)
from orderflow.operators.codec import decode, encode
from orderflow.sources.datasets import read_registry
from orderflow.sources.registry import ORDER_EVENT, RecordSchema, SchemaRegistry
from orderflow.topics import evolution
from tests import wire
from tests.support import data_dir, frame, collect_sorted

VALUE_STRATEGIES = {
    "string": st.text(max_size=200),
    "int": st.integers(-(2**31), 2**31 - 1),
    "long": st.integers(-(2**63), 2**63 - 1),
    "double": st.floats(allow_nan=False),
}
NULL_UNION_INDEXES = st.sampled_from([None, 0, 1])
FIELDS = st.lists(
    st.builds(Field, st.sampled_from(list(VALUE_STRATEGIES)), NULL_UNION_INDEXES),
    min_size=1,
    max_size=5,
)


def make_value_strategy(field: Field) -> st.SearchStrategy:
    return (
        VALUE_STRATEGIES[field.kind]
        if field.null is None
        else st.none() | VALUE_STRATEGIES[field.kind]
    )


def reference_encode(field: Field, value: object) -> bytes:
    if value is None:
        return wire.encode_varint(field.null)
    return (
        b"" if field.null is None else wire.encode_varint(1 - field.null)
    ) + wire.encode_avro(field.kind, value)


TABLES = FIELDS.flatmap(
    lambda fields: st.tuples(
        st.just(fields),
        st.lists(st.tuples(*map(make_value_strategy, fields)), min_size=1),
    )
)

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TABLES)
def test_vectorized_encoding_matches_reference_and_round_trips(table):
    fields, rows = table
    columns = [
        pa.array(values, ARROW_TYPES[field.kind])
        for field, values in zip(fields, zip(*rows))
    ]

    bodies = write_records(b"", columns, fields)

    assert bodies.to_pylist() == [
        b"".join(map(reference_encode, fields, row)) for row in rows
    ]
    decoded_columns, malformed_mask = read_fields(
        pa.concat_arrays([pa.array([b"other"]), bodies])[1:], fields
    )
    assert decoded_columns == columns
    assert not malformed_mask.any()


@no_deadline
@given(FIELDS, st.lists(st.binary(max_size=24), min_size=1))
def test_arbitrary_bytes_do_not_raise_or_affect_other_records(fields, bodies):
    columns, malformed_mask = read_fields(pa.array(bodies), fields)
    for index, body in enumerate(bodies):
        single_row_columns, (is_malformed,) = read_fields(pa.array([body]), fields)
        assert malformed_mask[index] == is_malformed
        assert is_malformed or [repr(column[index]) for column in columns] == [
            repr(column[0]) for column in single_row_columns
        ]


def test_encoded_total_matches_golden_bytes(spark, registry):
    schema = (
        "customer_id string, total_amount double, currency string, event_time string"
    )
    df = frame(spark, schema, [("customer-1", 100.5, "RUB", "2024-01-31T23:59:00")])
    message = encode(df, registry, TOTALS_TOPIC).first()
    assert message.msg_key == b"customer-1"
    assert message.msg_value.hex() == (
        "000000000714637573746f6d65722d3100000000002059400652554226323032342d30312d33315432333a35393a3030"
    )


def test_java_avro_decodes_encoded_messages(spark, registry):
    record = wire.make_order_event(
        customer="клиент-😀", amount=-2.675, source="s" * 20_000, version=""
    )
    del record["processedAt"]
    values = [
        record["payload"][name[8:]] if "." in name else record[name]
        for name in ORDER_EVENT.fields
    ]
    df = frame(
        spark, ", ".join(map(" ".join, ORDER_EVENT.columns.items())), [tuple(values)]
    )
    body = encode(df, registry, EVENTS_TOPIC).first().msg_value[5:]

    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(wire.SCHEMA_VERSIONS[0][3])
    )
    decoded = reader.read(
        None, avro.io.DecoderFactory.get().binaryDecoder(bytes(body), None)
    )
    assert json.loads(decoded.toString()) == record


def test_decode_reports_first_applicable_fault(spark, registry):
    event = wire.make_order_event(amount=300)
    valid_frame = wire.frame_record(wire.EVENT, event)
    # These frames are intentionally corrupted for the test.
    cases = [
        (valid_frame, None),
        (valid_frame + b"ignored", None),
        (valid_frame[:5] + b"\x8e\x80\x00" + valid_frame[6:], None),
        (wire.frame_record(wire.EVENT_REORDERED, event), None),
        (
            wire.frame_record(
                wire.EVENT_WITH_EXTRAS, event | {"gift": {"amount": 9.0}}
            ),
            None,
        ),
        (None, "no_value"),
        (valid_frame[:5], "bad_frame"),
        (b"\x01" + valid_frame[1:], "bad_frame"),
        (struct.pack(">BI", 0, 2**32 - 1) + valid_frame[5:], "unknown_schema"),
        (wire.frame_record(wire.TRANSFORMED, event), "wrong_schema"),
        (wire.frame_record(wire.EVENT_WITHOUT_SOURCE, event)[:9], "wrong_schema"),
        (valid_frame[:-1], "bad_body"),
        (valid_frame[:5] + wire.encode_varint(-1) + valid_frame[6:], "bad_body"),
        (valid_frame[:5] + wire.encode_varint(2**32 + 7) + valid_frame[6:], "bad_body"),
        (
            wire.frame_record(wire.EVENT_WITH_EXTRAS, event | {"attempt": 2**31}),
            "bad_body",
        ),
        (wire.frame_record(wire.EVENT, event | {"source": b"\xc3\x28"}), "bad_body"),
    ]
    rows = [(EVENTS_TOPIC, index, value) for index, (value, _) in enumerate(cases)] + [
        ("other", 99, valid_frame)
    ]
    decoded_df = decode(
        frame(spark, "topic string, n int, msg_value binary", rows).coalesce(1),
        registry,
        [EVENTS_TOPIC],
    )
    expected = [
        (index, fault, None if fault else 300.0)
        for index, (_, fault) in enumerate(cases)
    ]
    assert collect_sorted(decoded_df, "n", "fault", "amount") == expected


@pytest.mark.parametrize("topic", RECORD_TOPICS)
def test_standard_schemas_match_registered_base_schemas(spark, topic):
    registered = read_registry(spark, data_dir("sf0.001")).base_schema(topic)
    standard = SchemaRegistry.standard().base_schema(topic)
    assert (standard.name, list(standard.fields.items())) == (
        registered.name,
        list(registered.fields.items()),
    )


def test_decode_raises_for_topic_without_schema(spark, registry):
    with pytest.raises(KeyError, match="stock-levels"):
        decode(frame(spark, "topic_messages", []), registry, ["stock-levels"])


def test_schema_parser_supports_namespaces_and_named_type_references():
    price_schema = {
        "type": "record",
        "name": "Price",
        "fields": [{"name": "cents", "type": {"type": "int"}}],
    }
    fields = [
        {"name": "old", "type": price_schema},
        {"name": "new", "type": "shop.Price"},
    ]
    schema = RecordSchema.from_avro(
        json.dumps({"type": "record", "name": "shop.Change", "fields": fields})
    )
    assert schema == RecordSchema("Change", {"old.cents": "int", "new.cents": "int"})


@pytest.mark.parametrize(
    "kind",
    [["int", "string"], {"type": "array", "items": "int"}, ["null", "OrderEvent"]],
)
def test_unsupported_schema_affects_only_its_own_messages(spark, kind):
    extended_schema = json.loads(wire.SCHEMA_VERSIONS[0][3])
    extended_schema["fields"].append({"name": "note", "type": kind})
    new_versions = [
        (50, "orders-events-value", 9, json.dumps(extended_schema)),
        (51, "other-value", 1, "syntax = proto3"),
    ]
    body = wire.frame_record(wire.EVENT, wire.make_order_event())[5:]
    rows = [
        (EVENTS_TOPIC, struct.pack(">BI", 0, schema_id) + body)
        for schema_id in (1, 50, 51)
    ]
    registry = SchemaRegistry(wire.SCHEMA_VERSIONS + new_versions)
    decoded_df = decode(
        frame(spark, "topic string, msg_value binary", rows), registry, [EVENTS_TOPIC]
    )
    assert collect_sorted(decoded_df, "schema_id", "fault") == [
        (1, None),
        (50, "wrong_schema"),
        (51, "wrong_schema"),
    ]


def test_schema_registration_is_idempotent_and_java_avro_decodes_new_version(
    spark, tmp_path
):
    versions_table = evolution.SCHEMA_VERSIONS.under(spark, str(tmp_path))
    versions_table.append(frame(spark, "schema_versions", wire.SCHEMA_VERSIONS))
    lenient_schema = evolution.build_lenient_event_schema(ORDER_EVENT)
    assert [
        evolution.register_schema(versions_table, EVENTS_TOPIC, lenient_schema)
        for _ in range(2)
    ] == [3, 3]
    ((version_no, schema_text),) = collect_sorted(
        versions_table.read().filter("schema_id = 3"), "version_no", "schema_text"
    )
    assert version_no == 5

    archived_row = (
        1,
        datetime(1970, 1, 2),
        *"abcdef",
        {"order_id": "o", "amount": 1.5},
    )
    registry = SchemaRegistry.from_table(versions_table.read())
    body = (
        evolution.archive_to_messages(
            frame(spark, "order_events", [archived_row]), registry, 3
        )
        .first()
        .msg_value[5:]
    )
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(avro.Schema.Parser().parse(schema_text))
    decoded = json.loads(
        reader.read(
            None, avro.io.DecoderFactory.get().binaryDecoder(bytes(body), None)
        ).toString()
    )
    assert decoded["payload"] == {
        "orderId": "o",
        "customerId": None,
        "amount": 1.5,
        "currency": None,
        "status": None,
    }
    assert decoded["receivedMicros"] == 86_400_000_000
