"""Record schemas and the registry that maps schema ids and topics to them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame

from orderflow.model import EVENTS_TOPIC, RECORDS, RENAMED_FIELDS

# Compatible writer types for each reader type.
ACCEPTED_TYPES = {
    "string": ("string",),
    "int": ("int",),
    "long": ("long", "int"),
    "double": ("double", "int"),
}

# The registry is configuration that is serialized with every task, so it must stay small.
MAX_SCHEMAS = 10_000


def field_to_column(field: str) -> str:
    """Return the flattened column name for a record field, e.g. ``order_id`` for ``payload.orderId``."""
    name = field.rpartition(".")[2]
    return RENAMED_FIELDS.get(name) or re.sub("(?<=.)([A-Z])", r"_\1", name).lower()


@dataclass(frozen=True)
class RecordSchema:
    """A record's name and its primitive fields in wire order, with nested fields keyed by dotted path.

    ``optional`` maps each nullable field to the index of the null branch in its union.
    """

    name: str
    fields: Mapping[str, str]
    optional: Mapping[str, int] = MappingProxyType({})

    @classmethod
    def from_avro(cls, schema_json: str) -> RecordSchema:
        """Parse an Avro schema of nested records and required or optional string, int, long and double fields.

        Any other schema is parsed as having no fields. No reader accepts it, so only its own messages fail to decode.
        """
        name = ""
        try:
            record = json.loads(schema_json)
            name = _short_name(record["name"])
            leaf_fields = list(_primitive_fields(record, (), {}))
        except (ValueError, KeyError, TypeError, RecursionError):
            return cls(name, {})
        optional = {
            field: null_index
            for field, _, null_index in leaf_fields
            if null_index is not None
        }
        return cls(
            name, {field: avro_type for field, avro_type, _ in leaf_fields}, optional
        )

    def to_avro(self) -> str:
        """Serialize to Avro schema JSON. Nested records are named after their field paths."""
        records = {"": {"type": "record", "name": self.name, "fields": []}}

        def add_field(field: str, **attributes: object) -> None:
            parent, _, name = field.rpartition(".")
            if parent not in records:
                records[parent] = {
                    "type": "record",
                    "name": parent.title().replace(".", ""),
                    "fields": [],
                }
                add_field(parent, type=records[parent])
            records[parent]["fields"].append({"name": name, **attributes})

        for field, avro_type in self.fields.items():
            if self.optional.get(field) == 0:
                add_field(field, type=["null", avro_type], default=None)
            else:
                add_field(
                    field,
                    type=[avro_type, "null"] if field in self.optional else avro_type,
                )
        return json.dumps(records[""])

    @property
    def columns(self) -> dict[str, str]:
        """The flattened column names and their Avro types, in wire order."""
        columns = {
            field_to_column(field): avro_type
            for field, avro_type in self.fields.items()
        }
        if len(columns) < len(self.fields):
            raise ValueError(f"two fields of {self.name} would share a column")
        return columns

    def can_read(self, writer: RecordSchema) -> bool:
        """Return whether ``writer`` has the same record name and compatible fields. Optional fields may be missing."""

        def has_record(path: str) -> bool:
            return any(
                field.startswith(f"{path}.".lstrip(".")) for field in writer.fields
            )

        def is_compatible(field: str, avro_type: str) -> bool:
            if field in writer.fields:
                return writer.fields[field] in ACCEPTED_TYPES[avro_type]
            return (
                field in self.optional
                and has_record(field.rpartition(".")[0])
                and not has_record(field)
            )

        return writer.name == self.name and all(
            is_compatible(*field) for field in self.fields.items()
        )


ORDER_EVENT = RecordSchema(*RECORDS[EVENTS_TOPIC])


def _short_name(name: str) -> str:
    return name.rpartition(".")[2]


def _primitive_fields(
    node: object, path: tuple[str, ...], named_types: dict[str, dict]
) -> Iterator[tuple]:
    """Yield (dotted path, type, null branch index) for each primitive field. The index is ``None`` if not nullable."""
    if isinstance(node, dict) and node["type"] == "record":
        named_types[_short_name(node["name"])] = node
        for field in node["fields"]:
            yield from _primitive_fields(
                field["type"], (*path, field["name"]), named_types
            )
    elif isinstance(node, dict):
        yield from _primitive_fields(node["type"], path, named_types)
    elif isinstance(node, str) and node in ACCEPTED_TYPES:
        yield ".".join(path), node, None
    elif isinstance(node, list) and len(node) == 2 and "null" in node:
        for field, avro_type, _ in _primitive_fields(
            node[1 - node.index("null")], path, named_types
        ):
            if field != ".".join(path):
                raise ValueError(f"field {field} lies in an optional record")
            yield field, avro_type, node.index("null")
    elif isinstance(node, str) and _short_name(node) in named_types:
        yield from _primitive_fields(named_types[_short_name(node)], path, named_types)
    else:
        raise ValueError(f"field {'.'.join(path)} has the unsupported type {node}")


class SchemaRegistry:
    """Schemas indexed by id. Version 1 of the subject ``<topic>-value`` is that topic's base schema."""

    def __init__(self, versions: Iterable[tuple[int, str, int, RecordSchema | str]]):
        """``versions`` holds (schema id, subject, version number, schema or Avro JSON) tuples."""
        self.schemas: dict[int, RecordSchema] = {}
        self.subjects: dict[int, tuple[str, int]] = {}
        for schema_id, subject, version_no, schema in sorted(versions):
            self.schemas[schema_id] = (
                RecordSchema.from_avro(schema) if isinstance(schema, str) else schema
            )
            self.subjects[schema_id] = (subject, version_no)

    @classmethod
    def standard(cls) -> SchemaRegistry:
        """Create the default registry for a new installation: the four base schemas with ids 1 to 4."""
        indexed_records = enumerate(RECORDS.items(), start=1)
        return cls(
            (schema_id, f"{topic}-value", 1, RecordSchema(*record))
            for schema_id, (topic, record) in indexed_records
        )

    @classmethod
    def from_table(cls, versions: DataFrame) -> SchemaRegistry:
        """Load the registry from a table of schema versions."""
        rows = versions.selectExpr(
            "schema_id", "subject", "version_no", "schema_text"
        ).take(MAX_SCHEMAS + 1)
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(f"the registry has more than {MAX_SCHEMAS} schemas")
        return cls(rows)

    def base_id(self, topic: str) -> int:
        """Return the id of the base schema used to read and write a topic."""
        for schema_id, subject_version in self.subjects.items():
            if subject_version == (f"{topic}-value", 1):
                return schema_id
        raise KeyError(f"no schema is registered for the topic {topic}")

    def base_schema(self, topic: str) -> RecordSchema:
        """Return the base schema used to read and write a topic."""
        schema = self.schemas[self.base_id(topic)]
        if not schema.fields:
            raise ValueError(f"the base schema of the topic {topic} is not supported")
        return schema

    def readable_ids(self, topic: str, reader: RecordSchema | None = None) -> list[int]:
        """Return the ids of all writer schemas compatible with ``reader`` (the topic's base schema by default)."""
        reader = reader or self.base_schema(topic)
        return [
            schema_id
            for schema_id, writer in self.schemas.items()
            if reader.can_read(writer)
        ]
