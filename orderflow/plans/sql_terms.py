"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

They favor clarity over performance and share no code with the Spark jobs.
"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{3}|\.\d{6})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"


def to_money(amount: str) -> str:
    """Round an amount's shortest decimal form to two places; 0 if null, non-finite or at least 1e12 in magnitude."""
    return f"(CASE WHEN abs({amount}) < 1e12 THEN CAST(CAST({amount} AS VARCHAR) AS DECIMAL(18, 2)) ELSE 0 END)"


def parse_timestamp(text: str) -> str:
    """Parse a timestamp string, ignoring any UTC offset. Invalid input yields null."""
    return rf"""(CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} NOT LIKE '0000%'
        THEN TRY_CAST(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END)"""


def truncate_to_millis(timestamp: str) -> str:
    """Truncate a timestamp to millisecond precision."""
    return f"({timestamp} - to_microseconds(microsecond({timestamp}) % 1000))"


def month(timestamp: str) -> str:
    """Convert a timestamp to a yyyyMM integer."""
    return f"CAST(year({timestamp}) * 100 + month({timestamp}) AS INTEGER)"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601, omitting fractional seconds when they are zero."""
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def event_type_to_status(event_type: str, otherwise: str = "unknown") -> str:
    """Map an event type to its order status."""
    return f"""(CASE {event_type} WHEN 'OrderCreated' THEN 'created' WHEN 'OrderPaid' THEN 'paid'
        WHEN 'OrderCancelled' THEN 'cancelled' ELSE '{otherwise}' END)"""


def avro_int(number: str) -> str:
    """Encode an integer as an Avro zigzag varint, in hex."""
    zigzag = f"(CASE WHEN {number} < 0 THEN -2 * {number}::BIGINT - 1 ELSE 2 * {number}::BIGINT END)"
    return f"""array_to_string([printf('%02X', rest % 128 + CASE WHEN rest > 127 THEN 128 ELSE 0 END)
        FOR rest, place IN [{zigzag} >> shift FOR shift IN range(0, 63, 7)] IF place = 1 OR rest > 0], '')"""


def avro_string(text: str) -> str:
    """Encode text as a length-prefixed Avro string, in hex."""
    return f"{avro_int(f'strlen({text})')} || hex(encode({text}))"


def _reverse_hex_bytes(hex_string: str) -> str:
    return f"array_to_string(list_reverse(regexp_extract_all({hex_string}, '..')), '')"


def avro_double(number: str) -> str:
    """Encode a number as a little-endian Avro double, in hex."""
    return _reverse_hex_bytes(f"hex({number}::DOUBLE::BIT::BLOB)")


def frame(topic: str, *encoded_fields: str) -> str:
    """Build a wire-format frame from the magic byte, the topic's base schema ID and the encoded fields."""
    base_schema_filter = f"subject = '{topic}-value' AND version_no = 1"
    header = f"(SELECT printf('00%08X', schema_id) FROM schema_versions WHERE {base_schema_filter})"
    return f"unhex({' || '.join([header, *encoded_fields])})"


def encode_event_frame(topic: str, *timestamps: str) -> str:
    """Encode a flattened order event as an Avro frame, using the given timestamp string expressions."""
    string_fields = [
        "event_id",
        "event_type",
        "entity_id",
        *timestamps,
        "event_source",
        "event_version",
        "order_id",
        "customer_id",
    ]
    return frame(
        topic,
        *map(avro_string, string_fields),
        avro_double("amount"),
        avro_string("currency"),
        avro_string("status"),
    )


def encode_total_frame(timestamp: str) -> str:
    """Encode a customer total as an Avro frame."""
    fields = (
        avro_string("customer_id"),
        avro_double("total_amount"),
        avro_string("currency"),
        avro_string(timestamp),
    )
    return frame("customer-order-totals", *fields)


def encode_window_frame(timestamp: str) -> str:
    """Encode a trailing sum as an Avro frame."""
    fields = (
        avro_string("customer_id"),
        avro_string("window_name"),
        avro_int("window_count"),
        avro_string(timestamp),
    )
    return frame("orders-windowed-count", *fields)


RECORD_TOPICS = "['orders-events', 'orders-transformed', 'customer-order-totals', 'orders-windowed-count']"

EVENT_COLUMNS = """event_id, event_type, entity_id, event_time, event_source, event_version,
    order_id, customer_id, amount, currency, status"""

RAW_COLUMNS = """event_id, event_type, entity_id, event_ts, processed_at, event_source, event_version,
    order_id, customer_id, amount, currency, status"""

# The flattened event archive, with parsed timestamps and decimal amounts.
ARCHIVE_CTE = f"""archive AS (
    SELECT * EXCLUDE (payload), payload.*, {parse_timestamp("event_time")} AS event_ts, {to_money("payload.amount")} AS cash
    FROM order_events)"""

# Payment events from the raw table, with decimal amounts.
RAW_PAYMENTS_CTE = f"raw_payments AS (SELECT *, {to_money('amount')} AS cash FROM orders_raw WHERE event_type = 'OrderPaid')"

# Order actions that pass validation and can be published.
ACCEPTED_ACTIONS_CTE = f"""accepted AS (
    SELECT action_id, occurred_at, event_type, 'order-' || order_no AS order_id,
           'customer-' || customer_no AS customer_id, {event_type_to_status("event_type")} AS status,
           CASE WHEN event_type = 'OrderPaid' THEN {to_money("amount")} ELSE 0 END AS cash
    FROM order_actions
    WHERE event_type IS NOT NULL AND order_no IS NOT NULL AND customer_no IS NOT NULL AND occurred_at IS NOT NULL
      AND (event_type != 'OrderPaid' OR isfinite(amount)))"""


def decode_messages_cte(messages_query: str, optional: str = "false") -> str:
    """Build CTEs for ``WITH RECURSIVE`` that decode the messages from ``messages_query``, one field per iteration.

    The final CTE, ``decoded``, holds every message from a registered topic with its error code and flattened
    columns. A writer schema may omit fields whose ``path`` satisfies the ``optional`` predicate.
    """

    def get_field(*paths: str) -> str:
        return f"coalesce({', '.join(f'''found[list_position(paths, '.{path}')]''' for path in paths)})"

    return f"""
    nodes(schema_id, path, place, node) AS (
        SELECT schema_id, '', []::BIGINT[], schema_text::JSON FROM schema_versions
        UNION ALL
        SELECT schema_id, path || '.' || (field ->> 'name'), list_append(place, number), field -> 'type'
        FROM (SELECT *, unnest(node -> '$.fields[*]') AS field, generate_subscripts(node -> '$.fields[*]', 1) AS number
              FROM nodes)),
    layouts AS (
        SELECT schema_id, subject, version_no, schema_text ->> 'name' AS record_name,
               list(path ORDER BY place) AS paths, list(node ->> '$' ORDER BY place) AS kinds
        FROM nodes JOIN schema_versions USING (schema_id) WHERE json_type(node) = 'VARCHAR' GROUP BY ALL),
    framed AS (
        SELECT *, CASE WHEN regexp_matches(hex(msg_value), '^00.{{10}}')
                       THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS schema_id
        FROM ({messages_query})),
    resolved AS (
        SELECT framed.*, writer.paths, writer.kinds,
               CASE WHEN msg_value IS NULL THEN 'no_value'
                    WHEN framed.schema_id IS NULL THEN 'bad_frame'
                    WHEN writer.schema_id IS NULL THEN 'unknown_schema'
                    WHEN writer.record_name != reader.record_name OR NOT list_bool_and([
                        coalesce(writer.kinds[list_position(writer.paths, path)] || '>' || reader.kinds[number], '')
                            IN ('string>string', 'int>int', 'double>double', 'int>double')
                        OR {optional} AND NOT list_contains(writer.paths, path)
                        FOR path, number IN reader.paths]) THEN 'wrong_schema' END AS header_fault
        FROM framed
        JOIN layouts reader ON reader.subject = topic || '-value' AND reader.version_no = 1
        LEFT JOIN layouts writer ON writer.schema_id = framed.schema_id),
    walk(topic, partition_id, msg_offset, kinds, rest, found) AS (
        SELECT topic, partition_id, msg_offset, kinds, hex(msg_value)[11:], []::VARCHAR[]
        FROM resolved WHERE header_fault IS NULL
        UNION ALL
        SELECT topic, partition_id, msg_offset, kinds[2:], rest[digits + 1:], list_append(found, field)
        FROM (
            SELECT *,
                   CASE kinds[1] WHEN 'double' THEN 16 WHEN 'int' THEN len(varint)
                                 ELSE len(varint) + 2 * number END AS digits,
                   CASE WHEN kinds[1] = 'double' THEN TRY(unhex({_reverse_hex_bytes("rest[1:16]")})::BIT::DOUBLE::VARCHAR)
                        WHEN kinds[1] = 'int' THEN number::VARCHAR
                        WHEN number >= 0 THEN TRY(decode(unhex(substr(rest, len(varint) + 1, 2 * number)))) END AS field
            FROM (
                SELECT *, CASE WHEN zigzag >= pow(2, 32) THEN NULL WHEN zigzag % 2 = 0 THEN (zigzag / 2)::BIGINT
                               ELSE (-(zigzag + 1) / 2)::BIGINT END AS number
                FROM (
                    SELECT *, list_sum([('0x' || pair)::INTEGER % 128 * pow(128, place - 1)
                                        FOR pair, place IN regexp_extract_all(varint, '..')]) AS zigzag
                    FROM (SELECT *, regexp_extract(rest, '^(?:[89A-F].)*[0-7].') AS varint
                          FROM walk WHERE len(kinds) > 0))))
        WHERE field IS NOT NULL AND digits <= len(rest)),
    decoded AS MATERIALIZED (
        SELECT resolved.* EXCLUDE (paths, kinds, header_fault),
               coalesce(header_fault, CASE WHEN found IS NULL THEN 'bad_body' END) AS fault,
               {get_field("eventId")} AS event_id, {get_field("eventType")} AS event_type, {get_field("entityId")} AS entity_id,
               {get_field("timestamp")} AS event_time, {get_field("processedAt")} AS processed_time,
               {get_field("source")} AS event_source, {get_field("version")} AS event_version,
               {get_field("payload.orderId")} AS order_id, {get_field("payload.customerId", "customerId")} AS customer_id,
               {get_field("payload.amount")}::DOUBLE AS amount, {get_field("payload.currency", "currency")} AS currency,
               {get_field("payload.status")} AS status, {get_field("totalAmount")}::DOUBLE AS total_amount,
               {get_field("window")} AS window_name, {get_field("count")}::BIGINT AS window_count
        FROM resolved
        LEFT JOIN (SELECT topic, partition_id, msg_offset, found FROM walk WHERE len(kinds) = 0)
            USING (topic, partition_id, msg_offset))"""


def decode_topics_cte(*topics: str) -> str:
    """Apply :func:`decode_messages_cte` to the messages from the given topics."""
    return decode_messages_cte(
        f"SELECT * FROM topic_messages WHERE list_contains({list(topics)}, topic)"
    )


# Decoded messages with timestamps at warehouse (millisecond) precision and a flag for passing load validation.
VALIDATION_CTE = f"""checked AS (
    SELECT * REPLACE ({truncate_to_millis("event_ts")} AS event_ts, {truncate_to_millis("processed_at")} AS processed_at),
           fault IS NULL AND event_ts IS NOT NULL AND (processed_time IS NULL OR processed_at IS NOT NULL)
               AND coalesce(window_count, 0) >= 0 AS loadable
    FROM (SELECT *, {parse_timestamp("event_time")} AS event_ts, {parse_timestamp("processed_time")} AS processed_at FROM decoded))"""


def status_summary(raw_table: str) -> str:
    """Build a query that aggregates raw events by day, status and currency."""
    return f"""SELECT event_ts::DATE AS event_day, status, currency, count(*) AS orders_count,
        sum({to_money("amount")})::DOUBLE AS total_amount, sum({to_money("amount")})::DOUBLE / count(*) AS avg_amount
    FROM {raw_table} GROUP BY ALL"""


def customer_summary(raw_table: str) -> str:
    """Build a query that aggregates raw events by day and customer."""
    return f"""SELECT event_ts::DATE AS event_day, customer_id, count(*) AS orders_count,
        sum({to_money("amount")})::DOUBLE AS total_spent, max(event_ts) AS last_order
    FROM {raw_table} GROUP BY ALL"""
