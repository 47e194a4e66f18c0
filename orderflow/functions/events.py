"""Event type predicates and mappings. Types are matched exactly, and the payload's status is ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.model import CANCELLED, CREATED, PAID, STATUS_BY_EVENT_TYPE, UNKNOWN

# Predicates on the ``event_type`` column, for use in ``where`` and in SQL expressions.
IS_CREATION = f"event_type = '{CREATED}'"
IS_PAYMENT = f"event_type = '{PAID}'"
IS_CANCELLATION = f"event_type = '{CANCELLED}'"
IS_CLOSING = f"event_type IN ('{PAID}', '{CANCELLED}')"
IS_KNOWN_TYPE = f"event_type IN ('{CREATED}', '{PAID}', '{CANCELLED}')"


def event_type_to_status(event_type: str, otherwise: str = UNKNOWN) -> Column:
    """Map an event type to its order status."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{status}'"
        for name, status in STATUS_BY_EVENT_TYPE.items()
    )
    return F.expr(f"CASE {event_type} {cases} ELSE '{otherwise}' END")


def event_type_to_outcome(event_type: str) -> Column:
    """Map an event type to the outcome a consumer reports. Anything but paid or cancelled maps to created."""
    return event_type_to_status(event_type, otherwise=STATUS_BY_EVENT_TYPE[CREATED])


def deterministic_uuid(name: str) -> Column:
    """Build a name-based (version 3) UUID, so event ids are stable across task retries and reruns."""
    return F.expr(
        f"regexp_replace(md5({name}), '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '$1-$2-3$3-a$4-$5')"
    )
