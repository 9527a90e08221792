"""Parsing of JSON event payloads into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.documents import (
    as_array,
    as_integer,
    as_number,
    as_string,
    with_json_object,
)

# Payload keys to extract as columns, each mapped to the parser for its required JSON type.
PAYLOAD_FIELDS = {
    "user_id": as_integer,
    "page": as_string,
    "referrer": as_string,
    "product_id": as_integer,
    "quantity": as_integer,
    "order_id": as_integer,
    "total": as_number,
}


def with_payload_fields(events: DataFrame) -> DataFrame:
    """Add the typed payload fields, ``item_count``, and ``is_readable`` (whether the payload is a JSON object)."""
    json_fields = F.col("_members")
    columns = {
        **{key: parse(json_fields[key]) for key, parse in PAYLOAD_FIELDS.items()},
        "item_count": F.array_size(as_array(json_fields["items"])).cast("bigint"),
        "is_readable": json_fields.isNotNull(),
    }
    return (
        with_json_object(events, "payload", "_members")
        .withColumns(columns)
        .drop("_members")
    )
