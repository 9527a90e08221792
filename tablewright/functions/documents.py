"""Strict parsing, typed access and top-level key updates for JSON string columns.

Each document is parsed once into a map or array of variants. The ``as_*`` functions return null unless a variant
has the requested JSON type: ``"256"`` is not a number, and ``7`` is not a string. Documents with duplicate keys
are treated as malformed unless the session sets ``spark.sql.variant.allowDuplicateKeys``.
"""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column, alias_columns

# Sentinel generated randomly per process so that it cannot collide with input data.
_END_MARKER = uuid4().hex

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*+"'
# Matches up to and including the next bracket, brace or comma outside a string literal.
_UP_TO_DELIMITER_PATTERN = rf'\G(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}},])*+[\[\]{{}},]'


def _with_parsed_json(
    df: DataFrame, json_col: ColumnOrName, output_col: str, target_type: str
) -> DataFrame:
    # Spark stops parsing after the first JSON value. Finding the sentinel immediately after the input confirms
    # that it was a single value with no trailing content.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(f',"{_END_MARKER}"]'))
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "string") == _END_MARKER
    document = F.when(
        is_single_value, F.try_variant_get(output_col, "$[0]", target_type)
    )
    # The explode generator blocks predicate pushdown, so downstream filters do not reparse the JSON.
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, F.explode(F.array(document))
    )


def with_json_object(
    df: DataFrame, json_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Add the top-level members of ``json_col`` as a map of variants; null unless it is a valid JSON object."""
    return _with_parsed_json(df, json_col, output_col, "map<string,variant>")


def with_json_array(
    df: DataFrame, json_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Add the elements of ``json_col`` as an array of variants; null unless it is a valid JSON array."""
    return _with_parsed_json(df, json_col, output_col, "array<variant>")


def is_missing(value: Column) -> Column:
    """Return whether a value is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def _cast_if_type(value: Column, expected_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == expected_type, value.try_cast(expected_type)
    )


def as_string(value: Column) -> Column:
    """Extract an unescaped JSON string."""
    return _cast_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Extract a JSON number that has no fractional part or exponent."""
    return _cast_if_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return _cast_if_type(value, "BOOLEAN")


def as_number(value: Column, number_type: str = "double") -> Column:
    """Extract any JSON number. Decimal types round half away from zero and return null on overflow."""
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        variant_type.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast(number_type)
    )


def as_array(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return value.try_cast("array<variant>")


def with_json_members(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add the top-level members of ``json_col`` as an editable array; null unless it is a valid JSON object.

    Each member is a struct of its ``key`` and raw ``text``, so unedited members are preserved verbatim.
    """

    def track_boundaries(acc: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        end = acc["end"] + F.octet_length(token)
        depth = (
            acc["depth"]
            + delimiter.isin("{", "[").cast("int")
            - delimiter.isin("}", "]").cast("int")
        )
        offsets = F.when(
            F.greatest(depth, acc["depth"]) == 1, F.array_append(acc["cuts"], end)
        ).otherwise(acc["cuts"])
        return F.struct(*alias_columns(end=end, depth=depth, cuts=offsets))

    def split_at_boundaries(acc: Column) -> Column:
        json_bytes = F.col(json_col).cast("binary")
        offsets = acc["cuts"]
        ends = F.slice(offsets, 2, F.size(offsets))
        return F.zip_with(
            offsets,
            ends,
            lambda pos, end: F.substr(json_bytes, pos + 1, end - pos - 1).cast(
                "string"
            ),
        )

    def to_struct(member: Column) -> Column:
        return F.struct(
            *alias_columns(
                key=F.parse_json(
                    F.regexp_extract(member, _JSON_STRING_PATTERN, 0)
                ).cast("string"),
                text=member,
            )
        )

    initial_state = F.struct(
        *alias_columns(end=F.lit(0), depth=F.lit(0), cuts=F.array().cast("array<int>"))
    )
    tokens = F.regexp_extract_all(json_col, F.lit(_UP_TO_DELIMITER_PATTERN), 0)
    raw_members = F.aggregate(
        tokens, initial_state, track_boundaries, split_at_boundaries
    )
    members = F.transform(
        F.filter(raw_members, lambda member: member.contains('"')), to_struct
    )
    return with_json_object(df, json_col, output_col).withColumn(
        output_col, F.when(F.isnotnull(output_col), members)
    )


def members_to_json(members: ColumnOrName) -> Column:
    """Serialize members as a JSON object."""
    return F.concat(
        F.lit("{"), F.array_join(as_column(members)["text"], ","), F.lit("}")
    )


def _make_member(key: str, value: object) -> Column:
    return F.struct(
        *alias_columns(
            key=F.lit(key), text=F.lit(f"{json.dumps(key)}:{json.dumps(value)}")
        )
    )


def remove_key(members: ColumnOrName, key: str) -> Column:
    """Remove a key if it exists."""
    return F.filter(members, lambda member: member["key"] != key)


def set_key(members: ColumnOrName, key: str, value: object) -> Column:
    """Set a key's value, inserting the key if it is absent."""
    return F.concat(remove_key(members, key), F.array(_make_member(key, value)))


def insert_key(members: ColumnOrName, key: str, value: object) -> Column:
    """Insert a key only if it is absent. A key set to JSON null counts as present."""
    members, appended = as_column(members), F.concat(
        members, F.array(_make_member(key, value))
    )
    return F.when(F.array_contains(members["key"], key), members).otherwise(appended)


def replace_key(members: ColumnOrName, key: str, value: object) -> Column:
    """Replace a key's value only if the key exists."""
    return F.transform(
        members,
        lambda member: F.when(member["key"] == key, _make_member(key, value)).otherwise(
            member
        ),
    )
