"""String functions that handle case, padding and nulls differently from Spark's built-ins."""

from __future__ import annotations

from string import Formatter, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column, first_matching_label


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_ilike(text: ColumnOrName, pattern: str) -> Column:
    """Match a LIKE pattern, ignoring the case of ASCII letters only."""
    return F.like(ascii_lower(text), ascii_lower(F.lit(pattern)))


def fill_template(
    template: str, null_as: str | None = None, **values: ColumnOrName
) -> Column:
    """Replace each ``{name}`` placeholder with the matching keyword argument, falling back to the column of that name.

    Any null value makes the result null, unless ``null_as`` provides a replacement string.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            value = as_column(values.get(name, name)).cast("string")
            parts.append(
                value if null_as is None else F.coalesce(value, F.lit(null_as))
            )
    return F.concat(*parts)


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate first and last names with a space. Return null if either is null."""
    return F.concat(first, F.lit(" "), last)


def _padding(text: ColumnOrName, width: int) -> Column:
    return F.repeat(F.lit(" "), width - F.length(text))


def pad_right(text: ColumnOrName, width: int) -> Column:
    """Right-pad a string with spaces to ``width`` characters. Unlike ``rpad``, this never truncates."""
    return F.concat(text, _padding(text, width))


def pad_left(text: ColumnOrName, width: int) -> Column:
    """Left-pad a string with spaces to ``width`` characters. Unlike ``lpad``, this never truncates."""
    return F.concat(_padding(text, width), text)


def substring_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or the entire string if it is not found."""
    position = F.instr(text, delimiter)
    return F.substr(text, F.when(position > 0, position + len(delimiter)).otherwise(1))


def value_type(text: ColumnOrName) -> Column:
    """Infer a string's type as 'null', 'integer', 'real', 'date' or 'text', ignoring leading and trailing spaces."""
    value = F.trim(text)
    is_iso_date = value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return first_matching_label(
        {
            "null": value.isNull(),
            "integer": value.rlike(r"\A[+-]?[0-9]{1,18}\z"),
            "real": value.rlike(r"\A[+-]?[0-9]{1,18}\.[0-9]+\z"),
            "date": is_iso_date & value.try_cast("date").isNotNull(),
        },
        otherwise="text",
    )


def parse_bigint(text: ColumnOrName) -> Column:
    """Parse an 'integer' or 'real' string as a bigint, truncating toward zero. Return null for any other string."""
    return F.regexp_extract(
        F.trim(text), r"\A([+-]?[0-9]{1,18})(\.[0-9]+)?\z", 1
    ).try_cast("bigint")
