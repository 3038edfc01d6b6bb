"""Strict parsing of JSON documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    inline_outer,
    json_array_length,
    lit,
    when,
)


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Return a generator expression yielding one row with columns `document` and `is_complete`.

    `document` has the fields in `fields_ddl`; a missing field or a type mismatch yields null.
    `is_complete` is true if the text is exactly one complete JSON value, and null otherwise.

    `from_json` alone stops after the first value and may return a partial result for truncated
    input. The text is therefore wrapped in an object, before a sentinel that the parser reaches
    only if the preceding JSON is valid. It must also parse as a single-element array, since no
    trailing content is valid in both contexts. Using a generator prevents the optimizer from
    repeating the parse in every expression that references a field.
    """
    single_value = when(json_array_length(concat(lit("["), text, lit("]"))) == 1, text)
    wrapped = concat(lit('{"document":'), single_value, lit(',"is_complete":true}'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        wrapped, f"document struct<{fields_ddl}>, is_complete boolean", options
    )
    return inline_outer(array(parsed))
