"""Helpers for SQL quoting, file name matching and JSON parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def quoted(name: str) -> str:
    """Quote a column or table identifier so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches_pattern(name: Column, pattern: str) -> Column:
    """Match the full name against a case-sensitive glob pattern whose only wildcard is ``*``."""
    parts = pattern.split("*")
    if len(parts) == 2:
        # The common single-wildcard case needs no regex, and its prefix is pushed down to the Parquet scan.
        prefix, suffix = parts
        has_min_length = F.octet_length(name) >= len((prefix + suffix).encode())
        return name.startswith(prefix) & name.endswith(suffix) & has_min_length
    return name.like("%".join(re.sub(r"([\\%_])", r"\\\1", part) for part in parts))


def json_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with the fields in ``fields_ddl``.

    A missing field, or a non-integer value in an integer field, nulls only that field. If the text is
    not entirely valid JSON, all fields are null. ``from_json`` ignores content after the first value,
    so the text is wrapped in an envelope with a trailing sentinel field. Trailing content that parses
    as extra envelope fields is rejected by also parsing the text as a single-element array.
    """
    envelope = F.concat(F.lit('{"body":'), text, F.lit(',"reached_end":true}'))
    parsed = F.from_json(
        envelope, f"body struct<{fields_ddl}>, reached_end boolean", _STRICT_JSON
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    # The lambda binds the parsed value, which keeps the optimizer from parsing once per use.
    validated = F.filter(
        F.array(parsed), lambda value: value["reached_end"] & is_single_value
    )
    return F.get(validated, 0)["body"]
