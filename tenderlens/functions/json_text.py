"""Strict JSON and base64 handling for cases where Spark's built-in functions are too permissive."""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_MARKER = "'"

_END_FIELD = "__end_of_text__"
# The value is random so that input text cannot forge the end marker.
_END_VALUE = secrets.token_hex(8)
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_JSON_SPACE = r"[ \t\r\n]"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def parse_with_end_marker(
    text: str, fields: str | None = None, exact: Sequence[str] = ()
) -> str:
    """Build SQL that parses ``text`` followed by an end marker. Unpack the result with :func:`extract_single_object`.

    ``from_json`` stops after the first value and ignores trailing content. The marker is the second
    element only if the text was exactly one value, so a single pass both parses and validates it. The
    object is parsed as a struct of ``fields``, or as a string-to-string map if ``fields`` is omitted.

    Spark converts numbers to doubles even when reading them as strings. Numeric values of the fields
    named in ``exact`` are quoted first to preserve their precision.
    """
    if exact:
        names = "|".join(map(re.escape, exact))
        key_lookbehind = rf'(?<=[^\\]"(?:{names})"{_JSON_SPACE}{{0,8}}:)'
        number_pattern = (
            rf":(?={_JSON_SPACE}*+[-\d]){key_lookbehind}{_JSON_SPACE}*+({_JSON_NUMBER})"
        )
        text = (
            f"""regexp_replace({text}, {sql_string_literal(number_pattern)}, ':"$1"')"""
        )
    element_type = (
        f"struct<{fields}, {_END_FIELD} string>" if fields else "map<string, string>"
    )
    options = ", ".join(
        sql_string_literal(part) for option in STRICT_JSON.items() for part in option
    )
    marked_text = f"""concat('[', {text}, ',{{"{_END_FIELD}":"{_END_VALUE}"}}]')"""
    return f"from_json({marked_text}, {sql_string_literal(f'array<{element_type}>')}, map({options}))"


def extract_single_object(parsed: str) -> str:
    """Build SQL that unpacks a :func:`parse_with_end_marker` result; null unless the text was one JSON object."""
    return f"if(size({parsed}) = 2 AND get({parsed}, 1).{_END_FIELD} = '{_END_VALUE}', get({parsed}, 0), NULL)"


def parse_object_sql(
    text: str, fields: str | None = None, exact: Sequence[str] = ()
) -> str:
    """Parse and extract a JSON object in one SQL expression, for use without an intermediate column (e.g. in views)."""
    return f"transform(array({parse_with_end_marker(text, fields, exact)}), parsed -> {extract_single_object('parsed')})[0]"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with ``STRING_MARKER``.

    This distinguishes ``"7"`` from ``7``, which are otherwise identical when parsed as strings.
    """
    return F.regexp_replace(text, _JSON_STRING, f'"{STRING_MARKER}$1')


def replace_line_breaks(text: Column) -> Column:
    """Replace line breaks with tabs. JSON allows both in the same positions, so validity is unchanged."""
    tab = F.lit("\t")
    return F.replace(F.replace(text, F.lit("\n"), tab), F.lit("\r"), tab)


def add_fields(json_object: Column, fields: Column) -> Column:
    """Append a struct's fields to a JSON object string without reserializing the existing content."""
    trimmed = F.when(json_object.endswith("}"), json_object).otherwise(
        F.rtrim(json_object, F.lit(" \t\r\n"))
    )
    # Slice as binary to avoid scanning the UTF-8 characters.
    unclosed = F.substr(
        trimmed.cast("binary"), F.lit(1), F.octet_length(trimmed) - 1
    ).cast("string")
    separator = F.when(json_object.contains(":"), ", ").otherwise("")
    return F.concat(unclosed, separator, F.substr(F.to_json(fields), F.lit(2)))


def base64_text(data: Column, decoded: Column) -> Column:
    """Convert the bytes ``decoded`` from base64 ``data`` to a string; null for invalid UTF-8 or missing padding."""
    has_required_padding = (F.octet_length(decoded) % 3 == 0) | data.contains("=")
    return F.when(has_required_padding, F.try_validate_utf8(decoded.cast("string")))
