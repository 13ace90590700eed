"""JSON helpers on columns.

``strict_json`` parses text that must be exactly one JSON value.
``json_string`` writes a text value as a JSON string literal in the escaped
ASCII form of the producer's serializer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker placed after the parsed text: the wrapped text parses to a
# two-element array ending in it only when the text is one complete value.
_END_MARK = "\u0000streamkeep-end-of-value\u0000"

# Parser options that lift the default limit of 20 million characters per string.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
# A variant holds at most 128 MiB, so text from this size on may be valid and still not parse.
LARGEST_PARSED_BYTES = 120 * 1024 * 1024


def wrapped_json(text: Column) -> Column:
    """Parse of ``text`` wrapped as the first element of an array ending in an end marker.

    Spark's parser stops after the first value, so a bare parse accepts text
    with junk after it. The wrap parses to a two-element array ending in the
    marker only if the text is one whole value; :func:`strict_value` checks
    that. Text that is too large for a variant raises an error instead of
    passing for invalid. Keep the two steps in separate projections so the parse runs once.
    """
    marker = _END_MARK.replace("\u0000", "\\u0000")
    wrapped = F.concat(F.lit("["), text, F.lit('\n,"' + marker + '"]'))
    parsed = F.from_json(wrapped, "variant", ANY_LENGTH | {"allowNonNumericNumbers": "false"})
    too_large = F.raise_error(F.lit("a JSON text is larger than Spark's variant type can hold"))
    return F.coalesce(parsed, F.when(F.octet_length(text) >= LARGEST_PARSED_BYTES, too_large))


def whole_value_sql(wrapped: str) -> str:
    """SQL: the :func:`wrapped_json` parse in column ``wrapped`` came from exactly one JSON value."""
    marker = _sql_literal(_END_MARK)
    return (f"(try_variant_get({wrapped}, '$[1]', 'string') <=> {marker}) "
            f"AND try_variant_get({wrapped}, '$[2]', 'variant') IS NULL")


def strict_value(wrapped: Column) -> Column:
    """The value inside a :func:`wrapped_json` parse when the text was exactly one JSON value, else NULL."""
    whole = (
        F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(F.lit(_END_MARK))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def strict_json(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else NULL.

    White space around the value is allowed; empty, truncated or invalid text,
    and text with anything but white space after the value, give NULL. For
    large inputs prefer :func:`wrapped_json` and :func:`strict_value` in two
    projections, which parse once.
    """
    return strict_value(wrapped_json(text))


def variant_kind(v: Column) -> Column:
    """'object', 'array', 'string', 'null' or 'other' for a variant; NULL for SQL NULL."""
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), "null")
        .when(F.try_variant_get(v, "$", "struct<>").isNotNull(), "object")
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), "array")
        .when(F.schema_of_variant(v) == "STRING", "string")
        .otherwise("other")
    )


def variant_is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


# Printable ASCII other than quote and backslash needs no escape.
_PLAIN_ASCII = r"\A[ !#-\[\]-~]*\z"


def _sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Escapes by character code: quote, backslash, newline, return, tab, backspace, form feed.
_SHORT_ESCAPES = {34: '\\"', 92: "\\\\", 10: "\\n", 13: "\\r", 9: "\\t", 8: "\\b", 12: "\\f"}


def json_string_sql(column: str) -> str:
    """SQL text of :func:`json_string` for the column named ``column``."""
    c = f"`{column}`"
    short = " ".join(f"WHEN {code} THEN {_sql_literal(esc)}" for code, esc in _SHORT_ESCAPES.items())
    unicode_escape = "regexp_replace(lower(hex(encode(ch, 'UTF-16BE'))), '(.{4})', " + _sql_literal(r"\\u$1") + ")"
    per_char = (
        f"CASE ascii(ch) {short} ELSE CASE WHEN ascii(ch) BETWEEN 32 AND 126 THEN ch "
        f"ELSE {unicode_escape} END END"
    )
    slow = f"array_join(transform(split({c}, ''), ch -> {per_char}), '')"
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' ELSE concat('\"', "
        f"CASE WHEN {c} RLIKE {_sql_literal(_PLAIN_ASCII)} THEN {c} ELSE {slow} END, '\"') END"
    )


def json_string(text: Column | str) -> Column:
    """A text column as a JSON string literal in escaped ASCII, or ``null`` for NULL.

    Quote and backslash get a backslash; newline, return, tab, backspace and
    form feed their short escapes; other control characters and every
    character above U+007E a lower-case ``\\uXXXX`` escape (a surrogate pair
    above U+FFFF). Text that is plain printable ASCII takes a fast path.
    ``text`` is a column or a column name; built as one SQL expression, so a
    wide row of such columns stays cheap to plan.
    """
    if isinstance(text, str):
        return F.expr(json_string_sql(text))
    return _json_string_column(text)


def _json_string_column(text: Column) -> Column:
    plain = text.rlike(_PLAIN_ASCII)
    escaped = F.array_join(F.transform(F.split(text, ""), _escape_char), "")
    return F.when(text.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit('"'), F.when(plain, text).otherwise(escaped), F.lit('"')))


def _escape_char(ch: Column) -> Column:
    code = F.ascii(ch)
    expr = None
    for c, esc in _SHORT_ESCAPES.items():
        expr = F.when(code == c, esc) if expr is None else expr.when(code == c, esc)
    utf16 = F.lower(F.hex(F.encode(ch, "UTF-16BE")))
    return expr.when((code >= 32) & (code <= 126), ch).otherwise(F.regexp_replace(utf16, "(.{4})", r"\\u$1"))
