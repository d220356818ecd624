"""Typed fields and validation errors of a duration request's JSON body.

The body is parsed once into a ``VARIANT`` (``try_parse_json``), so the JSON type of
each field is known: a number and a string holding digits are told apart, which plain
``from_json`` into strings cannot do.  Rules:

- the body must be one JSON object, else the only error is ``body`` and every field
  is NULL;
- ``trip_distance`` is a JSON number, or a string holding a decimal number;
- ``passenger_count``, ``pickuphour``, ``dayof_week``, ``month`` are a JSON integer,
  a number with zero fraction (``2.0``) or a string of digits with an optional sign,
  within 32-bit range;
- ``payment_type`` obeys the integer rule but may be absent or null, giving 1;
- a failing field is NULL and its name joins ``errors`` (sorted); unknown fields are
  ignored, names are case-sensitive and values are not range-checked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline import schema as S

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _kind(value: Column) -> Column:
    """JSON type of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID, ..."""
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin(*INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def json_kind(value: Column) -> Column:
    """The JSON type of a field's variant (see ``_kind``); NULL when absent."""
    return _kind(value)


def decimal_field(value: Column, kind: Column | None = None) -> Column:
    """A JSON number, or a string holding a decimal number, as a double; else NULL."""
    kind = _kind(value) if kind is None else kind
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(_is_number(kind), F.try_variant_get(value, "$", "double"))
        .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), text.cast("double"))
    )


def _whole_in_range(number: Column) -> Column:
    return (number == F.floor(number)) & (number >= F.lit(INT_MIN)) & (number <= F.lit(INT_MAX))


def integer_field(value: Column, kind: Column | None = None) -> Column:
    """A JSON integer, a number with zero fraction or a string of digits, as an int; else NULL."""
    kind = _kind(value) if kind is None else kind
    as_decimal = F.try_variant_get(value, "$", "decimal(38,18)")
    as_double = F.try_variant_get(value, "$", "double")
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(value, "$", "int"))
        .when(kind.startswith("DECIMAL") & _whole_in_range(as_decimal), as_decimal.cast("int"))
        .when(
            kind.isin("DOUBLE", "FLOAT") & ~F.isnan(as_double) & _whole_in_range(as_double),
            as_double.cast("int"),
        )
        .when((kind == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("int"))
    )


def field_value(body: Column, name: str) -> Column:
    """The field's variant, SQL NULL when absent; a JSON null is a VOID variant."""
    return F.try_variant_get(body, f"$.{name}", "variant")


def single_value_text(body_text: Column) -> Column:
    """True when the text is one JSON value with nothing after it.

    The parser stops after the first complete value, so ``{"a": 1} xyz`` would pass as an
    object.  Inside brackets the text must be a list's only element, and inside braces a
    field's whole value; text that closes one of them early fails in the other.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body_text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), body_text, F.lit("}")))
    return listed.isNotNull() & named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()


def is_object(body: Column, single: Column | None = None) -> Column:
    """True when the parsed body is one JSON object (and, given ``single``, nothing follows it)."""
    obj = F.coalesce(_kind(body).startswith("OBJECT"), F.lit(False))
    return obj if single is None else obj & F.coalesce(single, F.lit(False))


def is_omitted(value: Column, kind: Column | None = None) -> Column:
    """Absent from the body, or JSON null."""
    kind = _kind(value) if kind is None else kind
    return value.isNull() | (kind == "VOID")


REQUIRED_FIELDS = (*S.REQUEST_DECIMAL_FIELDS, *S.REQUEST_INTEGER_FIELDS)
OPTIONAL_FIELDS = tuple(name for name, _ in S.REQUEST_OPTIONAL_INTEGER_FIELDS)
ALL_FIELDS = (*REQUIRED_FIELDS, *OPTIONAL_FIELDS)


def typed_field(name: str, value: Column, kind: Column) -> Column:
    """The field's typed value (NULL when it fails its rule); defaults for omitted optionals."""
    if name in S.REQUEST_DECIMAL_FIELDS:
        return decimal_field(value, kind)
    parsed = integer_field(value, kind)
    defaults = dict(S.REQUEST_OPTIONAL_INTEGER_FIELDS)
    if name in defaults:
        return F.when(is_omitted(value, kind), F.lit(defaults[name])).otherwise(parsed)
    return parsed


def field_failed(name: str, value: Column, kind: Column, typed: Column) -> Column:
    """True when the field breaks its rule (an omitted optional field does not)."""
    if name in OPTIONAL_FIELDS:
        return ~is_omitted(value, kind) & typed.isNull()
    return typed.isNull()
