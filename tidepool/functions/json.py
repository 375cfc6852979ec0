"""JSON column expressions.

Messages arrive as JSON text of arbitrary shape. They are parsed once into a
``VARIANT`` (``try_parse_json``), which keeps every digit of a number, tells an
absent member from a JSON ``null`` and never fails the batch on bad input.
All helpers return Spark ``Column`` objects, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Put after a message to prove that the message was read to its end.
END_MARK = "end of message 5f1d7c"

# Characters JSON treats as insignificant white space around a document.
JSON_WHITESPACE = " \t\n\r"


def stripped(col: Column | str) -> Column:
    """The text with surrounding JSON white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(JSON_WHITESPACE))


def parse_object(col: Column | str) -> Column:
    """Parse text that is exactly one JSON object into a VARIANT, else null.

    Empty, truncated or otherwise invalid text, arrays and scalars give null.
    The parser stops after the first complete value, so the text is parsed as
    the first of two array elements: text after the object makes the array
    invalid or moves the mark away from second place.
    """
    t = stripped(col)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{END_MARK}"]')))
    whole = lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == END_MARK,
                             F.variant_get(p, "$[0]", "variant"))
    # One-element transform: the parse is used twice but runs once.
    return F.when(t.startswith("{") & t.endswith("}"),
                  F.get(F.transform(F.array(pair), whole), 0))


def member(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL null when absent."""
    return F.variant_get(v, path, "variant")


def present(v: Column, path: str) -> Column:
    """True when the member at ``path`` exists and is not JSON null."""
    m = F.variant_get(v, path, "variant")
    return m.isNotNull() & ~F.is_variant_null(m)


def is_object(v: Column) -> Column:
    """True when the VARIANT ``v`` holds a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def text(v: Column, path: str) -> Column:
    """The member at ``path`` as text: strings as they are, numbers and
    booleans in their JSON spelling; null when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def json_type(v: Column, path: str = "$") -> Column:
    """Type name of a scalar member, such as ``STRING`` or ``BIGINT``.

    Only use it on scalars: on objects it describes the whole subtree.
    """
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_text(v: Column, path: str) -> Column:
    """True when the member at ``path`` is a JSON string."""
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def integer_text(v: Column, path: str) -> Column:
    """The member as a BIGINT when it is an integer or a quoted integer.

    ``12.0`` is neither, although its value is whole.
    """
    t = F.when(json_type(v, path).isin("BIGINT", "STRING"), text(v, path))
    # \A and \z: whole text only (Java's $ also matches before a last newline).
    return F.when(t.rlike(r"\A-?[0-9]+\z"), t.try_cast("bigint"))


def compact_object(v: Column) -> Column:
    """An object as compact JSON text without its null-valued members.

    Nested values are kept as they are, numbers with every digit. Member
    order is not preserved (keys come out sorted), which JSON consumers
    comparing objects do not see.
    """
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return F.to_json(F.map_filter(m, lambda k, x: ~F.is_variant_null(x)))


def with_parsed_object(df: DataFrame, source: str = "value", name: str = "_msg") -> DataFrame:
    """Adds ``name``: the text column ``source`` parsed by :func:`parse_object`.

    The parse is the costliest step of every job, so it is computed exactly
    once per row. A plain column would be inlined by the optimizer into every
    filter that uses it, re-parsing the text once per reference; producing
    it through a one-element ``explode`` keeps filters above the parse.
    """
    return df.select("*", F.explode(F.array(parse_object(F.col(source)))).alias(name))
