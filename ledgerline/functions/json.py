"""JSON payload expressions, evaluated inside the JVM.

Payloads are parsed once into a VARIANT with ``try_parse_json``.  Types are
checked strictly with ``schema_of_variant`` (so the number 12 is not mistaken
for the text "12"), and values are extracted with ``variant_get`` straight into
exact decimals, never through a double.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """VARIANT of a JSON text, NULL unless the text is exactly one JSON value.

    The parser takes the first value and ignores what follows.  As the first of two elements of
    an array, with nothing after them, the text cannot have anything of its own behind it.
    The array is looked at three times inside a lambda, so that filters parse it only once, too."""
    text = F.col(text) if isinstance(text, str) else text
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    at = lambda pair, place: F.variant_get(pair, f"$[{place}]", "variant")
    return F.transform(F.array(both), lambda pair: F.when(at(pair, 1).isNotNull() & at(pair, 2).isNull(), at(pair, 0)))[0]


def with_fields(rows: DataFrame, text: str, fields: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """``rows`` with further columns, made from the VARIANT of their JSON text.

    Each text is parsed once.  A filter on columns of a projection moves below it and would parse
    the text again for every field it mentions; it stays above a generator, so one puts out the columns."""
    made = F.struct(*(column.alias(name) for name, column in fields(F.col("_json")).items()))
    parsed = rows.select("*", parse(text).alias("_json")).select(*rows.columns, made.alias("_fields"))
    return parsed.select(*rows.columns, F.inline(F.array("_fields")))


def is_object(variant: Column) -> Column:
    """True when a text parsed and is a JSON object."""
    return F.try_variant_get(variant, "$", "map<string, variant>").isNotNull()


def vtype(variant: Column, path: str) -> Column:
    """Type name of the value at ``path``: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    OBJECT<...>, ARRAY<...>, BOOLEAN, VOID for JSON null, NULL when absent."""
    return F.schema_of_variant(variant if path == "$" else F.variant_get(variant, path, "variant"))


def is_text(variant: Column, path: str) -> Column:
    return F.coalesce(vtype(variant, path) == F.lit("STRING"), F.lit(False))


def is_number(variant: Column, path: str) -> Column:
    t = vtype(variant, path)
    return F.coalesce(
        t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        F.lit(False),
    )


def is_array(variant: Column, path: str) -> Column:
    return F.coalesce(vtype(variant, path).startswith("ARRAY"), F.lit(False))


def is_present(variant: Column, path: str) -> Column:
    """The key exists and does not hold JSON null."""
    t = vtype(variant, path)
    return t.isNotNull() & (t != F.lit("VOID"))


def get(variant: Column, path: str, type_: str) -> Column:
    """Typed value at ``path``; NULL when absent, JSON null or not convertible."""
    return F.try_variant_get(variant, path, type_)


def number(variant: Column, path: str, type_: str) -> Column:
    """The number at ``path``; NULL for anything else, also for a number written as text."""
    return F.when(is_number(variant, path), get(variant, path, type_))


def canonical(text: Column | str) -> Column:
    """Canonical text of a JSON document: keys sorted at every level, no spaces,
    non-ASCII unescaped, numbers normalised (7, 7.0 and 7.00 all become 7).
    NULL unless the text is a JSON object."""
    return _object_text(parse(text))


def _object_text(variant: Column) -> Column:
    """Canonical text of a parsed document; NULL unless it is an object, the only value whose text starts with a brace."""
    return F.transform(F.array(F.to_json(variant)), lambda text: F.when(text.startswith("{"), text))[0]


#: In canonical text, a value that is a time with a fraction of a second.
FRACTIONAL_TIME = r'(?<=[:,\[]")(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.\d+(?="[,}\]])'


def whole_seconds(canonical_text: Column) -> Column:
    """Canonical text whose times have no fractions of a second."""
    return F.regexp_replace(canonical_text, FRACTIONAL_TIME, "$1")


def canonical_hash(text: Column | str) -> Column:
    """32-byte SHA-256 of the canonical text: a compact equality key for payloads."""
    return content_hash(parse(text))


def content_hash(variant: Column) -> Column:
    """``canonical_hash`` of a text that is parsed already."""
    return F.unhex(F.sha2(_object_text(variant), 256))
