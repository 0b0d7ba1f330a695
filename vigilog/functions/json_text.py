"""Strict reading of JSON texts: nothing but what the text says, in the type it says it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def array_elements(body: Column) -> Column:
    """The elements of a body that as a whole is one JSON array, as JSON texts; else null.

    The parser ignores what follows a complete value.  Inside an object and inside an
    array any such rest is an error, or a further element.
    """
    inside = F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), "struct<a:array<string>>", STRICT)
    outer = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<array<string>>", STRICT)
    return F.when((F.size(outer) == 1) & F.get(outer, 0).isNotNull(), inside.getField("a"))


def typed_field(value: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a JSON object given as a variant; null if missing or not of ``kind``.

    ``string`` takes texts, ``double`` any number and ``int`` whole numbers.
    """
    stored = F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant"))
    fits = {"string": stored == "STRING", "int": stored == "BIGINT",
            "double": stored.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")}[kind]
    return F.when(fits, F.try_variant_get(value, f"$.{name}", kind))
