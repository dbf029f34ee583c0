"""Catalog API responses: JSON payload to title, first author and first language."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


FIELDS = "array<struct<title: variant, authors: array<struct<name: variant>>, languages: array<variant>>>"


def _text(value: Column) -> Column:
    """The string that a JSON value is; null if it is none."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def payload_fields(http_status: Column, payload: Column) -> list[Column]:
    """title, author and language of a response; all null unless the status is 200.

    A payload that is not one JSON object and nothing else has no fields, and
    a field that is no string is null. Of a repeated key, the last one counts.
    """
    # Text behind the object can't fit both the list and the object that it is put in.
    found = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), FIELDS, {"allowSingleQuotes": "false"})
    alone = F.get_json_object(F.concat(F.lit('{"v":'), payload, F.lit("}")), "$.v").isNotNull()
    book = F.when((http_status == 200) & (F.size(found) == 1) & alone, F.get(found, F.lit(0)))
    fields = {"title": book["title"], "author": F.get(book["authors"], F.lit(0))["name"], "language": F.get(book["languages"], F.lit(0))}
    return [_text(value).alias(name) for name, value in fields.items()]
