"""Lake paths: relative locator, file name, book id, ingestion folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tomesearch.functions.ids import canonical_id

BODY_SUFFIX = "_body.txt"
HEADER_SUFFIX = "_header.txt"


def uri_decode(col: Column) -> Column:
    """Percent-decode a file URI part; '+' stays a plus, bad escapes keep the raw text."""
    return F.coalesce(F.try_url_decode(F.replace(col, F.lit("+"), F.lit("%2B"))), col)


def lake_relative_path(path: Column) -> Column:
    """'yyyyMMdd/HH/<name>': the last three segments of a lake file path, URI-decoded."""
    return uri_decode(F.regexp_extract(path, "([^/]*/[^/]*/[^/]*)$", 1))


def file_name(path: Column) -> Column:
    """The part after the last '/'."""
    return F.substring_index(path, "/", -1)


def name_id(name: Column) -> Column:
    """Book id of a file name: the text up to its first '_' as an integer, else null."""
    return canonical_id(F.substring_index(name, "_", 1))


def folder_date(rel_path: Column) -> Column:
    return F.substring_index(rel_path, "/", 1)


def folder_hour(rel_path: Column) -> Column:
    return F.substring_index(F.substring_index(rel_path, "/", 2), "/", -1)


def ingest_date(ts: Column) -> Column:
    """Zero-padded UTC date key yyyyMMdd of a timestamp, in any session time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")), "yyyyMMdd")


def ingest_hour(ts: Column) -> Column:
    """Zero-padded UTC hour key HH of a timestamp."""
    return F.lpad(F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("string"), 2, "0")


def utc_hour(ts: Column) -> Column:
    """The start of a timestamp's UTC hour, in any session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
