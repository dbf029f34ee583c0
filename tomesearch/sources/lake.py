"""The text-tree lake: a listing of files as (path, modified_at, length, content).

The listing can come from a stored table or straight from storage through
Spark's binaryFile source (`read_lake_files`). Both give the same columns, so
every job below works on either.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.functions.paths import (
    BODY_SUFFIX,
    HEADER_SUFFIX,
    file_name,
    folder_date,
    folder_hour,
    lake_relative_path,
    name_id,
)

LISTING_COLUMNS = ("path", "modified_at", "length", "content")
TASK_BYTES, TASK_FILES = 128 * 1024**2, 2000  # what one task reads, at most, of a folder of files


def read_lake_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List a lake folder tree with the binaryFile source.

    Unreadable files are skipped; a missing root gives an empty listing. The
    source leaves out empty files, so these are added from its file index,
    which Spark's driver holds anyway; their modified_at is null.

    Spark gives a task no more than a few dozen files, however small. Here
    small files are read by the thousand, so that the number of tasks, and
    of the reports that they send to Spark's driver, goes by bytes.
    """
    reader = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("ignoreCorruptFiles", "true")
        .option("ignoreMissingFiles", "true")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        df = reader.load(root)
    except Exception as e:  # a missing root is an empty lake
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return empty_listing(spark)
    names = [(unquote(path),) for path in df.inputFiles()]
    indexed = spark.createDataFrame(names, "path string")
    tasks = max(-(-len(names) // TASK_FILES), spark.sparkContext.defaultParallelism)
    sizes = df.select("path", "length").coalesce(tasks).filter("length > 0")  # reads no content
    total = sizes.agg(F.sum("length")).first()[0] or 0
    found = df.select("path", F.col("modificationTime").alias("modified_at"), "length", "content").filter("length > 0")
    found = found.coalesce(max(tasks, -(-total // TASK_BYTES)))
    # The index writes 'file:///' where the source writes 'file:/'.
    path = F.regexp_replace("path", "^([^/]+:)///", "$1/")
    empty = indexed.select(path.alias("path")).join(
        sizes.select(path.alias("path")), "path", "left_anti"
    )
    return found.unionByName(empty.select(
        "path", F.lit(None).cast("timestamp").alias("modified_at"), F.lit(0).cast("long").alias("length"),
        F.lit(b"").alias("content"),
    ))


def empty_listing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "path string, modified_at timestamp, length long, content binary"
    )


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes, deleting invalid bytes so that their neighbours join.

    A genuine U+FFFD is kept: it waits as a noncharacter, which no text file
    should hold, while the ones that stand for invalid bytes are deleted.
    """
    raw = content.cast("string")
    genuine, waiting = F.lit("\ufffd"), F.lit("\ufdd0")
    cleaned = F.replace(F.make_valid_utf8(F.replace(raw, genuine, waiting)), genuine, F.lit(""))
    return F.when(F.is_valid_utf8(raw), raw).otherwise(F.replace(cleaned, waiting, genuine))


def with_locator(files: DataFrame) -> DataFrame:
    """Add rel_path ('yyyyMMdd/HH/<name>'), name, book_id, ingest_date and ingest_hour."""
    rel = lake_relative_path(F.col("path"))
    return (
        files.withColumn("rel_path", rel)
        .withColumn("name", file_name(F.col("rel_path")))
        .withColumn("book_id", name_id(F.col("name")))
        .withColumn("ingest_date", folder_date(F.col("rel_path")))
        .withColumn("ingest_hour", folder_hour(F.col("rel_path")))
    )


def file_kind(name: Column) -> Column:
    """'body', 'header' or null for a file name with a valid book id prefix."""
    ok = name_id(name).isNotNull()
    return (
        F.when(ok & name.endswith(BODY_SUFFIX), F.lit("body"))
        .when(ok & name.endswith(HEADER_SUFFIX), F.lit("header"))
    )


def _scan(files: DataFrame, suffix: str, text_col: str) -> DataFrame:
    located = with_locator(files.select("path", "content"))
    picked = located.filter(F.col("name").endswith(suffix) & F.col("book_id").isNotNull())
    return picked.select(
        "book_id",
        F.col("rel_path").alias("path"),
        decode_utf8(F.col("content")).alias(text_col),
        "ingest_date",
        "ingest_hour",
    )


def scan_bodies(files: DataFrame) -> DataFrame:
    """Every body file with its id and decoded text, copies in several hours included.

    Columns: book_id, path, body, ingest_date, ingest_hour.
    """
    return _scan(files, BODY_SUFFIX, "body")


def scan_headers(files: DataFrame) -> DataFrame:
    """Every header file with its id and decoded text.

    Columns: book_id, path, header, ingest_date, ingest_hour.
    """
    return _scan(files, HEADER_SUFFIX, "header")


def path_ids(files: DataFrame) -> DataFrame:
    """The book id of every listed file, from its name alone (content is never read)."""
    name = file_name(F.col("path"))
    return files.select("path", name.alias("name"), name_id(name).alias("book_id"))


def discover_ids(files: DataFrame) -> DataFrame:
    """Distinct ids having at least one body file, empty files included."""
    located = with_locator(files.select("path"))
    return (
        located.filter(F.col("name").endswith(BODY_SUFFIX) & F.col("book_id").isNotNull())
        .select("book_id")
        .distinct()
    )


def lake_book_ids(files: DataFrame) -> DataFrame:
    """Distinct ids having at least one header or body file, without reading content."""
    located = with_locator(files.select("path"))
    return located.filter(file_kind(F.col("name")).isNotNull()).select("book_id").distinct()
