"""The Parquet lake: books partitioned by ingest_date and ingest_hour.

    <root>/v=<version>/ingest_date=<d>/ingest_hour=<h>/...

A write makes new versions of the hours that it touches: their old books, but
for those it replaces, and the new ones. Readers take each hour's newest
version, so they neither compare nor shuffle any text. Old files are never
changed, and a job can read the lake while another writes to it. Two jobs must
not write at the same time: the later one would miss the books of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.sources.storage import committed, gather, glob_dirs, write_once, write_snapshot

HOUR = ("ingest_date", "ingest_hour")
LAKE_SCHEMA = "book_id long, header string, body string, path string, ingest_date string, ingest_hour string"
LAKE_COLUMNS = ("book_id", "header", "body", "path", *HOUR)


def lake_path(book_id, date, hour):
    """'<ingest_date>/<ingest_hour>/<book_id>_body.txt', the locator of a lake book."""
    return F.concat_ws("/", date, hour, F.concat(book_id.cast("string"), F.lit("_body.txt")))


def _hours(spark: SparkSession, root: str) -> list[str]:
    """The hour folders of all finished versions, those of the oldest version first."""
    versions = sorted(v for v in glob_dirs(spark, f"{root}/v=*") if committed(spark, v))
    return [hour for v in versions for hour in glob_dirs(spark, f"{v}/ingest_date=*/ingest_hour=*")]


def _current(hours: list[str]) -> dict[str, str]:
    """{'ingest_date=<d>/ingest_hour=<h>': folder of its newest version}."""
    return {"/".join(folder.rsplit("/", 2)[1:]): folder for folder in hours}


def widest_folders(wanted: list[str], hours: list[str]) -> list[str]:
    """The wanted ones of all `hours`, as whole versions and whole days where no other hour is in them.

    Spark starts a task for each folder that it is told to list.
    """
    others = set(hours) - set(wanted)
    mixed = {folder.rsplit("/", up)[0] for folder in others for up in (1, 2)}
    return sorted({next((p for up in (2, 1) if (p := folder.rsplit("/", up)[0]) not in mixed), folder) for folder in wanted})


def _read(spark: SparkSession, root: str, wanted: list[str], hours: list[str]) -> DataFrame:
    if not wanted:
        return spark.createDataFrame([], LAKE_SCHEMA)
    stored = spark.read.schema(LAKE_SCHEMA).option("basePath", root).parquet(*widest_folders(wanted, hours))
    return stored.select(*LAKE_COLUMNS)


def append_lake(rows: DataFrame, root: str) -> None:
    """Add books (book_id, header, body, ingest_date, ingest_hour); each replaces its copy of the same hour."""
    spark, root = rows.sparkSession, root.rstrip("/")
    new = rows.select("book_id", "header", "body", lake_path(F.col("book_id"), *map(F.col, HOUR)).alias("path"), *HOUR)
    hours = _hours(spark, root)
    current = _current(hours)
    if current:
        new = write_once(new, "lake_rows")
        # One row for each touched hour reaches the driver, to choose the folders to read.
        touched = {f"ingest_date={r[0]}/ingest_hour={r[1]}" for r in new.select(*HOUR).distinct().collect()}
        old = _read(spark, root, [current[h] for h in touched & set(current)], hours)
        new = new.unionByName(old.join(new.select("book_id", *HOUR), ["book_id", *HOUR], "left_anti"))
    write_snapshot(gather(new, list(HOUR)), root, partition_by=list(HOUR))


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The current lake: one row per (book_id, ingest_date, ingest_hour); a missing lake is empty."""
    root = root.rstrip("/")
    hours = _hours(spark, root)
    return _read(spark, root, list(_current(hours).values()), hours)


def as_listing(lake: DataFrame) -> DataFrame:
    """The lake's books as a listing of header and body files, for the jobs that read one."""
    body, header = F.col("path"), F.regexp_replace("path", "_body\\.txt$", "_header.txt")
    files = lake.select(F.explode(F.array(
        F.struct(header.alias("path"), F.col("header").alias("text")), F.struct(body.alias("path"), F.col("body").alias("text"))
    )).alias("file")).filter("file.text is not null")
    return files.select("file.path", F.encode("file.text", "UTF-8").alias("content"))
