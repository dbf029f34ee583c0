"""Append-only table layouts on any Hadoop-compatible file system.

Nothing here deletes or rewrites files. A table is "replaced" by writing a new
version folder next to the old ones; readers take the newest committed
version. Streaming batches are written once per batch id; a replayed batch
finds its committed folder and writes nothing.

    <root>/v=<version>/...           snapshots (one committed write each)
    <root>/batch_id=<n>/commit_id=<c>/ per-batch outputs of a stream
    <root>/through=<n>/v=<version>/    compactions of the batches up to n
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.session import new_work_path, run_id

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob, as strings (empty when nothing matches)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [s.getPath().toString() for s in found if s.isDirectory()]


def committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/{SUCCESS}")


def gather(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """The rows with those of each folder to write brought together, so that not every task adds a small file to every folder.

    The rows of a large folder are still split over several tasks.
    """
    return df.hint("rebalance", *(F.col(c) for c in partition_by))


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> str:
    """Write df as a new version under root and return its folder."""
    path = f"{root.rstrip('/')}/v={run_id()}"
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(path)
    return path


def write_once(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, so that no later step recomputes it."""
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under root, or None."""
    versions = sorted(d for d in glob_dirs(spark, f"{root.rstrip('/')}/v=*") if committed(spark, d))
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, schema: str, fmt: str = "parquet", **options) -> DataFrame:
    """The newest committed version of a table; an empty table when there is none."""
    path = latest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    r = spark.read.format(fmt).schema(schema)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write one stream batch's rows once; a replay of a committed batch writes nothing.

    Returns True when this call wrote the batch.
    """
    spark = df.sparkSession
    folder = _batch_folder(root, batch_id)
    if any(committed(spark, d) for d in glob_dirs(spark, f"{folder}/commit_id=*")):
        return False
    if partition_by:
        w = gather(df, partition_by).write.partitionBy(*partition_by)
    else:
        w = df.write
    w.mode("errorifexists").format("parquet").save(f"{folder}/commit_id={run_id()}")
    return True


def committed_batches(spark: SparkSession, root: str, after: int | None = None) -> dict[int, str]:
    """{batch id: folder of its first committed attempt} under a stream output.

    `after` skips batches up to and including that id: only the folders of
    newer ones are looked into, however long the stream's history is.
    """
    first: dict[int, str] = {}
    for folder in glob_dirs(spark, f"{root.rstrip('/')}/batch_id=*"):
        batch = int(folder.rsplit("=", 1)[1])
        if after is None or batch > after:
            done = [d for d in glob_dirs(spark, f"{folder}/commit_id=*") if committed(spark, d)]
            if done:
                first[batch] = min(done)
    return first


def latest_compaction(spark: SparkSession, root: str) -> tuple[str | None, int | None]:
    """The newest finished compaction under `root` and the last batch it covers, if any."""
    done = []
    for folder in glob_dirs(spark, f"{root.rstrip('/')}/through=*"):
        snapshot = latest_snapshot(spark, folder)
        if snapshot is not None:
            done.append((int(folder.rsplit("=", 1)[1]), snapshot))
    through, snapshot = max(done, default=(None, None))
    return snapshot, through


def write_compaction(df: DataFrame, root: str, through: int, partition_by: list[str] | None = None) -> str:
    """Write the compaction that covers all batches up to `through`; returns its folder."""
    return write_snapshot(df, f"{root.rstrip('/')}/through={through:012d}", partition_by=partition_by)


def read_batches(spark: SparkSession, root: str, schema: str, after: int | None = None) -> DataFrame:
    """All committed batches of a stream output, one attempt per batch, with batch_id.

    `after` skips batches up to and including that id without reading them.
    """
    root = root.rstrip("/")
    found = committed_batches(spark, root, after)
    paths = [found[b] for b in sorted(found)]
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    if "batch_id" not in df.columns:  # no batch has a row
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return df.drop("commit_id").withColumn("batch_id", df["batch_id"].cast("long"))
