"""Small inputs that tests build by hand."""

from __future__ import annotations

import datetime as dt

LISTING = "path string, modified_at timestamp, length long, content binary"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def listing(spark, files: dict[str, bytes | str], root: str = "file:/srv/book%20lake"):
    """A lake listing from {'yyyyMMdd/HH/name': content}."""
    rows = []
    for rel, content in files.items():
        data = content.encode("utf-8") if isinstance(content, str) else content
        rows.append((f"{root}/{rel}", T0, len(data), bytearray(data)))
    return spark.createDataFrame(rows, LISTING)


def one_column(spark, name: str, values, typ: str = "string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {typ}")


def texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")


def plan_steps(df, name: str) -> list[str]:
    """The descriptions of a physical plan's steps of one kind, with the columns that each one reads."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [step for step in text.split("\n\n") if step.strip().split("\n")[0].partition(") ")[2].split(" [")[0] == name]
