"""Helpers shared by the corpus operators: row functions on Arrow batches, saved tables, word splitting."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tomesearch
from tomesearch.session import new_work_path

# Row functions travel to the executors with their code, so a cluster needs no installed copy of this package.
cloudpickle.register_pickle_by_value(tomesearch)

# ASCII white space that separates words, as in [\x20\x09-\x0D].
SPACES = " \t\n\x0b\x0c\r"

# Bytes of alphanumeric words: A-Z become a-z, all other ASCII but digits and letters a space.
ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8 with A-Z lower-cased; none for null."""
    return text.encode().lower().split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, as UTF-8 with A-Z lower-cased; none for null."""
    return text.encode().translate(ALNUM).split() if text else []


def _read(batches: Iterable[pa.RecordBatch], step: int = 64) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, step).columns))


def _size(value) -> int:
    return len(value) if hasattr(value, "__len__") else 1


def map_rows(
    df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, most: int = 2_000_000
) -> DataFrame:
    """Run a generator over each partition's rows.

    `work` gets the rows as tuples in column order and yields tuples of
    `schema`. Rows are converted a few at a time, and output batches close at
    `most` characters or array entries, so a task holds no whole partition.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow
        )

    def run(batches):
        out, size = [], 0
        for row in work(_read(batches)):
            out.append(row)
            size += sum(map(_size, row))
            if size >= most:
                yield pack(out)
                out, size = [], 0
        if out:
            yield pack(out)

    return df.mapInArrow(run, schema)


def _to_python(values: pa.Array) -> list:
    """`values.to_pylist()`, but faster for lists of numbers."""
    if pa.types.is_list(values.type) and pa.types.is_integer(values.type.value_type) and not values.flatten().null_count:
        flat, ends = values.flatten().to_numpy().tolist(), np.cumsum(values.value_lengths().fill_null(0).to_numpy()).tolist()
        lists = [flat[start:end] for start, end in zip([0, *ends], ends)]
        return [v if there else None for v, there in zip(lists, values.is_valid().to_pylist())] if values.null_count else lists
    return values.to_pylist()


def batch_function(make: Callable[[], Callable[[list], tuple]], schema: str, step: int = 64):
    """A column function that runs Python on `step` values at a time; it returns a struct of `schema`.

    `make` is called once per task, to load what the values share, and returns
    the function of a list of values that gives the struct's fields, each as a
    column of as many values.
    """
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gc.collect()  # the process may hold what an earlier task has loaded
        work = make()
        for batch in batches:
            for at in range(0, len(batch), step):  # results leave at once, so that no whole batch of them is held
                columns = work(_to_python(batch.slice(at, step)))
                yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    return F.arrow_udf(run, schema).asNondeterministic()  # else a filter on the result would run it twice


def text_function(make: Callable[[], Callable[..., tuple]], schema: str):
    """Like batch_function, with a function of one value that gives the struct's fields as a tuple."""

    def rows():
        work = make()
        return lambda values: zip(*map(work, values))

    return batch_function(rows, schema)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write the table to the cluster's shared folder and read it back.

    Later steps then read the stored rows: nothing is computed twice, and a
    lost executor costs only the tasks that ran on it.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
