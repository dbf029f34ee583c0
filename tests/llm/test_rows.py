import pyarrow as pa

from tomesearch.llm.rows import _to_python, batch_function


def test_results_leave_a_few_rows_at_a_time(spark):
    double = batch_function(lambda: lambda values: ([2 * v for v in values],), "n long", step=4)
    found = list(double.func(iter([pa.array(range(10)), pa.array([], pa.int64()), pa.array([7])])))
    assert [len(f) for f in found] == [4, 4, 2, 1]
    assert [r["n"] for f in found for r in f.to_pylist()] == [*range(0, 20, 2), 14]


def test_lists_of_numbers_become_python_lists():
    for rows in ([[1, 2], None, [], [3]], [[1], [], [2, 3]], [[1, None], [2]], [None], []):
        values = pa.array([[9], *rows], pa.list_(pa.int32()))
        assert _to_python(values.slice(1)) == rows
