"""Groups of sorted rows, however the rows fall into batches."""

import pyarrow as pa
import pytest

from vitalstream.llm.tables import groups


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_groups(size):
    keys = [(1, 1), (1, 1), (1, 2), (2, 2), (2, 2), (2, 2), (3, 1)]
    table = pa.table({"a": [k[0] for k in keys], "b": [k[1] for k in keys], "n": range(7)})
    batches = table.to_batches(max_chunksize=size)
    assert [g["n"].to_pylist() for g in groups(batches, ["a", "b"])] == [[0, 1], [2], [3, 4, 5], [6]]
    assert list(groups([], ["a"])) == []
