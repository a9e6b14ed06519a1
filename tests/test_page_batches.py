"""Parsed rows leave a task in small batches, however many pages arrive at once."""

import pyarrow as pa
import pytest

from courtflow.sources import pages


@pytest.mark.parametrize("mark", [False, True])
def test_rows_leave_before_all_pages_are_read(mark):
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(200)), "html": ["made up"] * 200})
    read = []

    def rows(doc):
        read.append(doc)
        for n in range(5):
            yield n, ["y"] * 10_000

    found = pages._parse([batch], ["page_id"], [("n", pa.int32()), ("cells", pa.list_(pa.string()))], rows, mark)
    first = next(found)
    assert len(read) < 50
    batches = [first, *found]
    assert max(b.num_rows for b in batches) < 200
    out = pa.Table.from_batches(batches).to_pylist()
    assert [(r["page_id"], r["n"]) for r in out if r["cells"]] == [(i, n) for i in range(200) for n in range(5)]
    assert sum(r["n"] is None for r in out) == (200 if mark else 0)
