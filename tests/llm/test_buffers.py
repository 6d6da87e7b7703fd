"""Text slices and the memory that work on them leaves behind."""

import os

import pyarrow as pa
import pyarrow.compute as pc

from skyroutes.llm.buffers import text_slices


def _memory():
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_memory_freed_by_the_work_on_a_slice_is_given_back():
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 9000] * 20})
    rows, kept = 0, []
    for part in text_slices(batch, "text"):
        kept.append(_memory())
        rows += len(part)
        copies = [pc.utf8_upper(part.column("text").slice(0, 1)) for _ in range(300)]
        made = sum(copy.nbytes for copy in copies)
        del copies
    assert rows == len(batch) and len(kept) >= 4
    assert max(kept) - kept[0] < made / 2
