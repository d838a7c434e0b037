"""Arrow batches of texts, cut so that a Python task's memory stays bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: For steps that hold several 64-bit numbers per byte of text.
HASHED_BYTES = 1 << 19


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose texts hold about `limit` bytes; one longer text stands alone."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + (size or 0) > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += (size or 0) + 64
        if start < len(sizes):
            yield batch.slice(start)
