"""Arrow batches of texts in slices of bounded size, so a task's memory does not follow the rows per batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ledgerline.llm.words import text_bytes

SLICE_BYTES = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text; one longer text is a batch of its own."""
    for batch in batches:
        _, bounds = text_bytes(batch[column])
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
