"""Batches of text for tokenizers: of even size, with long texts cut at safe places."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_CHARS = 1 << 20


def split_text(text: str, safe_break: re.Pattern, size: int) -> Iterator[str]:
    """Cut a text at the first safe break after every ``size`` characters, leaving out what the break matches."""
    start = 0
    while len(text) - start > size and (found := safe_break.search(text, start + size)):
        yield text[start:found.start()]
        start = found.end()
    yield text[start:]


def even_slices(values: pa.Array, size: int = BATCH_CHARS) -> Iterator[pa.Array]:
    """Slice texts or lists so that each slice holds less than ``size`` bytes or elements, or one row that alone passes it.

    Rows of a batch that Spark sends differ in length, so a function that answers slice by slice
    holds a bounded part of its results at a time. An empty array is one empty slice.
    """
    measure = pc.binary_length if pa.types.is_string(values.type) or pa.types.is_large_string(values.type) else pc.list_value_length
    ends = np.cumsum(measure(values).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(values):
        held = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, held + size)))
        yield values.slice(start, stop - start)
        start = stop
    if not len(values):
        yield values


def even_batches(texts: pa.Array, split: Callable[[str], Iterator[str]],
                 size: int = BATCH_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Group the parts of texts into batches of about ``size`` characters, each with the parts' row numbers.

    Null texts have no parts. Parts of one text stay in order.
    """
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for part in split(text.as_py()) if text.is_valid else ():
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= size:
                yield rows, parts
                rows, parts, held = [], [], 0
    if parts:
        yield rows, parts
