"""Token counts of whole texts by a sentencepiece model, in Arrow batches balanced by bytes."""

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from traywise.llm.arrow_text import even_batches, split_text

BREAK = re.compile("(?<=[^ ▁]) (?=.)", re.DOTALL)
"""A single space after a word. No piece of the model reaches over the start of a word, so a
text can be cut there; the space itself is dropped, as encoding puts one before every text."""


def count_tokens(text: Column | str, model: str, split_chars: int = 1 << 16) -> Column:
    """The number of tokens of a text by the sentencepiece model in the file ``model``.

    Begin and end tokens are not counted, and the names of special tokens inside a text are
    ordinary text. Null and empty texts have 0 tokens. Texts are encoded in batches of about
    1 MB; one longer than ``split_chars`` is cut after words, which does not change the count.
    The model must put a space before every text, keep repeated spaces and start pieces at words.
    """
    model_bytes = Path(model).read_bytes()

    @F.arrow_udf("bigint")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        for batch in batches:
            totals = [0] * len(batch)
            for rows, texts in even_batches(batch, lambda t: split_text(t, BREAK, split_chars)):
                for row, ids in zip(rows, encoder.encode(texts, num_threads=1), strict=True):
                    totals[row] += len(ids)
            yield pa.array(totals, pa.int64())

    return counts(text)
