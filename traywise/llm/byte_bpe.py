"""Byte-level BPE: encode texts to token ids and decode ids to bytes, in Arrow batches.

Byte-level tokens are written with one printable character for each byte. The ranks
of a vocabulary file are turned into such tokens and their merges once in a
task, and the tokenizers library encodes with them. Decoding maps characters back
to bytes, so tokens that hold only a part of a character are joined before the bytes
are read as text.
"""

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from traywise.llm.arrow_text import even_batches, even_slices, split_text

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Merges stay within one match of this pattern."""

REMEMBERED, LONG_WORD = 500_000, 100
"""How many encoded words a task remembers, and the length in characters from which it forgets them."""

BREAK = re.compile(r"(?<=\S)(?= )")
"""Where a space follows a word, a match always ends, so a text can be cut there."""

DIGEST = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


@cache
def stand_ins() -> dict[int, str]:
    """For each character that the packages put in different classes, one that stands for it when a text is split.

    They follow different versions of Unicode, and tiktoken's counts. An encoder of single bytes leaves out what its
    pattern does not match, which shows a class's members.
    """
    import tiktoken

    every, found = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000), {}
    for name, example in (("\\p{L}", "a"), ("\\p{N}", "1"), ("\\s", "\t")):
        encoder = tiktoken.Encoding("class", pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        wanted, held = set(encoder.decode(encoder.encode_ordinary(every))), set(regex.findall(name, every))
        found |= {ord(c): found.get(ord(c), "!") for c in held - wanted} | {ord(c): example for c in wanted - held}
    return found


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it is printable Latin-1, else one from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a vocabulary file with lines of base64 bytes and a rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def merge_model(ranks: dict[bytes, int]) -> tuple[dict[str, int], list[tuple[str, str]]]:
    """Vocabulary and merges that join the pair whose result has the lowest rank first, from the left.

    Every way to put a token together from two others counts as a merge of the token's rank.
    """
    shown = byte_characters()
    written = {token: "".join([shown[b] for b in token]) for token in ranks}
    merges = [(written[token[:cut]], written[token[cut:]])
              for token in sorted(ranks, key=ranks.get) for cut in range(len(token) - 1, 0, -1)
              if token[:cut] in ranks and token[cut:] in ranks]
    return {written[token]: rank for token, rank in ranks.items()}, merges


def token_bytes(vocab: dict[str, int]) -> list[bytes]:
    """The bytes of each token id, read back from the characters that stand for them."""
    byte_of = {ord(c): b for b, c in enumerate(byte_characters())}
    table = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        table[i] = token.translate(byte_of).encode("latin-1")
    return table


class WordIds(dict):
    """The ids of each match of the word pattern, encoded at first sight and remembered."""

    def __init__(self, ranks: dict[bytes, int], others: dict[int, str]):
        from tokenizers.models import BPE

        super().__init__()
        vocab, merges = merge_model(ranks)
        self.model = BPE(vocab, merges, ignore_merges=True)
        self.characters = dict(enumerate(byte_characters()))
        self.table = token_bytes(vocab)
        self.words = regex.compile(WORD_PATTERN)
        self.others, self.other = others, frozenset(map(chr, others))

    def __missing__(self, word: str) -> bytes:
        characters = word.encode().decode("latin-1").translate(self.characters)
        ids = array("I", [token.id for token in self.model.tokenize(characters)]).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        words = self.words.findall(text)
        if not text.isascii() and not self.other.isdisjoint(text):
            words = [text[match.start():match.end()] for match in self.words.finditer(text.translate(self.others))]
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)

    def parts(self, batch: pa.Array, split_chars: int) -> Iterator[tuple[int, np.ndarray]]:
        """The ids of each part of the batch's texts, with the text's row number."""
        for rows, parts in even_batches(batch, lambda t: split_text(t, BREAK, split_chars)):
            yield from zip(rows, map(self.encode, parts), strict=True)


def encode(text: Column | str, ranks_file: str, split_chars: int = 1 << 16) -> Column:
    """Token ids and character offsets of a text: a struct of ``ids`` and ``starts``, two arrays of equal length.

    ``starts`` counts characters from 0; a token that begins inside a character starts at that character.
    Null gives null and an empty text empty arrays. No special tokens are added or recognised.
    """
    ranks, others = read_ranks(ranks_file), stand_ins()

    @F.arrow_udf("ids array<int>, starts array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordIds(ranks, others)
        sizes = np.array([len(b) for b in encoder.table])
        for batch in chain.from_iterable(map(even_slices, batches)):
            ids = [[np.empty(0, np.uint32)] for _ in batch]
            for row, part in encoder.parts(batch, split_chars):
                ids[row].append(part)
            ids = [np.concatenate(found).astype(np.int32) for found in ids]
            starts = []
            for whole, found in zip(batch.fill_null(""), ids, strict=True):
                data = np.frombuffer(whole.as_py().encode("utf-8", "surrogatepass"), np.uint8)
                character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - np.int32(1)
                starts.append(character[np.cumsum(sizes[found]) - sizes[found]])
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values), pa.int32())) for values in (ids, starts)]
            yield pa.StructArray.from_arrays(lists, ["ids", "starts"], mask=batch.is_null())

    return encode_texts(text)


def decode(ids: Column | str, ranks_file: str) -> Column:
    """The text of an array of token ids. Bytes that form no character become U+FFFD; null gives null."""
    table = token_bytes(merge_model(read_ranks(ranks_file))[0])

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in chain.from_iterable(map(even_slices, batches)):
            # One row's ids at a time: as Python numbers, those of a whole batch take hundreds of megabytes.
            yield pa.array([b"".join(map(table.__getitem__, row.values.to_numpy().tolist())).decode(errors="replace")
                            if row.is_valid else None for row in batch], pa.string())

    return decode_ids(ids)


def round_trip_digests(text: Column | str, ranks_file: str, split_chars: int = 1 << 16) -> Column:
    """Encode a text and decode its ids: a struct of the number of tokens and two SHA-256 digests.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers and ``decoded_sha256``
    over the decoded bytes. A null text counts as empty. Long texts are worked through in parts.
    """
    ranks, others = read_ranks(ranks_file), stand_ins()

    @F.arrow_udf(DIGEST)
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordIds(ranks, others)
        for batch in batches:
            counts = [0] * len(batch)
            of_ids, of_bytes = ([hashlib.sha256() for _ in batch] for _ in range(2))
            for row, ids in encoder.parts(batch, split_chars):
                counts[row] += len(ids)
                of_ids[row].update(ids.astype("<u4").tobytes())
                of_bytes[row].update(b"".join(map(encoder.table.__getitem__, ids.tolist())))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), *(pa.array([h.hexdigest() for h in each], pa.string()) for each in (of_ids, of_bytes))],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
