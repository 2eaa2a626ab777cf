"""Removal of passages that repeat anywhere in a corpus, exact to the byte.

A string of a given length (100 bytes) is removed wherever it also starts earlier.
Comparing every start is too much, so each such window names an anchor: the run of 50
bytes in it with the smallest hash, the leftmost of equals. Equal windows have equal
anchors at equal places, and neighbouring windows mostly share one, so only about one
anchor in 25 bytes is compared:

1. Anchors that occur once are dropped, and with them all documents that have no other.
2. Windows around an anchor are equal as a whole where the bytes around it are. All
   but the first such stretch are removed without looking at their windows.
3. Where stretches around one anchor differ, which is at the ends of repeated
   passages, the windows of the first of each kind are compared one by one.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traywise.llm.tables import saved

PART_BYTES = 1 << 17
CROWD = 10_000
"""Anchors with more kinds of stretches than this have their windows compared as rows of a table."""
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
POSITION_BITS = np.uint64(24)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


POWERS: dict[tuple[int, int], np.ndarray] = {}


def _powers(factor: int, size: int) -> np.ndarray:
    if (factor, size) not in POWERS:
        power = np.full(size, factor, np.uint64)
        power[0] = 1
        POWERS[factor, size] = np.cumprod(power)
    return POWERS[factor, size]


class RunHashes:
    """64-bit hashes of any runs of bytes in ``data``, from running sums."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        size = 1 << (len(data) + 1).bit_length()
        self.back = _powers(pow(base, -1, 2**64), size)
        letters = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * _powers(base, size)[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def parts(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lay texts end to end in parts of about 128 kB, which fit a processor's cache.

    Yields the bytes, each piece's text number, its offset in the text and its start in the part. Long texts
    are cut into pieces that overlap by one byte less than ``length``, so each window is whole in one piece.
    """
    rows, offsets, pieces, held = [], [], [], 0

    def laid_out():
        starts = np.cumsum([0, *map(len, pieces)])
        return np.frombuffer(b"".join(pieces), np.uint8), np.array(rows), np.array(offsets), starts

    for row, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), PART_BYTES):
            piece = text[offset:offset + PART_BYTES + length - 1]
            if len(piece) >= length:
                rows.append(row)
                offsets.append(offset)
                pieces.append(piece)
                held += len(piece)
            if held >= PART_BYTES:
                yield laid_out()
                rows, offsets, pieces, held = [], [], [], 0
    if pieces:
        yield laid_out()


def stretches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of a part's windows: anchor hash, and piece number, first window and number of windows of each."""
    run = length // 2
    hashes = RunHashes(data)
    values = hashes(slice(0, len(data) - run + 1), slice(run, len(data) + 1))
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    least = (values >> POSITION_BITS << POSITION_BITS) | np.arange(len(values), dtype=np.uint64)
    width, reach = length - run + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchor = (least & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)
    piece = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= starts[piece + 1]
    window = np.flatnonzero(inside)
    anchor, piece = anchor[window], piece[window]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])]))
    count = np.diff(np.append(new, len(window)))
    first = window[new]
    around = hashes(first, first + count + length - 1)
    around = _mix(around * np.uint64(BASES[1]) + (anchor[new] - first).astype(np.uint64) * np.uint64(256) + count.astype(np.uint64))
    return values[anchor[new]], around, piece[new], first, count


def _anchors(length: int, whole: bool) -> Callable:
    """Task function: the anchors of texts, with the stretch of windows around each if ``whole``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
            for data, rows, offsets, starts in parts(texts, length):
                anchor, around, piece, first, count = stretches(data, starts, length)
                columns = {"doc_id": ids[rows[piece]], "anchor": anchor.view(np.int64)}
                if whole:
                    columns |= {"around": around.view(np.int64), "start": first - starts[piece] + offsets[piece], "windows": count}
                yield pa.record_batch(columns)
    return find


def _listed_bytes(length: int) -> Callable:
    """Task function: the bytes under each listed stretch of windows of a text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, listed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(s["anchor"], s["kinds"], doc_id, s["start"], data[s["start"]:s["start"] + s["windows"] + length - 1]) for s in listed]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["anchor", "kinds", "doc_id", "start", "bytes"])
    return find


def _windows(batch: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every window in a batch of stretches: the stretch's row, the window's place in it and two hashes."""
    pieces = batch["bytes"].to_pylist()
    starts = np.cumsum([0, *map(len, pieces)])
    counts = np.diff(starts) - length + 1
    row = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    data, at = np.frombuffer(b"".join(pieces), np.uint8), starts[row] + place
    return row, place, [RunHashes(data, base)(at, at + length) for base in BASES]


def _window_rows(length: int) -> Callable:
    """Task function: a row for every window of every stretch."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, place, (first, second) = _windows(batch, length)
                yield pa.record_batch({"doc_id": batch["doc_id"].to_numpy()[row], "start": batch["start"].to_numpy()[row] + place,
                                       "first_hash": first.view(np.int64), "second_hash": second.view(np.int64)})
    return find


def _repeated_windows(length: int) -> Callable:
    """Task function over stretches sorted by anchor, document and start: runs of windows that came before."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        row, place, (first, second) = _windows(rows, length)
        anchor = rows["anchor"].to_numpy().view(np.uint64)[row]
        _, new = np.unique(_mix(first * np.uint64(BASES[1]) + second) ^ anchor, return_index=True)
        again = np.ones(len(row), bool)
        again[new] = False
        at = np.flatnonzero(again)
        begin = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row[at]) != 0)])) if len(at) else at
        return pa.record_batch({"doc_id": rows["doc_id"].to_numpy()[row[at[begin]]], "start": rows["start"].to_numpy()[row[at[begin]]] + place[at[begin]],
                                "windows": np.diff(np.append(begin, len(at)))})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            anchors = held["anchor"].to_numpy()
            whole = int(np.argmax(anchors == anchors[-1])) if len(anchors) else 0
            # The last anchor's stretches may go on in the next batch.
            if whole:
                yield compare(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield compare(held)
    return find


def remove_windows(text: bytes, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[bytes, int]:
    """A text without the bytes of all windows listed as stretches, and how many separate runs were cut out."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + length - 1, -1)
    covered = np.cumsum(change)[:-1] > 0
    runs = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~covered].tobytes(), runs


def _cut(length: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, listed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                kept, runs = (data, 0) if listed is None else remove_windows(
                    data, np.array([s["start"] for s in listed]), np.array([s["windows"] for s in listed]), length)
                rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs, "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                                              ("n_spans", pa.int64()), ("kept", pa.binary())]))
    return cut


def _later(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The first row of each group of equal ``keys``, and all rows that are not the first of theirs."""
    firsts = saved(rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("rows")))
    later = (rows.join(firsts.filter("rows > 1").select(*keys, "first"), keys)
             .filter(F.struct("doc_id", "start") > F.col("first")).drop("first"))
    return firsts, later


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; strings are judged on the
    texts as given and never cross documents. Returns one row per document: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (separate runs removed) and ``kept``, the remaining bytes. A null text counts as
    empty. Ids must be unique whole numbers; other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    anchors = docs.mapInArrow(_anchors(length, False), "doc_id long, anchor long")
    repeated = saved(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"))
    found = saved(docs.mapInArrow(_anchors(length, True), "doc_id long, anchor long, around long, start long, windows long")
                  .join(repeated, "anchor", "left_semi"))
    sharing = saved(found.select("doc_id").distinct().withColumn("sharing", F.lit(True)))
    texts = saved(docs.join(sharing, "doc_id", "left"))
    suspects = texts.filter("sharing").select("doc_id", "text")
    firsts, copies = _later(found, ["anchor", "around", "windows"])
    mixed = saved(firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"))
    ends = (firsts.join(mixed, "anchor").select("first.doc_id", F.struct("anchor", "kinds", "first.start", "windows").alias("stretch"))
            .groupBy("doc_id").agg(F.collect_list("stretch").alias("stretches")))
    differing = saved(suspects.join(ends, "doc_id").mapInArrow(
        _listed_bytes(length), "anchor long, kinds long, doc_id long, start long, bytes binary"))
    few = (differing.filter(F.col("kinds") <= CROWD).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
           .mapInArrow(_repeated_windows(length), "doc_id long, start long, windows long"))
    _, crowded = _later(saved(differing.filter(F.col("kinds") > CROWD).mapInArrow(
        _window_rows(length), "doc_id long, start long, first_hash long, second_hash long")), ["first_hash", "second_hash"])

    removed = (copies.select("doc_id", "start", "windows").unionByName(few)
               .unionByName(crowded.select("doc_id", "start", F.lit(1).cast("long").alias("windows")))
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("stretches")))
    cut = suspects.join(removed, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    none = F.lit(0).cast("long")
    return cut.unionByName(texts.filter("sharing is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
        F.encode("text", "UTF-8").alias("kept")))
