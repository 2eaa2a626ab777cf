"""Fill-in-the-middle examples: move the middle of a text to its end, so a model learns to write it from both sides.

A text is cut between units, which are words with the white space before them; white space at the end
is a unit as well. A unit's last byte is found with integer arithmetic on eight bytes at a time: the
UTF-8 bytes are viewed as 64-bit words, and one bit is set for each byte that ends a unit. Bits are
counted per word, a running total finds the word with the wanted unit, and its place
within the word follows from a multiplication that adds up the bits before each byte.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ONES = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)
LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
SLICE_WORDS = 1 << 15
"""Words that are worked on at a time, which keeps the arrays in between small for texts of any length."""


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or an ASCII control from tab to carriage return."""
    low = words & LOW
    blank = ~((low ^ (ONES * np.uint64(32))) + LOW)
    control = (low + ONES * np.uint64(0x80 - 9)) & ~(low + ONES * np.uint64(0x80 - 14))
    return (blank | control) & ~words & HIGH


def unit_ends(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text as 64-bit words, padded with spaces, and the high bit of every byte that ends a unit."""
    words = np.frombuffer(text.ljust((len(text) // 8 + 1) * 8), "<u8")
    ends = np.empty_like(words)
    for start in range(0, len(words), SLICE_WORDS):
        spaces = _spaces(words[start:start + SLICE_WORDS + 1])
        own = spaces[:SLICE_WORDS]
        following = np.append(spaces[1:], HIGH)[:len(own)]
        ends[start:start + SLICE_WORDS] = ~own & HIGH & ((own >> np.uint64(8)) | (following << np.uint64(56)))
    if text and text[-1] in b" \t\n\v\f\r":
        ends[(len(text) - 1) // 8] |= np.uint64(0x80 << (len(text) - 1) % 8 * 8)
    return words, ends


def characters_before(words: np.ndarray, ends: np.ndarray, totals: np.ndarray, units: int) -> int:
    """How many characters the first ``units`` units have."""
    if not units:
        return 0
    at = int(np.searchsorted(totals, units))
    left = np.uint64(units - (int(totals[at - 1]) if at else 0))
    with np.errstate(over="ignore"):
        # Each byte of the product holds the number of ends up to that byte; those below the wanted number come before it.
        counts = (ends[at] >> np.uint64(7)) * ONES
        place = 8 - int(np.bitwise_count(((counts | HIGH) - left * ONES) & HIGH))
    continued = 0
    for start in range(0, at + 1, SLICE_WORDS):
        part = words[start:min(start + SLICE_WORDS, at + 1)]
        marks = part & ~(part << np.uint64(1)) & HIGH
        if start + SLICE_WORDS > at:
            marks[-1] &= np.uint64((1 << (place + 1) * 8) - 1)
        continued += int(np.bitwise_count(marks).sum())
    return at * 8 + place + 1 - continued


def _cuts(texts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Task function: the units of each text, and its characters before two places drawn by the other columns."""
    for text, one, other in texts:
        found = []
        for row, a, b in zip(text.cast(pa.large_binary()), one.to_pylist(), other.to_pylist(), strict=True):
            words, ends = unit_ends(row.as_py() or b"")
            totals = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
            n = int(totals[-1])
            first, second = sorted((a % (n + 1), b % (n + 1)))
            found.append((n, characters_before(words, ends, totals, first), characters_before(words, ends, totals, second)))
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "first", "second"])


def fill_in_middle(text: Column | str, key: Column | str, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> Column:
    """Rearrange a text: a struct of ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``rate`` percent of the texts, drawn by a hash of ``seed`` and ``key``, are rearranged: of these ``spm_rate`` percent
    as suffix, prefix, middle (``spm``) and the others as prefix, suffix, middle (``psm``), each part after its mark.
    The rest, empty texts and texts that hold a mark stay as they are (``plain``), with null for the lengths. A null
    text counts as empty and a null key as an empty key. Texts of any length are cut without reading them to rows.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    key = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draws[2] % 100 >= rate), "plain")
            .when(draws[3] % 100 < spm_rate, "spm").otherwise("psm"))

    def arranged(row: Column) -> Column:
        whole, first, second = row["text"], row["cuts"]["first"].cast("int"), row["cuts"]["second"].cast("int")
        prefix, middle = F.substring(whole, F.lit(1), first), F.substring(whole, first + 1, second - first)
        suffix = F.substring(whole, second + 1, F.length(whole))
        moved = row["form"] != "plain"
        output = (F.when(row["form"] == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
                  .when(row["form"] == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).otherwise(whole))
        return F.struct(row["cuts"]["n"].alias("n"), row["form"].alias("form"), F.when(moved, row["cuts"]["first"]).alias("prefix_chars"),
                        F.when(moved, row["cuts"]["second"] - row["cuts"]["first"]).alias("middle_chars"), output.alias("output"))

    cuts = F.arrow_udf(_cuts, "n long, first long, second long")
    cut = F.struct(text.alias("text"), form.alias("form"), cuts(text, draws[0], draws[1]).alias("cuts"))
    return F.transform(F.array(cut), arranged)[0]


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
