"""Document fingerprints: a homomorphic multiset hash of paragraphs.

Every paragraph is hashed to a wide vector of zeros and ones, and a document's
fingerprint is the sum of its paragraphs' vectors modulo 2^30, with the number of
paragraphs beside it. Order does not matter, equal texts have equal fingerprints,
and adding or removing a paragraph adds or subtracts its vector. Read as +1 and -1,
the vectors of different paragraphs are almost at right angles, so the angle between
two fingerprints tells how much two documents share.

Two 30-bit sums are packed into one bigint, with a spare bit above each that takes
the carry and is cleared, so one addition works on both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_END = "\n|(?<=[.!?]) "
"""Paragraphs end at a line break or after a sentence, so that texts of one line have parts as well."""
LONG_PART, WORD_END = 200, "(?<= )|(?<=[\\u3040-\\u9FFF\\uAC00-\\uD7AF])"
"""Parts of more characters than this are cut further, after about one word in 16, chosen by its hash."""
BITS = 30
SHIFT = BITS + 1
ONES = 1 | 1 << SHIFT
SUMS = ONES * (2**BITS - 1)
STEPS = SHIFT
SEEDS = (1, 2)


def paragraphs_of(text: Column) -> Column:
    """The parts of a text that are hashed. Where they end depends on the text around each place alone."""
    def cut(part: Column) -> Column:
        words = F.transform(F.split(part, WORD_END), lambda word: F.when(F.xxhash64(word) % 16 == 0, F.concat(word, F.lit("\n"))).otherwise(word))
        return F.split(F.array_join(words, ""), "\n")

    parts = F.split(text, PARAGRAPH_END)
    return F.when(F.length(text) <= LONG_PART, parts).otherwise(
        F.flatten(F.transform(parts, lambda part: F.when(F.length(part) <= LONG_PART, F.array(part)).otherwise(cut(part)))))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text as an array of bigint: the number of paragraphs, then the packed sums.

    A null text counts as empty, which is one empty paragraph.
    """
    text = F.col(text) if isinstance(text, str) else text
    paragraphs = paragraphs_of(F.coalesce(text, F.lit("")))

    def sums(hashes: Column) -> Column:
        return F.transform(
            F.array(*[F.lit(i) for i in range(STEPS)]),
            lambda i: F.aggregate(hashes, F.lit(0).cast("bigint"), lambda total, h: (
                total + F.call_function("shiftright", h, i).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(SUMS))))

    def hashes_of(parts: Column, seed: int) -> Column:
        return F.transform(parts, lambda paragraph: F.xxhash64(F.lit(seed), paragraph))

    # Binding an array to a lambda's argument keeps it from being computed anew for every sum.
    def all_sums(parts: Column) -> Column:
        hashed = [hashes_of(parts, seed) for seed in SEEDS]
        vectors = F.transform(F.array(*hashed), sums)
        return F.concat(F.array(F.size(parts).cast("bigint")), F.flatten(vectors))

    return F.transform(F.array(paragraphs), all_sums)[0]


def _sums(fp: Column) -> Column:
    return F.slice(fp, 2, STEPS * len(SEEDS))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.concat(F.array(a[0] + b[0]), F.zip_with(
        _sums(a), _sums(b),
        lambda x, y: (x + y).bitwiseAND(F.lit(SUMS))))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint that is left when the paragraphs of ``b`` are taken out of ``a``, which holds them."""
    spare = ONES << BITS
    return F.concat(F.array(a[0] - b[0]), F.zip_with(
        _sums(a), _sums(b),
        lambda x, y: (x + F.lit(spare) - y).bitwiseAND(F.lit(SUMS))))


def as_text(fp: Column) -> Column:
    """A fingerprint in lowercase hexadecimal digits, 16 for each number."""
    return F.lower(F.array_join(F.transform(fp, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How much two documents share, from 0 to 1: the cosine of their fingerprints, not below 0.

    It estimates the shared part of the paragraphs with an error of about 0.09, and is 1 for equal fingerprints.
    """
    low = F.lit(2**BITS - 1)

    def dot(x: Column, y: Column) -> Column:
        def product(u: Column, v: Column) -> Column:
            def at(bits: int) -> Column:
                return ((2 * F.shiftright(u, bits).bitwiseAND(low) - x[0]).cast("double")
                        * (2 * F.shiftright(v, bits).bitwiseAND(low) - y[0]).cast("double"))
            return at(0) + at(SHIFT)
        return F.aggregate(F.zip_with(_sums(x), _sums(y), product),
                           F.lit(0.0), lambda total, p: total + p)

    size = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    cosine = F.when(size > 0, dot(a, b) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
