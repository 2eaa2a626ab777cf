"""The dataset manifest and fill-in-the-middle examples against plain Python versions, on made-up rows with odd ones."""

import hashlib
import random
import re

import numpy as np
import pytest

from traywise.llm import fill_in_middle, merkle_manifest

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "id long, part string, text string, row string, place long, digest string"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("piece_levels", [1, 4])
def test_manifest(spark, monkeypatch, piece_levels):
    monkeypatch.setattr(merkle_manifest, "PIECE_LEVELS", piece_levels)
    # One group holds most rows, some have one row, one has no name, one has an empty name; the last columns clash with inner names.
    parts = ["big"] * 600 + [None] * 9 + [""] * 8 + ["é", "z"] + [f"p{i}" for i in range(12)]
    rows = [(i * 3, part, f"t{i}", "row", 1, _sha(str(i))) for i, part in enumerate(parts)]
    table = spark.createDataFrame([(*r, _sha("new") if r[0] % 2 else r[5]) for r in rows], SCHEMA + ", other string").repartition(5)
    found = {r.id: r for r in merkle_manifest.build_manifest(table, "part", "id", "digest", "other").collect()}
    assert len(found) == len(rows)
    names = sorted(set(parts), key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: _levels([r[5] for r in rows if r[1] == name]) for name in names}
    upper = _levels([trees[name][-1][0] for name in names])
    seen = dict.fromkeys(names, 0)
    for row in rows:
        digest, proof = _sha("new") if row[0] % 2 else row[5], []
        for levels, place in ((trees[row[1]], seen[row[1]]), (upper, names.index(row[1]))):
            for level in levels[:-1]:
                first = place - place % 8
                proof += level[first:place] + level[place + 1:first + 8]
                digest = _sha(*level[first:place], digest, *level[place + 1:first + 8])
                place //= 8
        seen[row[1]] += 1
        got = found[row[0]]
        assert (got.text, got.row, got.subroot, got.root) == (row[2], "row", trees[row[1]][-1][0], upper[-1][0])
        assert (got.proof_sha256, got.folded_root) == (_sha(*proof), digest)
        assert (got.folded_root == got.root) == (row[0] % 2 == 0)


def test_manifest_of_few_or_no_rows(spark):
    digest = _sha("a")
    table = spark.createDataFrame([(None, None, digest)], "id long, part string, digest string")
    only = merkle_manifest.build_manifest(table, "part", "id").first()
    assert only.root == only.subroot == only.folded_root == digest and only.proof_sha256 == _sha("")
    assert merkle_manifest.build_manifest(table.filter("false"), "part", "id").count() == 0
    # Repeated rows are nodes of their own.
    twice = merkle_manifest.build_manifest(table.union(table), "part", "id").collect()
    assert [r.root for r in twice] == [_sha(digest, digest)] * 2


def test_row_digest(spark):
    table = spark.createDataFrame([(1, "é:", None, "")], "a int, b string, c string, d string")
    assert table.select(merkle_manifest.row_digest(["a", "b", "c", "d"])).first()[0] == _sha("1:1", "3:é:", "-", "0:")


@pytest.mark.parametrize("slice_words", [2, 1 << 15])
def test_units(monkeypatch, slice_words):
    monkeypatch.setattr(fill_in_middle, "SLICE_WORDS", slice_words)
    rng = random.Random(4)
    for _ in range(400):
        text = "".join(rng.choices("ab! \t\n\x0b\x0e\x08é漢😀\xa0\x85\x7f", k=rng.randint(0, 50)))
        words, ends = fill_in_middle.unit_ends(text.encode())
        totals, units = np.cumsum(np.bitwise_count(ends), dtype=np.int64), UNIT.findall(text)
        assert totals[-1] == len(units)
        for count in range(len(units) + 1):
            assert fill_in_middle.characters_before(words, ends, totals, count) == len("".join(units[:count]))


def test_fill_in_middle(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "has <P> in it", "a<S", "S>b", "x" * 99, " é" * 40_000]
    texts += [" ".join(rng.choices(["the", "é漢", "a\n", "<", "<S", "P>"], k=rng.randint(1, 30))) for _ in range(200)]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id long, text string, cuts string").repartition(3)
    made = table.select("id", fill_in_middle.fill_in_middle("text", "id", rate=90).alias("m")).select("id", "m.*")
    rows = made.withColumn("back", fill_in_middle.restore("output", "form")).collect()
    forms = {form: sum(r.form == form for r in rows) for form in ("plain", "psm", "spm")}
    assert len(rows) == len(texts) and forms["spm"] > forms["psm"] > 0 and forms["plain"] > 5
    for row in rows:
        text = texts[row.id] or ""
        assert row.back == text and row.n == len(UNIT.findall(text))
        if row.form == "plain":
            assert row.output == text and row.prefix_chars is row.middle_chars is None
            continue
        first, second = row.prefix_chars, row.prefix_chars + row.middle_chars
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        assert row.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert {first, second} <= {0, *(unit.end() for unit in UNIT.finditer(text))}
    assert made.filter("false").count() == 0
