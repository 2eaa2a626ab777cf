"""The stages from documents to tokens, on small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline

# Some columns are named like those that the stages work with.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, size long, times int, kept string, quality string"
LABELS = "doc_id long, quality int, toxic int"
EXTRA = ("row", "key", 7, 8, "kept", "quality")


def _row(doc_id, text, source="a"):
    return doc_id, text, "en", source, len(text or ""), *EXTRA


def _text(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture
def stage(spark):
    """Run one stage on made-up rows and return what it keeps."""
    def run(function, rows, tables_dir=""):
        docs = spark.createDataFrame(rows, SCHEMA)
        kept = function(spark, docs, tables_dir)
        assert kept.columns == docs.columns
        return kept.collect()
    return run


def _save(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_exact_copies_leave_one_row(stage):
    rows = [_row(1, "a b"), _row(1, "a b"), _row(2, "ab"), _row(3, "c"), _row(3, "a  b"), _row(4, None), _row(5, ""), _row(None, "d"), _row(None, "d")]
    kept = stage(corpus_pipeline.drop_exact_copies, rows)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "d"), (3, "a  b"), (3, "c"), (4, "")]
    assert all(tuple(r)[5:] == EXTRA for r in kept)


def test_near_copies_leave_one_document(stage):
    text = _text(1, 200)
    rows = [_row(7, text), _row(5, text + " end"), _row(6, _text(2)), _row(8, None), _row(9, ""), _row(None, _text(3))]
    assert {r.doc_id for r in stage(corpus_pipeline.drop_near_copies, rows)} == {5, 6, 8, 9, None}


def test_mix_repeats_whole_documents(stage):
    rows = [_row(i, _text(i), "ab"[i % 2]) for i in range(300)] + [_row(900, None), _row(901, " ")] + [_row(None, _text(5), None)] * 2
    kept = stage(corpus_pipeline.mix_sources, rows)
    counts = {i: sum(r.doc_id == i for r in kept) for i in range(300)}
    # Source b may take twice its words by weight or less, a the rest of 150%; both stay within their limits.
    assert max(counts.values()) <= 2 and sum(counts.values()) == pytest.approx(450, rel=0.1)
    assert sum(r.doc_id == 900 for r in kept) == sum(r.doc_id == 901 for r in kept) == 1


def test_mix_takes_parts_of_long_documents(stage):
    # Source b gets 2/7 of 150% of all words, which is about 1.4 times its only document.
    texts = {1: " \n" + _text(1, 40_000).replace(" ", "\n ", 50) + " ", 2: _text(2, 30_000), 3: _text(3, 30_000)}
    kept = stage(corpus_pipeline.mix_sources, [_row(1, texts[1], "b"), _row(2, texts[2]), _row(3, texts[3]), _row(3, texts[2] + " x")])
    total = sum(len(r.text.split()) for r in kept)
    found = sum(len(r.text.split()) for r in kept if r.source == "b")
    assert total == pytest.approx(1.5 * 130_001, abs=2) and found == pytest.approx(1.5 * 130_001 * 2 / 7, abs=2)
    assert all(any(r.text in text for text in (texts[r.doc_id], texts[2] + " x")) and tuple(r)[5:] == EXTRA for r in kept)


def test_whole_run(spark, tmp_path):
    good, junk = [_row(i, _text(i)) for i in range(60)], [_row(i, "$$ ## 11 " * 30) for i in range(60, 90)]
    odd = [_row(100, None), _row(101, ""), _row(102, good[4][1]), _row(102, good[4][1])]
    folder = _save(spark, tmp_path, good + junk + odd, [(i, int(i < 60), 0) for i in range(0, 90, 2)] + [(3, None, None), (None, 1, 0)])
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert all(r.intact and r.n_tokens == len(r.ids) for r in tokens)
    ids = {r.doc_id for r in tokens}
    assert not ids & {*range(60, 90), 102} and len(ids & set(range(60))) > 50


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _save(spark, tmp_path, [], [])).count() == 0


def test_documents_without_labels_stay(spark, tmp_path, stage):
    rows = [_row(1, "a"), _row(2, None)]
    assert len(stage(corpus_pipeline.keep_good_documents, rows, _save(spark, tmp_path, rows, []))) == 2
