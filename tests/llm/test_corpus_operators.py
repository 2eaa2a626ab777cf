"""The corpus operators against plain Python versions, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from traywise.llm import (byte_bpe, exact_dedup, fingerprints, jaccard_join, language_id, line_quality, linking, mixing, near_dedup,
                          repeated_passages, sharding, tables, token_counts)
from traywise.llm.arrow_text import even_slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, block string"
SPACE = re.compile("[\x20\x09-\x0D]")


def _words(rng, count):
    return " ".join("".join(rng.choice(["the", "ing", "ou", "é", "sch", "漢", "a"]) for _ in range(rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: nulls, empty and blank texts, copies, near copies, a long text and one without spaces.
    rng = random.Random(5)
    base = [_words(rng, rng.choice([1, 3, 40, 120])) for _ in range(30)]
    shared = _words(rng, 40)
    texts = [None, "", " \t\n", *base, *base[:6], base[0].replace(" ", "\n"), base[1] + " \x0b"]
    texts += [base[2] + " " + shared, shared + "\n" + base[3], shared, _words(rng, 9000), "ab" * 900, "x" * 250]
    for text in [t for t in base if len(t.split()) >= 40][:8]:
        words = text.split()
        words[5] = "changed"
        texts.append(" ".join(words))
    return [(i * 7 + 3, t, None if i % 9 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", 0, "extra", "extra")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    found = {r["doc_id"]: r for r in df.collect()}
    return found


@pytest.mark.parametrize(("block_chars", "hash_bits"), [(8192, 56), (16, 56), (16, 4)])
def test_exact_copies(docs, rows, block_chars, hash_bits):
    plain = {r[0]: SPACE.sub("", r[1] or "") for r in rows}
    found = _by_id(exact_dedup.find_copies(docs, block_chars=block_chars, hash_bits=hash_bits))
    for doc_id, text, *_ in rows:
        group = [(-len(r[1] or ""), r[0]) for r in rows if plain[r[0]] == plain[doc_id]]
        got = found[doc_id]
        assert (got.keep_id, got.group_size, got.kept) == (min(group)[1], len(group), min(group)[1] == doc_id)
        assert got.text_sha256 == hashlib.sha256(plain[doc_id].encode()).hexdigest()


def test_repeated_rows_count_as_copies(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.find_copies(docs).select("doc_id", "keep_id", "group_size").collect())) == [(1, 1, 3)] * 2 + [(2, 1, 3)]


def _component_ids(rows, size, percent):
    sets, parent = {}, {r[0]: r[0] for r in rows}
    for doc_id, text, *_ in rows:
        words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()

    def root(a):
        return a if parent[a] == a else root(parent[a])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_DOCS", 2)
    monkeypatch.setattr(linking, "GROUP_DOCS", 3)


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(docs, rows, size, small_groups):
    found = _by_id(near_dedup.find_near_copies(docs, shingle_words=size))
    assert {d: (r.n_shingles, r.component_id) for d, r in found.items()} == _component_ids(rows, size, 80)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 60)])
def test_similar_documents(docs, rows, size, percent, small_groups):
    found = _by_id(jaccard_join.join_similar(docs, shingle_words=size, percent=percent))
    assert {d: (r.n_shingles, r.component_id) for d, r in found.items()} == _component_ids(rows, size, percent)


def test_similar_documents_in_crowds(spark, small_groups):
    # Made-up texts: variants of a few bases, some near the limit of 80%, and pages that share half of their words only.
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(3)]
    rows = [(i, " ".join(w if rng.random() > 0.001 * (i % 60) else f"n{rng.randrange(40)}" for w in bases[i % 3])) for i in range(240)]
    rows += [(300 + i, " ".join([*bases[0][:30], *(f"p{i}_{j}" for j in range(30))])) for i in range(60)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a b")], "doc_id long, text string")
    expected = _component_ids(rows, 2, 80)
    for operator in (jaccard_join.join_similar, near_dedup.find_near_copies):
        found = _by_id(operator(docs, shingle_words=2, percent=80))
        assert {d: (r.n_shingles, r.component_id) for d, r in found.items() if d is not None} == expected


def test_long_texts_have_the_same_shingles(monkeypatch):
    rng = random.Random(9)
    texts = pa.array([None, "", " ", _words(rng, 3), _words(rng, 500), "x" * 90, _words(rng, 80)])
    whole = [s.tolist() for s in linking.shingle_sets(texts, 4)]
    monkeypatch.setattr(linking, "SLICE_CHARS", 10)
    assert [s.tolist() for s in linking.shingle_sets(texts, 4)] == whole and [len(s) > 0 for s in whole] == [False] * 3 + [True] * 4


def test_near_copies_linked_only_through_others(spark):
    # Each made-up text differs from the next by a few words, so the ends are linked only through the middle.
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(["new" + str(j) if j < 4 * i else w for j, w in enumerate(words)])) for i in range(6)]
    found = _by_id(near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2))
    assert {r.component_id for r in found.values()} == {0}


@pytest.mark.parametrize("crowd", [10_000, 0])
def test_repeated_passages(docs, rows, crowd, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 1 << 12)
    seen, found = set(), _by_id(repeated_passages.cut_repeats(docs))
    for doc_id, text, *_ in sorted(rows):
        data, cut = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                cut.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        got = found[doc_id]
        assert bytes(got.kept) == bytes(b for i, b in enumerate(data) if i not in cut)
        assert (got.n_bytes, got.n_removed, got.n_spans) == (len(data), len(cut), sum(i - 1 not in cut for i in cut))


def test_token_counts(docs, rows):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=model)
    for split_chars in (5, 1 << 16):
        found = _by_id(docs.select("doc_id", token_counts.count_tokens("text", model, split_chars).alias("n")))
        assert {d: r.n for d, r in found.items()} == {r[0]: len(encoder.encode(r[1] or "")) for r in rows}


def test_byte_bpe(docs, rows):
    import tiktoken

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    encoded = docs.select("doc_id", "text", byte_bpe.encode("text", ranks, 50).alias("e")).select("doc_id", "text", "e.*")
    for row in encoded.withColumn("back", byte_bpe.decode("ids", ranks)).collect():
        assert row.back == row.text
        if row.text is not None:
            assert row.ids == encoding.encode_ordinary(row.text)
            assert row.starts == encoding.decode_with_offsets(row.ids)[1]
    found = _by_id(docs.select("doc_id", byte_bpe.round_trip_digests("text", ranks, 50).alias("d")).select("doc_id", "d.*"))
    for doc_id, text, *_ in rows:
        assert found[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        ids = encoding.encode_ordinary(text or "")
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_byte_bpe_splits_every_character_like_tiktoken():
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.WordIds(ranks, byte_bpe.stand_ins())
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 20_000):
        text = "".join(f"a{c}1 " for c in characters[start:start + 20_000])
        assert encoder.encode(text).tolist() == encoding.encode_ordinary(text)


def test_fingerprints(spark):
    texts = spark.createDataFrame([("a\nb c\nd", "d\na\nb c", "a\nb c", "d", "x\ny\nz", None)], "t string, o string, p string, q string, u string, n string")
    fp = {c: fingerprints.fingerprint(c) for c in texts.columns}
    row = texts.select(
        (fp["t"] == fp["o"]).alias("any_order"), (fp["t"] == fingerprints.add(fp["p"], fp["q"])).alias("added"),
        (fingerprints.remove(fp["t"], fp["q"]) == fp["p"]).alias("removed"), (fp["t"] != fp["u"]).alias("different"),
        (fp["n"] == fingerprints.fingerprint(F.lit(""))).alias("null_is_empty"),
        (fingerprints.likeness(fp["t"], fp["p"]) > 0.6).alias("near"), (fingerprints.likeness(fp["t"], fp["u"]) < 0.4).alias("far")).first()
    assert all(row), row


def test_fingerprints_of_texts_without_line_ends(spark):
    # Made-up words; half of each text is the same.
    rng = random.Random(7)
    words = [f"w{rng.randrange(10**6)}" for _ in range(900)]
    pairs = [(" ".join(words[:600]), " ".join(words[300:])), ("".join(map(chr, range(0x4E00, 0x4E00 + 1200))), "".join(map(chr, range(0x4E00 + 600, 0x4E00 + 1800))))]
    prints = spark.createDataFrame(pairs, "a string, b string").select(*(fingerprints.fingerprint(c).alias(c) for c in "ab")).checkpoint()
    assert all(0.3 < r[0] < 0.7 for r in prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())


def test_sharding(docs, rows):
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * 5).withColumn("grown", sharding.rendezvous_shard("doc_id", [1.0] * 6)).collect()
    assert len(placed) == len(rows) and all(r.grown in (r.shard, 5) for r in placed)
    for shard in range(5):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_follow_weights(spark):
    counts = dict(map(tuple, spark.range(40_000).groupBy(sharding.rendezvous_shard("id", [1, 0, 3])).count().collect()))
    assert set(counts) == {0, 2} and counts[2] / counts[0] == pytest.approx(3, rel=0.05)


@pytest.mark.parametrize("block_words", [7, 1024])
def test_mixing(docs, rows, block_words):
    mix = mixing.mix_sources(docs, block_words=block_words, output_shards=4)
    found = _by_id(mix)
    sources = {r[0]: r[3] for r in rows}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        assert found[doc_id].size == len([w for w in SPACE.split(text or "") if w]) and 0 <= found[doc_id].taken <= 2 * found[doc_id].size
    for source in set(sources.values()):
        own = [r for d, r in found.items() if sources[d] == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert found == _by_id(mixing.mix_sources(docs.repartition(5), block_words=block_words, output_shards=4))


def test_packed_blocks(docs, rows):
    blocks = mixing.pack_blocks(docs, block_words=7, output_shards=4).collect()
    words = {r[0]: [w for w in SPACE.split(r[1] or "") if w] for r in rows}
    sources, packed, taken = {r[0]: r[3] for r in rows}, {}, dict.fromkeys(words, 0)
    for piece in blocks:
        assert piece.source == sources[piece.doc_id] and piece.first_word + piece.words <= len(words[piece.doc_id])
        packed.setdefault((piece.output_shard, piece.slot), []).append(piece)
        taken[piece.doc_id] += piece.words
    for pieces in packed.values():
        pieces.sort(key=lambda p: p.block_word)
        ends = [p.block_word + p.words for p in pieces]
        assert [p.block_word for p in pieces] == [0, *ends[:-1]] and ends[-1] <= 7 and len({p.source for p in pieces}) == 1
    for shard in range(4):
        slots = sorted(slot for s, slot in packed if s == shard)
        assert slots and slots == list(range(len(slots)))
    assert taken == {i: r.taken for i, r in _by_id(mixing.mix_sources(docs, block_words=7, output_shards=4)).items()}
    again = mixing.pack_blocks(docs.repartition(5), block_words=7, output_shards=4)
    assert {r[:5] + r[6:] for r in blocks} == {r[:5] + r[6:] for r in again.collect()}
    assert {r[:5] for r in blocks} != {r[:5] for r in mixing.pack_blocks(docs, block_words=7, output_shards=4, seed=1).collect()}


def test_language_id(spark):
    # Made-up words of two languages; every third text is held out of training.
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(8)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id % 3 != 0"), "doc_id", "text", "lang")
    found = _by_id(docs.select("doc_id", language_id.predict("text", model).alias("p")).select("doc_id", "p.*"))
    assert all(found[i].language == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert found[900].language == found[901].language == "und"


def test_rare_languages_are_learned(spark, monkeypatch):
    # Made-up words of three languages; training uses about one row in twenty, and the last two languages have few.
    monkeypatch.setattr(language_id, "TRAIN_ROWS", 100)
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["xo", "qui", "zy"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(8)), lang)
            for i, lang in enumerate(["aa"] * 2000 + ["bb"] * 12 + ["cc"] * 12)]
    docs = spark.createDataFrame([*rows, (5000, "pu pu", "dd")], "doc_id long, text string, lang string")
    model = language_id.train(docs, "doc_id", "text", "lang")
    assert model.languages == ["aa", "bb", "cc", "dd"]
    found = _by_id(docs.select("doc_id", language_id.predict("text", model)["language"].alias("language")))
    assert all(found[i].language == lang for i, _, lang in rows)


def test_line_quality(spark):
    # Made-up documents: good lines are plain words, bad ones carry symbols.
    rng = random.Random(2)
    rows = []
    for i in range(120):
        end = "" if i % 4 else "###"
        rows.append((i, "\n".join(" ".join(rng.choice(["all", "this", "is", "text"]) + end for _ in range(9)) for _ in range(rng.randint(1, 6))), int(i % 4 > 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = line_quality.train(docs.filter("doc_id % 3 != 0"), "doc_id", "text", "quality")
    found = _by_id(docs.select("doc_id", line_quality.quality("text", model).alias("score")))
    assert all((found[i].score >= 0.5) == bool(label) for i, _, label in rows)
    assert found[900].score == found[901].score and 0 <= found[900].score <= 1


def test_empty_tables(empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (exact_dedup.find_copies(empty), near_dedup.find_near_copies(empty), jaccard_join.join_similar(empty), repeated_passages.cut_repeats(empty),
                   mixing.mix_sources(empty), sharding.assign_shards(empty, "doc_id", [1, 1]),
                   empty.select(token_counts.count_tokens("text", model))):
        assert result.count() == 0


def test_models_without_labelled_rows(spark, empty):
    texts = spark.createDataFrame([("some text",), (None,)], "text string")
    languages = language_id.train(empty, "doc_id", "text", "lang")
    assert [tuple(r.p) for r in texts.select(language_id.predict("text", languages).alias("p")).collect()] == [("und", 0.0)] * 2
    lines = line_quality.train(empty, "doc_id", "text", "n_chars")
    assert [r.p for r in texts.select(line_quality.quality("text", lines).alias("p")).collect()] == [0.5] * 2


@pytest.mark.parametrize("values", [["a" * 7, None, "", "b" * 30, "c", "dd"], [], [None], [[1, 2, 3], None, [], [4] * 12, [5]]])
def test_even_slices_hold_every_row_in_order(values):
    slices = list(even_slices(pa.array(values, pa.string() if not values or values == [None] else None), 10))
    assert [row for part in slices for row in part.to_pylist()] == values
    assert all(len(part) <= 1 or sum(len(row or "") for row in part.to_pylist()) < 10 for part in slices)


def test_saved_tables_send_workers_few_rows_at_a_time(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([batch.num_rows], pa.int64())})

    found = tables.saved(spark.range(0, 5000, numPartitions=1).mapInArrow(sizes, "rows long"))
    assert [row.rows for row in found.collect()] == [tables.BATCH_ROWS] * 5
    assert spark.conf.get(setting) == before
