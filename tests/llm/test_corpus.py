"""Corpus jobs on small made-up tables, against brute force, round trips and counts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

import corpus_pipeline
from logweave.llm import (jobs, language_id, language_model, licenses, mixing, near_vectors, ngram_join, packing,
                          sharding, top_products, warc)
from logweave.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, id string"


def words(rng, n):
    return [rng.choice("the a of cat dog sat ran on by mat hat log tree sun".split()) + str(rng.randint(0, 40))
            for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, exact copies, a shared passage, and odd ones."""
    rng = random.Random(4)
    base, passage, found = words(rng, 60), words(rng, 30), []
    for _ in range(12):
        copy = list(base)
        copy[rng.randrange(60)] = "changed"
        found.append(" ".join(copy))
    found += [" ".join(words(rng, 40) + passage + words(rng, 40)) for _ in range(12)]
    found += [" ".join(base).upper()] * 3 + [None, "", " \n\t", "one", "One", "a b c", "x" * 5000, " ".join(words(rng, 9000))]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, [None, "", "b", "a"][i % 4], "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def split(text):
    return re.findall("[^ \t-\r]+", (text or "").lower())


def test_similar_documents_equal_brute_force(docs, texts):
    def shingles(w):
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(split(t)) for t in texts]
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    got = sorted(ngram_join.similar_documents(docs).collect())
    assert [tuple(r) for r in got] == [(i, len(s), p) for i, (s, p) in enumerate(zip(sets, part))]
    assert sorted(r.doc_id for r in ngram_join.one_of_each(docs).collect()) == sorted(set(part))
    twice = ngram_join.one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in twice.collect()) == sorted(set(part))


def test_language_is_predicted_from_letters_alone(spark):
    rng = random.Random(2)
    sound = {"xx": ["ba", "be", "bo", "du", "da"], "yy": ["ki", "ku", "re", "ro", "ra"]}
    text = lambda lang, n: " ".join("".join(rng.choices(sound[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 40), lang, None, "") for i, lang in enumerate(["xx", "yy"] * 30)]
    model = language_id.learn_languages(spark.createDataFrame(rows, DOCS))
    asked = [(i, text(lang, 12), None, None, lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    odd = [(90, None, "xx", None, "und"), (91, "", None, None, "und"), (92, "12 !?", None, None, "und")]
    got = language_id.identify_languages(spark.createDataFrame(asked + odd, DOCS), model).collect()
    assert all(r.lang_pred == r.id and 0 <= r.score <= 1 for r in got)
    nothing = language_id.learn_languages(spark.createDataFrame([], DOCS))
    assert {r.lang_pred for r in language_id.identify_languages(spark.createDataFrame(asked, DOCS), nothing).collect()} == {"und"}


def test_languages_of_any_script_are_told_apart(spark):
    rng = random.Random(3)
    letters = {"many": [*map(chr, [*range(97, 123), *range(0x430, 0x450), *range(0x3b1, 0x3ca)])],
               "one": [*map(chr, range(0x4e00, 0x4e28))], "two": [*map(chr, range(0x5200, 0x5228))]}
    text = lambda lang, n: "".join(rng.choices(letters[lang], k=n))
    rows = [(i, text(lang, 900 if lang == "many" else 60), lang, None, "") for i, lang in enumerate([*letters] * 20)]
    model = language_id.learn_languages(spark.createDataFrame(rows, DOCS))
    assert all(model.predict([text(lang, 30)])[0] == [lang] for lang in [*letters] * 10)


def test_small_and_empty_labels_leave_other_languages_alone(spark):
    rng = random.Random(2)
    sound = {"xx": ["ba", "be", "bo", "du", "da"], "yy": ["ki", "ku", "re", "ro", "ra"]}
    text = lambda lang, n: " ".join("".join(rng.choices(sound[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 40), lang, None, "") for i, lang in enumerate(["xx", "yy"] * 30)]
    rows += [(90, "baki duro", "a-tiny", None, ""), (91, "", "a-none", None, ""), (92, "a", "a-letter", None, "")]
    model = language_id.learn_languages(spark.createDataFrame(rows, DOCS))
    assert model.languages == ["a-letter", "a-tiny", "xx", "yy"]
    assert all(model.predict([text(lang, 12)])[0] == [lang] for lang in ["xx", "yy"] * 20)


def test_base_scores_equal_counting(docs, texts):
    held = F.col("doc_id") % 5 == 1
    got = {r.doc_id: r for r in language_model.score_texts(docs, held).collect()}
    tokens = [[*split(t), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_invented_words_are_never_likelier_than_words_seen_once(spark):
    rng = random.Random(6)
    once = [f"once{i}" for i in range(400)]
    made_up = [" ".join(words(rng, 60) + once[10 * i:10 * i + 10]) for i in range(40)]
    pairs = [(f"the cat {w}", f"the cat new{w[4:]}") for w in once[::20]]
    rows = [(i, t, None, None, None) for i, t in enumerate([*made_up, *(t for p in pairs for t in p)])]
    got = {r.doc_id: r.score for r in language_model.score_texts(
        spark.createDataFrame(rows, DOCS), F.col("doc_id") >= len(made_up)).collect()}
    seen, new = (np.mean([got[i] for i in range(len(made_up) + k, len(rows), 2)]) for k in (0, 1))
    assert new < seen


def test_texts_are_kept_as_one_unit_a_token():
    texts = pa.array(["a b a", None, "c"])
    found, at = language_model.tokens(texts)
    values, n = np.unique(found, return_counts=True)
    none = np.zeros(language_model.ENDINGS, np.int64)
    known = language_model.Vocabulary(values, n, np.arange(len(values)), none, none, none, len(found), len(values))
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array([False] * 3), texts], ["id", "held_out", "text"])
    row, = language_model._looked_up(SimpleNamespace(value=known))([batch])
    units, begins = language_model._units(row.column("units"))
    assert begins.tolist() == at.tolist() and (values[units] == found).all()
    units, begins = language_model._units(row.column("units").slice(1))
    assert begins.tolist() == [0, 1, 3] and (values[units] == found[at[1]:]).all()


def test_shingles_with_the_same_holders_are_followed_once(spark):
    held = [(s, i, i) for s in (1, 2) for i in (5, 6)] + [(3, 5, 5)] + [(4, i, i) for i in (5, 6, 7)] + [(8, 5, 5), (8, 9, 5)]
    got = ngram_join._spanning(spark.createDataFrame(held, "shingle long, id long, part long"))
    assert sorted(map(tuple, got.collect())) == [(1, 5), (4, 5)]


def test_folded_marks_are_those_of_the_smaller_size():
    s = np.unique(np.random.default_rng(3).integers(0, 2**63, 5000).astype(np.uint64))
    assert (ngram_join._folded(ngram_join._marks(s, 8192), 16) == ngram_join._marks(s, 1024)).all()


def test_long_texts_of_different_lengths_are_found_similar(spark):
    rng = random.Random(9)
    text = [f"w{rng.randrange(10**6)}" for _ in range(2300)]
    rows = [(1, " ".join(text)), (2, " ".join(text[:1900])), (3, " ".join(text[:1700])), (4, " ".join(text[::-1]))]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    # 1,696 of 1,896 shingles link 3 to 2, and 1,896 of 2,296 link 2 to 1.
    assert {r.doc_id: r.component_id for r in got.collect()} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_the_model_learns_which_words_go_together():
    rng = np.random.default_rng(8)
    units = (rng.integers(0, 25, (400, 100)) + 25 * (np.arange(400) % 2)[:, None]).ravel()
    noise = np.bincount(units, minlength=language_model._UNITS) + 1.0
    model, at = language_model.LogBilinear(noise / noise.sum()), np.arange(0, len(units) + 1, 100)
    squares = np.full_like(model.flat, 1e-4)
    for _ in range(20):
        model.train(units[:-4000], at[:-40], squares, rng)
    assert model.log_probabilities(units[-4000:], at[:41]).mean() > np.log(1 / 50) + 0.4


def test_model_probabilities_sum_to_one():
    model = language_model.LogBilinear(np.full(language_model._UNITS, 1 / language_model._UNITS))
    every = np.arange(language_model._UNITS)
    pairs = np.stack([np.full_like(every, 3), every], axis=1).ravel()
    found = model.log_probabilities(pairs, np.arange(0, len(pairs) + 1, 2))[1::2]
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-4)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(80, 8))
    rows[10:30] = rows[10] + rng.normal(0, 0.12, (20, 8))
    rows[30:40] = rows[30]
    found = [(i, r.tolist()) for i, r in enumerate(rows)]
    found += [(80, None), (81, [0.0] * 8), (82, [1.0] * 7 + [None]), (83, [float("nan")] * 8), (84, [1.0, 2.0]), (85, [])]
    return rows, spark.createDataFrame(found, "vec_id long, embedding array<double>")


def test_linked_vectors_equal_brute_force(vectors):
    rows, table = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    part = list(range(80))
    for a, b in zip(*np.nonzero(near)):
        part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    got = sorted(map(tuple, near_vectors.linked_vectors(table).collect()))
    want = [(i, int(near[i].sum()) - 1, p, i == p) for i, p in enumerate(part)]
    assert got == want + [(i, 0, i, True) for i in range(80, 86)]


def test_linked_vectors_are_written_once_however_many_tiles_meet(vectors, spark):
    """Vectors are packed once, whatever number of tiles each of them meets."""
    _, table = vectors
    root = f"{checkpoint_root(spark)}/logweave-work".removeprefix("file:")
    whole = near_vectors.linked_vectors(table).collect()
    before = set(os.listdir(root))
    assert sorted(near_vectors.linked_vectors(table, tile=4).collect()) == sorted(whole)
    tiles, = (f for f in set(os.listdir(root)) - before if f.startswith("vector-tiles"))
    held = spark.read.parquet(f"{root}/{tiles}").select("tile", F.inline("members")).collect()
    assert len({r.tile for r in held}) > 10
    assert len(held) == len({r.key for r in held})


def test_top_products_equal_brute_force(vectors):
    rows, table = vectors
    whole = np.floor(256 * rows).astype(int)
    want = []
    for q in range(0, 80, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(80) if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    got = top_products.top_products(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == want + []


def test_archives_return_every_page(spark, tmp_path):
    rng = random.Random(5)
    long = "".join(rng.choices("é€a<b>\r\n ", k=60_000))
    pages = [(1, "u", long), (2, None, long), (3, "u v", "short"), (4, "", "short"), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n" * 90),
             (7, "u", "WARC/1.1\r\n\r\n" * 90), (8, "u", "x"), (8, "u", "x"), (None, "u", "y")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc")
    got = warc.read_warc(spark, f"{tmp_path}/warc").collect()
    assert all(r.complete for r in got)
    assert sorted((r.payload_bytes, r.payload_digest) for r in got) == sorted(
        (len(p), hashlib.sha1(p).hexdigest()) for p in ((html or "").encode() for _, _, html in pages))
    assert sorted((r.id, r.refers) for r in got if r.type == "revisit") == [
        ("urn:page:1", "urn:page:2"), ("urn:page:6", "urn:page:7")]
    assert {bytes(r.payload) for r in got if r.id == "urn:page:2"} == {long.encode()}


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(6)
    lengths = [rng.choice([1, 3, 50, 400, 624, 1000, 1024]) for _ in range(400)]
    cut = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    found = defaultdict(list)
    for r in packing.pack(cut).collect():
        found[r.sequence_id].append((r.offset, r.length))
    assert sum(len(x) for x in found.values()) == len(lengths)
    for places in found.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(found) <= 1.05 * sum(lengths) / 1024 + 1
    assert packing.pack(cut.limit(0)).isEmpty()


def test_sequences_hold_the_tokens_of_all_documents(spark, docs, texts, tmp_path, monkeypatch):
    vocabulary = {w: k for k, w in enumerate(["?", *sorted({w for t in texts for w in split(t)})], 3)}
    coder = Tokenizer(WordLevel(vocabulary, unk_token="?"))
    coder.pre_tokenizer = WhitespaceSplit()
    coder.save(f"{tmp_path}/byte_bpe_50k.json")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    found, ids = corpus_pipeline.packed(spark, docs, "").collect(), defaultdict(list)
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        ids[r.doc_id] += r.ids
    assert ids == {i: [*coder.encode(t or "").ids, 2] for i, t in enumerate(texts)}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((r.doc_id, r.piece, r.length, r.ids_crc32) for r in jobs.packed_sequences(spark, str(tmp_path)).collect()) == sorted(
        (r.doc_id, r.piece, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in found)


def test_a_mix_meets_its_targets(docs, texts):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(texts) and all(0 <= r.copies <= 3 for r in got)
    assert [r.size for r in sorted(got, key=lambda r: r.doc_id)] == [len(split(t)) for t in texts]
    by = defaultdict(list)
    for r in got:
        by[r.source].append(r)
    assert sum(rows[0].target for rows in by.values()) == pytest.approx(sum(r.size for r in got))
    for rows in by.values():
        taken = sum(r.copies * r.size for r in rows)
        left_out = [r.size for r in rows if r.copies * r.size < rows[0].target // max(1, rows[0].source_size) * r.size + r.size]
        assert rows[0].target - max(left_out, default=0) <= taken <= rows[0].target + 1e-6
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_short_documents_fill_what_a_long_one_leaves(spark):
    rows = [(0, "w " * 1000, None, "a", "")] + [(i, "w " * (1000 if i < 4 else 1), None, "b", "") for i in range(1, 1504)]
    long_first = F.when(F.length("text") > 9, F.lit(1e9)).otherwise(F.lit(1.0))
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS), quality=long_first).filter("source = 'b'").collect()
    assert sum(r.copies * r.size for r in got) == got[0].target == 2500


def test_shards_are_equal_gapless_and_whole(spark):
    rows = spark.range(1003).select("id", F.lit("x").alias("shard")).union(spark.range(5).select("id", F.lit("x")))
    got = sharding.shuffled_shards(rows, ["id"], 7, seed=2).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} == {144} and len(slots) == 7
    assert all(sorted(s) == list(range(144)) for s in slots.values())
    assert Counter(r.id for r in got) == Counter([*range(1003), *range(5)])


def test_whole_documents_are_sharded(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_shards(spark, str(tmp_path))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("crc32(") < plan.index("Window ["), "checksums are of texts that went through the shuffle"
    assert {r.doc_id: r.text_crc32 for r in found.collect()} == {
        i: zlib.crc32((t or "").encode()) for i, t in enumerate(texts)}


def test_hypergeometric_draws_have_the_right_mean():
    rng = np.random.default_rng(0)
    drawn = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert np.mean(drawn) == pytest.approx(6, abs=0.15)
    assert np.var(drawn) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_licence_notices_are_found_where_they_stand(spark):
    notice = "Released under the MIT License."
    rows = [(1, f"première ligne\n{notice}\nmore text"), (2, None), (3, ""), (4, "a license to sing, the usual way"),
            (5, licenses.TEMPLATES[-1][1].replace(", ", ",\n").upper()), (1, notice)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert {i: r.license for i, r in got.items()} == {1: "MIT", 5: "MIT"}
    assert got[5].score > 0.95
