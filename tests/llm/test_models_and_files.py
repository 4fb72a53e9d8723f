"""Classifiers by held-out accuracy, token files by round trip, search by brute force."""

import io
import os
import struct
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm import packing, quality, queries, token_files, top_k, toxicity, training
from eventide.llm.frames import FrameReader, FrameWriter


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: 'grblx' forms mark the toxic ones, symbols the poor ones."""
    draw = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "re") for b in ("na", "so", "ku", "pe", "di")]
    rows = []
    for i in range(1500):
        text = list(draw.choice(words, draw.integers(5, 60)))
        toxic, poor = i % 4 == 0, i % 3 == 0
        if toxic:
            text.insert(int(draw.integers(len(text))), "grblx" + draw.choice(words))
        text = ("### " if poor else " ").join(text)
        rows.append((i, text, ("en", "de", None)[i % 5 % 3], len(text), int(not poor), int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars bigint, quality int, toxic int").cache()


ODD = [(9000, None, None, None), (None, "", "xx", None), (9001, "word " * 120_000, "en", -5), (9001, "\u00e9\x00", "en", 3)]


def _split(labelled):
    docs = labelled.select("doc_id", "text", "lang", "n_chars")
    return docs, labelled.select("doc_id", "quality", "toxic"), F.col("doc_id") % 5 != 0


def _accuracy(scores, labelled, label):
    rows = scores.where("doc_id % 5 = 0").join(labelled.select("doc_id", label), "doc_id").collect()
    return sum((r.score >= 0.5) == (r[label] == 1) for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark, labelled):
    docs, labels, learned = _split(labelled)
    model = toxicity.train_toxicity(docs, labels, learned)
    assert _accuracy(toxicity.score_toxicity(docs, model), labelled, "toxic") > 0.95
    odd = toxicity.score_toxicity(spark.createDataFrame(ODD, docs.schema), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 and r.toxic is not None for r in odd)
    kept = toxicity.drop_toxic(docs.withColumn("score", F.lit("own")), labels)
    assert kept.columns == [*docs.columns, "score"] and 1050 < kept.count() < 1200
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 1500


def test_quality_on_held_out_documents(spark, labelled):
    docs, labels, learned = _split(labelled)
    machine = quality.train_quality(docs, labels, learned)
    assert _accuracy(quality.score_quality(docs, machine), labelled, "quality") > 0.95
    odd = quality.score_quality(spark.createDataFrame(ODD, docs.schema), machine).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


class Attendance:
    """Notes in its only parameter which documents it was given."""

    def __init__(self, size):
        self.seen = np.zeros(size, np.float32)

    def parameters(self):
        return {"seen": self.seen}

    def learn(self, ids, labels, steps, epochs):
        steps.values["seen"][list(ids)] = 1


def test_every_labelled_document_is_learned_from(spark, monkeypatch):
    monkeypatch.setattr(training, "PART_ROWS", 3000)
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    known = training.labelled_documents(docs, labels, "toxic", F.col("doc_id") < 8000)
    assert known.count() == 8000 and known.select("part").distinct().count() == 3
    model = Attendance(9000)
    training.fit_in_parts(model, known, ["doc_id"], (1, 1))
    assert (model.seen[:8000] > 0).all() and not model.seen[8000:].any()


def test_dropping_toxic_documents_uses_all_labels(spark, monkeypatch):
    used = []
    monkeypatch.setattr(toxicity, "fit_in_parts", lambda model, examples, *_: used.append(examples.count()))
    monkeypatch.setattr(toxicity, "language_thresholds", lambda scored: used.append(scored.count()) or {None: 0.5})
    docs = spark.range(7000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"), F.lit("en").alias("lang"))
    toxicity.drop_toxic(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert len(used) == 2 and all(used) and sum(used) == 7000


def test_thresholds_separate_the_scores_of_each_language(spark):
    rows = [("en", int(i >= 20), i / 40) for i in range(40)] + [("de", int(i >= 30), i / 40) for i in range(40)] + [("fr", 1, 0.1)]
    found = toxicity.language_thresholds(spark.createDataFrame(rows, "lang string, label int, score double"))
    assert set(found) == {None, "en", "de"}
    assert found["en"] == pytest.approx(19.5 / 40) and found["de"] == pytest.approx(29.5 / 40)


def test_scores_do_not_depend_on_the_texts_before(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(9000)) for i in range(30)]
    model = toxicity.ToxicityModel(toxicity.ConvolutionalClassifier(), {None: 0.5})
    found = []
    for rows in (list(enumerate(texts)), list(enumerate(texts))[::-1]):
        docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
        found.append(dict(docs.select("doc_id", model.score(spark, "text")).collect()))
    assert found[0] == pytest.approx(found[1], abs=1e-5)


def test_words_and_their_beginnings_are_hashed_as_one_by_one():
    texts = ["Don't STOP_it, na\u00efve \u0130x \u4e2d\u6587\u5b57\u4e2d\u6587\u5b57\u4e2d\u6587\u3002\u5b57", "a\u00a0b\x1cc \U00020000" * 3, "ab" * 40 + " \u00e9" * 50, "", None]
    for text in texts:
        words = training.WORDS.findall((text or "").lower())
        plain = toxicity.plain_words(text)
        assert plain.decode().split() == words
        expected = [
            [training.bucket(w, toxicity.BUCKETS)]
            + [training.bucket(w[:n] + "-", toxicity.BUCKETS) if len(w) > n else toxicity.BUCKETS for n in toxicity.BEGINNINGS]
            for w in words
        ]
        assert toxicity.word_parts(plain).tolist() == expected


def test_learning_from_texts_without_words():
    model = toxicity.ConvolutionalClassifier()
    before = model.embedding.copy()
    model.learn(["", None, "..."], np.array([0, 1, 0]), training.Adagrad(0.05, model.parameters()), 2)
    assert (model.embedding == before).all() and all(0 < s < 1 for s in toxicity.Scorer(model).scores(["", "a word", None]))
    assert toxicity.Scorer(model).scores([]) == []


def test_linear_time_pairs_equal_all_pairs():
    machine = quality.FactorisationMachine(quality.BUCKETS + 100)
    words, others = np.array([3, 7, 7, 20]), np.array([quality.BUCKETS, quality.BUCKETS + 5])
    vectors = np.concatenate([machine.factors[words] * 0.5, machine.factors[others]])
    pairs = sum(vectors[i] @ vectors[j] for i in range(6) for j in range(i))
    assert np.isclose(machine.score(words, 0.5, others), 1 / (1 + np.exp(-pairs)), atol=1e-6)


def test_frames_open_one_by_one_and_as_a_whole(monkeypatch):
    monkeypatch.setattr("eventide.llm.frames.FRAME_BYTES", 10)
    documents = [(1, b"abc"), (None, b""), (-5, b"0123456789" * 3 + b"x"), (1, b"abc")]
    file = io.BytesIO()
    writer = FrameWriter(file)
    for key, content in documents:
        writer.add(key, content)
    writer.close()
    reader = FrameReader(file)
    assert list(reader) == documents and reader.content(2) == documents[2][1]
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.getvalue()), read_across_frames=True).read()
    assert whole == b"".join(c for _, c in documents)
    damaged = bytearray(file.getvalue())
    damaged[8] ^= 255
    with pytest.raises(Exception):
        list(FrameReader(io.BytesIO(bytes(damaged))))


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        definition = source.read()
    texts = ["Don't STOP... <|endoftext|>x <|EndOfText|>", None, "", "e\u0301a. A b\x1cc \u4e2d\u6587,\u5b57", "Stra\u00dfe, na\u00efve!! 12.5" * 500, "a,b.c \x85 d"]
    rows = [(i * 7 % 6, t) for i, t in enumerate(texts)]
    folder = str(tmp_path / "ids")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), folder, definition)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    start, tokenizer = 0, Tokenizer.from_str(definition)
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_sequences_are_filled_by_tokens(spark, tmp_path):
    # Made-up texts; the second has no blanks.
    rows = [(1, "Unbelievably, 12.5 caf\u00e9s!"), (2, "\u4e2d\u6587\u5b57" * 4_000), (3, None), (None, ""), (4, "a b " * 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    assert expected[2] > max(packing.CAPACITIES)
    for placed in (queries.packed_sequences(spark, str(tmp_path)), corpus_pipeline.packed(spark, docs, str(tmp_path))):
        found = placed.collect()
        assert {i: sum(r.length for r in found if r.doc_id == i) for i in expected} == expected
        for sequence in {r.bin for r in found}:
            held = [r for r in found if r.bin == sequence]
            assert sum(r.length for r in held) <= held[0].capacity


def test_stages_send_few_texts_at_once(spark, tmp_path):
    docs = spark.range(3000).coalesce(1).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    assert corpus_pipeline.packed(spark, docs, str(tmp_path)).count() == 3000
    sizes = docs.mapInPandas(lambda batches: (b[:1].assign(n=len(b))[["n"]] for b in batches), "n bigint").collect()
    assert max(r.n for r in sizes) <= 1000


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "LEAF", 8)
    monkeypatch.setattr(top_k, "SHARD_ROWS", 100)
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(0, 0.3, 6).round(1).tolist() for i in range(400)}
    vectors |= {i: vectors[1] for i in range(50, 90)}  # one common vector, so scores tie
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    found = top_k.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors.items()}
    expected = set()
    for query in range(0, 400, 20):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:7]
        expected |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected
    assert top_k.top_k(table.limit(0), F.lit(True)).count() == 0
