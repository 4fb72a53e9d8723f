"""The document queries with their production settings, on tables made up for the tests."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm import queries

URLS = {
    "http://Example.ORG/es/x?q#f": ("example.org", "/es/x", "example.org/es/", "block"),
    "https://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1", "block"),
    "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "ftp://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
    "http://x.com/de/a#/fr/": ("x.com", "/de/a", "com/de/", "block"),
    "http://org": ("org", "", None, None),
    "example.org/es/": ("", "", None, None),
    None: ("", "", None, None),
}
TOXIC = "grblx"
N = 600


def _text(draw, i):
    text = [f"{a}{b}" for a, b in zip(draw.choice(["lo", "mi", "ta", "re"], 60), draw.choice(["na", "so", "ku", "pe", "di"], 60))]
    text = text[: draw.integers(8, 60)]
    return " ".join([*text, TOXIC + text[0]] if i % 4 == 0 else text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    draw = np.random.default_rng(3)
    texts = {i: _text(draw, i) for i in range(N)}
    # A copy with other blanks, one in capitals, and texts without words.
    texts |= {N + 1: texts[1].replace(" ", " \t"), N + 2: texts[2].upper(), N + 3: None, N + 4: ""}
    docs = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    labels = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(N)]
    vectors = [(i, draw.normal(0, 0.3, 5).round(2).tolist()) for i in range(100)]
    vectors += [(100, [3e7] * 5), (101, [-3e7, 2e7, 1e7, 0.0, 5e6]), (102, [1e25, 1.0, 0.0, 0.0, 0.0]), (103, [None, 1.0])]
    tables = {
        "documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "pages": ([(i, u, "") for i, u in enumerate(URLS)], "page_id bigint, url string, html string"),
        "embeddings": (vectors, "vec_id bigint, embedding array<double>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def _documents(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_url_verdicts(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    for page, (url, (host, path, rule, verdict)) in enumerate(URLS.items()):
        assert found[page][:3] == (host, path, rule), url
        assert found[page][3] == verdict or rule is None and found[page][3] in ("allow", "block")


def test_source_mix_takes_half_as_much_again(spark, folder):
    mix = queries.source_mix(spark, folder).toPandas()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in _documents(spark, folder).items()}
    assert dict(zip(mix.doc_id, mix["size"])) == sizes
    assert (mix.taken <= 2 * mix["size"]).all() and abs(mix.taken.sum() - 1.5 * sum(sizes.values())) <= 60


def test_copies_and_near_copies(spark, folder):
    exact = {r.doc_id: r for r in queries.equal_texts(spark, folder).collect()}
    assert {i for i, r in exact.items() if not r.kept} == {N + 1, N + 4}
    assert exact[N + 1].keep_id == 1 and exact[N + 1].group_size == 2
    near = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert len(near) == len(exact)
    assert [near[i].component_id for i in (N + 1, N + 2, N + 3, N + 4)] == [1, 2, N + 3, N + 3]
    assert near[N + 3].fingerprint == "0" * 16


def test_token_index_equals_the_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, set()
    for doc_id, text in sorted(_documents(spark, folder).items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = queries.token_index(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert {tuple(r) for r in found} == expected


def test_nearest_vectors_are_exact_for_long_ones(spark, folder):
    top = 2**63 - 1
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id <> 103").collect()
    whole = {r.vec_id: [min(int(np.floor(64 * x)), top + 1) for x in r.embedding] for r in rows}
    expected = set()
    for query in range(0, 103, 20):
        scores = {i: sum(a * b for a, b in zip(whole[query], v)) for i, v in whole.items() if i != query}
        ranked = sorted((-max(-top, min(top, s)), i) for i, s in scores.items())[:20]
        expected |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)}
    found = queries.nearest_vectors(spark, folder).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected


@pytest.mark.parametrize(
    "query, label, folds, held_out", [(queries.toxicity_scores, "toxic", 5, 0), (queries.quality_scores, "quality", 3, 1)]
)
def test_held_out_labels_teach_nothing(spark, folder, tmp_path, query, label, folds, held_out):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % folds == held_out
    other = str(tmp_path)
    labels.withColumn(label, F.when(fold, 1 - F.col(label)).otherwise(F.col(label))).write.parquet(f"{other}/labels.parquet")
    os.symlink(f"{folder}/documents.parquet", f"{other}/documents.parquet")
    first, second = ({r.doc_id: r for r in query(spark, at).collect()} for at in (folder, other))
    assert first.keys() == second.keys() == _documents(spark, folder).keys()
    for doc_id, row in first.items():
        assert abs(row.score - second[doc_id].score) < 1e-9
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == held_out)
        assert row.predicted == int(row.score >= 0.5)


def test_pipeline_keeps_one_of_each_clean_text(spark, folder):
    first, second = (corpus_pipeline.run(spark, folder) for _ in range(2))
    for result in (second, first):
        left = {r.doc_id for r in result.select("doc_id").distinct().collect()}
        assert left <= set(range(N)) | {N + 3}
        assert len([i for i in range(N) if i % 4 == 0 and i in left]) <= 8
        assert len([i for i in range(N) if i % 4 and i not in left]) <= 5
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    once, again = (corpus_pipeline.packed(spark, docs, folder) for _ in range(2))
    assert once.count() == again.count() > 0
