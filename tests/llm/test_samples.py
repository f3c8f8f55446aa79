"""Token counts, whitening and resampling beside plain versions of the same."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dryspell.llm import importance, token_counts, whitening

PARTS = ["a", "B", "th", "ing", " ", "\n", "é", "é", "日本", "\u0085", "1", "²", "'s", "'re", "'", "r", "l", "v", "!", "<|endoftext|>", "<|", "😀", "ا", "\x00", "word ", " ", "\x1c", "Σ", "İ", "½"]


def made_up(seed, n, lengths):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.choice(lengths))) for _ in range(n)]


def test_token_counts_equal_those_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["", "x" * 900, "日本" * 400, "word " * 600, "the " + "end" * 300 + " of", *made_up(3, 400, [1, 3, 9, 30, 400])]
    rows = [(i, text, "a", 0) for i, text in enumerate(texts)] + [(None, "no id", "a", 0), (7000, None, "a", 0), (7000, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slice string, n_tokens int")
    wanted = sorted((i or -1, len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids)) for i, text, _, _ in rows)
    # With short slices, most texts are counted in parts.
    for size in (token_counts.SLICE, 40):
        found = token_counts.count_tokens(docs, path, 50, size).collect()
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in found) == wanted
        assert all(r.over_limit == (r.n_tokens > 50) for r in found)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_transducer_forgets_without_changing_counts(monkeypatch):
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    texts = made_up(5, 200, [5, 60])
    usual = token_counts.Transducer(vocabulary)
    wanted = [usual.count(text.encode()) for text in texts]
    monkeypatch.setattr(token_counts, "STATES", 50)
    monkeypatch.setattr(token_counts, "KNOWN", 20)
    small = token_counts.Transducer(vocabulary)
    assert [small.count(text.encode()) for text in texts] == wanted
    assert len(small.states) <= 51 and len(small.counts) <= 20


@pytest.mark.parametrize("values", [[9, 5, 2, 1, 0.5, 0.1], [4, 4, 4, 1, 1, 1], [7, 3 + 1e-9, 3, 3 - 1e-9, 1e-6, 0], [1e8, 1, 1, 1e-3, 1e-3, 1e-3]])
def test_eigenvectors_to_double_precision(values):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0].astype(np.longdouble)
    a = (axes * np.array(values, np.longdouble)) @ axes.T
    a = (a + a.T) / 2
    found, x = whitening.eigenvectors(a)
    assert np.abs(found - values).max() < 1e-15 * values[0]
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-15
    assert np.abs(a @ x - x * found).max() < 1e-15 * values[0]


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 5)) @ draw.normal(size=(5, 5))).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0]]
    rows = [(i, v, 1, 0.5) for i, v in enumerate([*vectors, *odd, vectors[0]])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, whitened double")
    found = whitening.whiten(table, 3).collect()
    x = np.floor(np.array([*vectors, vectors[0]], float) * 64).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = np.abs((x - total / n) @ axes[:, ::-1] / np.sqrt(values[::-1]))
    ids = [*range(400), 406]
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in ids for c in (1, 2, 3)]
    for r in found:
        at = ids.index(r.vec_id)
        assert r.deviation == ((n * x[at] - total) ** 2).sum() and r.n == n
        assert abs(r.whitened) == pytest.approx(wanted[at, r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9
    for same in (table.limit(0), table.where("embedding is null"), table.where("vec_id = 0")):
        assert whitening.whiten(same).count() == 0


def test_resampling_equals_a_plain_version(spark):
    draw = random.Random(8)
    words = ["river", "Stone", "ärger", "x1", "tree", "to"]
    rows = [(i, draw.choice([" ", "--", "\n\n"]).join(draw.choice(words) for _ in range(draw.choice([0, 1, 19, 20, 60]))), 1) for i in range(300)]
    rows += [(900, None, 1), (901, "?!", 1), (902, rows[5][1], 1), (None, "tree " * 30, 1)]
    target = ["The river, the stone.", "river stone river", None]

    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(found), [zlib.crc32(f.encode()) % 10000 for f in [*found, *map(" ".join, zip(found, found[1:]))]]

    everywhere, wanted = [b for _, text, _ in rows for b in features(text)[1]], [b for text in target for b in features(text)[1]]
    s, t = len(everywhere), len(wanted)
    gain = {b: math.floor(1000 * math.log((wanted.count(b) + 1) * (s + 10000) / ((everywhere.count(b) + 1) * (t + 10000)))) for b in {*everywhere}}
    plain, able = {}, []
    for doc_id, text, _ in rows:
        n, runs = features(text)
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        plain[doc_id] = [len(runs), weight, score, None]
        if n >= 20:
            able.append((-score, doc_id is not None, doc_id))
    for rank, (_, _, doc_id) in enumerate(sorted(able)[: 25 * len(able) // 100]):
        plain[doc_id][3] = rank + 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight int")
    targets = spark.createDataFrame([(text,) for text in target], "text string")
    assert {r.doc_id: [*r[1:]] for r in importance.resample(docs, targets).collect()} == plain
    assert importance.resample(docs.limit(0), targets.limit(0)).count() == 0
