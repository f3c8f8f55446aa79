"""Duplicates and shared passages against brute force over small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dryspell.llm.components import components
from dryspell.llm.exact_duplicates import build_filter, duplicate_groups, passes_filter
from dryspell.llm.near_duplicates import near_duplicates
from dryspell.llm.repeats import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made up: groups of copies with changed words, shared passages, odd and empty texts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(3))
    shared = [[word() for _ in range(60)] for _ in range(3)]
    out = []
    for _ in range(25):
        base = [word() for _ in range(draw.choice([0, 1, 3, 5, 9, 70, 200]))]
        if draw.random() < 0.4:
            base[len(base) // 2 : len(base) // 2] = draw.choice(shared)
        for _ in range(draw.choice([1, 2, 20])):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    for _ in range(30):
        # Two documents share a passage, and one of them repeats a part of it.
        passage, other = [word() for _ in range(50)], [word() for _ in range(9)]
        out += [" ".join([*other[:3], *passage, *other[3:5]]), " ".join([*passage, *other[5:], *passage[5:], *other[:2]])]
    return {3 * i + 1: t for i, t in enumerate([*out, None, "", " \n", "A b C d E", "a B c d e", "x " * 5000])}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "n", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, component long").repartition(5)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("held", [50_000, 6])
def test_shared_passages_equal_all_windows(docs, texts, held):
    words, where = {i: WORD.findall(t or "") for i, t in texts.items()}, defaultdict(set)
    for i, w in words.items():
        for j in range(len(w) - 49):
            where[tuple(w[j : j + 50])].add(i)
    want, found = defaultdict(set), defaultdict(set)
    for i, w in words.items():
        for j in range(len(w) - 49):
            if len(where[tuple(w[j : j + 50])]) > 1:
                want[i] |= set(range(j, j + 50))
    for r in repeated_passages(docs, held).collect():
        assert r.n_words == r.end - r.begin >= 50
        found[r.doc_id] |= set(range(r.begin, r.end))
    assert found == want


def test_shared_passages_of_texts_under_one_id(spark):
    first, second = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, "x y " + first), (1, "z " + second), (1, "z " + second), (2, first), (3, second)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.begin, r.end) for r in found) == [(1, 1, 61), (1, 2, 62), (2, 0, 60), (3, 0, 60)]
    assert sum(r.original for r in found) == 2


def test_exact_duplicates_keep_the_largest_id(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    rows = duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        same = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 3000])
def test_filter_has_all_its_keys_and_few_others(n):
    draw = np.random.default_rng(n)
    keys = np.unique(draw.integers(0, 2**63, n, dtype=np.uint64))
    built = build_filter(keys)
    assert passes_filter(keys, *built).all()
    assert passes_filter(draw.integers(0, 2**63, 20000, dtype=np.uint64), *built).mean() < 0.01


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert Counter(found.values()) == {0: 41, 100: 20, 200: 2}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for operator in (near_duplicates, repeated_passages, duplicate_groups):
        assert operator(none).count() == 0
