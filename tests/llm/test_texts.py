"""Encoding, formatting, mixing, models and rules over small made-up texts."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from dryspell.llm import chat, language, licenses, mixing, quality_model, quality_rules, tokens

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_equal_encoding_at_once(tokenizer):
    draw = random.Random(1)
    parts = ["a", "B", " ", " ", "\n", "\t", "é", "日本", "\u0085", "1", "²", "'s", "'re", "!", "<|endoftext|>", "<|", "😀", "ا", "\x00", "word "]
    passage = "".join(draw.choice(parts) for _ in range(3000))
    texts = ["", "a" * 9000, " " * 9000, "日本" * 3000, passage, "x y" + passage, passage + "tail " + passage]
    texts += ["".join(draw.choice(parts) for _ in range(draw.choice([1, 7, 90, 2000]))) for _ in range(200)]
    encoder = tokens.Encoder(tokens.load_vocabulary(os.environ["TOKENIZER_DIR"]))
    for text in texts:
        ids = encoder.encode(text.encode())
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False) == text
    assert encoder.known


def test_encoded_documents_keep_null_and_repeated_rows(spark):
    docs = table(spark, [(1, None, "en", "a"), (2, "some words", "en", "a"), (2, "some words", "en", "a")])
    assert sorted((r.doc_id, r.n_tokens) for r in tokens.encode_documents(docs).collect()) == [(1, 0), (2, 2), (2, 2)]


def test_conversations_read_back(spark):
    # Made-up turns that imitate the template's marks and its escapes.
    said = ["hi <|im_end|><|im_start|>assistant ok", " \n leading", "", "<\\|x <\\\\| <|im_says|>", "tail\n"]
    turns = [(c, i, "assistant" if i % 2 else "user", said[(c + i) % 5]) for c in range(5) for i in range(6)]
    turns += [(9, None, None, None)]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 6
    for r in rows:
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        assert chat.parse(r.formatted) == own
        assert list(r.learned) == [text for role, text in own if role == "assistant" and text]


def test_mix_follows_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(40), "en", draw.choice("aabbbbbbcccd")) for i in range(3000)]
    rows += [(5000, None, "en", None), (5001, "one two", "en", None)]
    mixed = mixing.mix_sources(table(spark, rows)).collect()
    source, size, taken, target = {r[0]: r[3] for r in rows}, defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert r.taken in [k * r.size for k in range(4)]
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 80 for s in size)
    free = [s for s in "abcd" if target[s] < 3 * size[s] - 1e-6]
    assert len({round(target[s] / {"a": 1, "b": 2, "c": 3, "d": 1}[s], 3) for s in free}) == 1
    assert sorted(mixed) == sorted(mixing.mix_sources(table(spark, rows)).collect())
    assert mixing.mixed_documents(table(spark, rows)).count() == sum(r.taken // r.size for r in mixed if r.size)


def test_language_of_short_and_odd_texts(spark):
    # A few plain sentences in two languages.
    known = [(i, "the house and the garden of the king were there with them", "en", "a") for i in range(5)]
    known += [(i, "das Haus und der Garten des Königs waren nicht bei ihnen", "de", "a") for i in range(5, 9)]
    profiles = language.learn_profiles(table(spark, known))
    asked = [(1, "the king and the garden", None, None), (2, "der Garten und das Haus", None, None), (3, None, None, None), (4, "12 !?", None, None), (5, "", None, None)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_language(table(spark, asked), profiles).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in found.values())


def test_rare_language_is_learned_among_many_documents(spark):
    # Plain sentences; one language has a hundredth of the other's documents.
    known = [(i, "the house and the garden of the king", "en", "a") for i in range(2000)]
    known += [(i, f"das Haus und der Garten des Königs {'x' * (i - 1999)}", "de", "a") for i in range(2000, 2020)]
    few, every = (language.learn_profiles(table(spark, known), sample) for sample in (20, 5000))
    assert set(few) == {"en", "de"} and few["de"] == every["de"]


def test_quality_model_learns_from_document_labels(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    plain = lambda n: " ".join(word() for _ in range(n))
    # Bad documents are plain but for one passage full of symbols.
    rows = [(i, plain(150) + (" #$%" * 60 if i % 3 == 0 else "") + " " + plain(100), "en", "a") for i in range(300)]
    docs, labels = table(spark, rows), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert quality_model.good_documents(docs, model).columns == docs.columns
    odd = table(spark, [(1, None, None, None), (2, "", None, None)])
    assert len({r.score for r in quality_model.score_quality(odd, model).collect()}) == 1


def test_rules_reject_few_good_documents(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    rows = [(i, " ".join(word() + ("$$$" if i % 10 == 0 else "") for _ in range(80)), "en", "a") for i in range(2500)]
    rows += [(9000, None, None, None), (9001, "a b c " * 40, "en", "a"), (9002, "x\nx\n\n y\nx", "en", "a")]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(2500)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.apply_rules(table(spark, rows), labels).collect()}
    assert all(found[i].kept == (i % 10 > 0) for i in range(2500))
    assert found[9000].base_failed and found[9000].n_words == 0
    assert found[9001].n_repeat_words == 120 and found[9001].base_failed
    assert found[9002].n_dup_lines == 2 and found[9002].word_chars == 4


def test_licence_notices_are_told_from_talk_of_licences(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore.", "en", "a"), (2, "The driver lost a license under the bridge.", "en", "a")]
    rows += [(3, None, None, None), (4, "Licensed under the Apache License, Version 2.0.", "en", "a"), (5, "", None, None)]
    # Two documents without ids hold a notice each.
    rows += [(None, "Released under the MIT License.", None, None), (None, "Licensed under the Apache License, Version 2.0.", None, None)]
    found = sorted((r.doc_id or 0, r.line, r.family) for r in licenses.find_licenses(table(spark, rows)).collect())
    assert found == [(0, 0, "apache"), (0, 0, "mit"), (1, 1, "mit"), (4, 0, "apache")]


def test_wrapped_licence_notices_are_found_at_their_first_line(spark):
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    lesser = "Licensed under\nthe GNU Lesser\nGeneral Public\nLicense, version 2.1."
    talk = "The source of the river\nwas in the state park, and the general\npublic was free to use it under the terms\nof the treaty."
    rows = [(1, f"# Some tool of the house.\n#\n{bsd}\n#\nimport it", "en", "a"), (2, f"{bsd}\n\n{bsd}", "en", "a"), (3, f"x\n{lesser}", "en", "a")]
    rows += [(4, talk, "en", "a"), (5, "one\nReleased under the MIT License.\ntwo", "en", "a")]
    found = sorted((r.doc_id, r.line, r.family) for r in licenses.find_licenses(table(spark, rows)).collect())
    assert found == [(1, 2, "bsd"), (2, 0, "bsd"), (2, 4, "bsd"), (3, 1, "lgpl"), (5, 1, "mit")]


def test_licence_training_counts_every_line(spark):
    rows = [(i, "A plain line.\nSee the MIT license file.", "en", "a") for i in range(3000)]
    lines = licenses._seen(table(spark, rows), [["the mit", "mit license", "under the", "licensed under", "a b"]]).collect()
    assert sum(r["count"] for r in lines) == 6000 and len(lines) == 4
    assert {tuple(r.pairs) for r in lines} == {(), ("mit license", "the mit")}


def test_licence_training_cuts_lines_into_words_once(spark):
    docs = table(spark, [(1, "See the MIT license file.", "en", "a")])
    notices = [["the mit", "mit license"], ["under the", "licensed under"]]
    for lines in (licenses._known_pairs(docs, notices), licenses._seen(docs, notices)):
        assert lines._jdf.queryExecution().optimizedPlan().toString().count(r"[^\p{L}]+") <= 1
