"""Encoding, chat formatting, licences, languages, quality and pages on small made-up rows."""

import hashlib
import itertools

import numpy as np
import pytest

from staffline.llm import bpe, chat, html_text, language, license_scan, quality
from staffline.llm.jobs import tokenizer_file

DOCS = "doc_id long, text string, score string, tokens string, id string"
# Made up for the test: marks of other formats, odd blanks, long words and letters of many scripts.
ODD_TEXTS = ["", None, " ", "aaa aaaa aaaaa", "x<|endoftext|>Y<|startoftext|>", "THE'S don't 'sand 12 345",
             "İSTANBUL ΟΔΟΣ ½ ①x", "éa\x1c\x1d7 \x85 a b", "日本語 テスト 🤗🤗 a_b", "z" * 3000]


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "t", "x") for i, t in enumerate(texts)], DOCS)


def test_tokens_equal_those_of_the_public_library(spark):
    from tokenizers import Tokenizer
    path = tokenizer_file()
    library = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(table(spark, ODD_TEXTS), path), path).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.tokens), "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_chat_reads_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", "a\\b<|im_end|>\n<|im_start|>", None, "\\", "<|im_end|"]
    turns = [(1, n, "user" if n % 2 == 0 else "assistant", t) for n, t in enumerate(texts)]
    turns += [(2, 0, None, "hi"), (2, 0, None, "hi"), (3, 0, "odd\nrole", "x"), (4, 0, "assistant", "a")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    for conv in (1, 2, 3, 4):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert got[conv].turns_sha256 == hashlib.sha256(
            "".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv].loss_chars == len(learned) and got[conv].n_turns == len(own)
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [got[c].valid for c in (1, 2, 3, 4)] == [True, False, False, False]


def test_licences_by_line_and_as_wrapped_text(spark):
    long = license_scan.templates()[3][1]
    half = len(long.split()) // 2
    wrapped = " ".join(long.split()[:half]) + "\n" + " ".join(long.split()[half:])
    docs = table(spark, ["Text.\nReleased under the MIT License!\nMore.", None, "", f"intro words\n{wrapped}\nend",
                         "Licensed under CC BY-NC 4.0.", "The license of the house was sold under the hill."])
    got = sorted((r.doc_id, r.license, r.first_line, r.last_line)
                 for r in license_scan.scan_licenses(docs).collect())
    assert got == [(0, "MIT", 2, 2), (3, "MIT", 2, 3), (4, "CC-BY-NC-4.0", 1, 1)]


MIT, GPL = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."


@pytest.mark.parametrize("text, expected", [
    (f"Copyright (c) 2020 Jane Doe. {MIT}", [("MIT", 1, 1, MIT)]),
    (f"{'some words of prose ' * 50}{MIT} More é prose. {GPL} End", [("MIT", 1, 1, MIT), ("GPL-3.0", 1, 1, GPL)]),
    (f"{GPL}\n{MIT}", [("GPL-3.0", 1, 1, GPL), ("MIT", 2, 2, MIT)]),
    (f"{MIT}\n" * 3, [("MIT", n, n, MIT) for n in (1, 2, 3)]),
    ("This work is licensed under the GNU\nGeneral Public License, version 3.\nThis work is licensed under the GNU\n"
     "Affero General Public License, version 3.",
     [("GPL-3.0", 1, 2, GPL.replace("GNU ", "GNU\n")),
      ("AGPL-3.0", 3, 4, "This work is licensed under the GNU\nAffero General Public License, version 3.")]),
    ("This project is licensed under the terms of the house rules that hang in the hall.", []),
])
def test_licences_anywhere_in_a_text(text, expected):
    found = license_scan.Templates(license_scan.templates(), 0.8).scan(text)
    assert [(name, first, last, passage) for name, _, first, last, passage in found] == expected


@pytest.fixture(scope="module")
def invented():
    rng = np.random.default_rng(3)

    def text(syllables, n=60):
        return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n))

    return [(text(["the", "ing", "er", "and"]), "aa") if i % 2 else (text(["ción", "que", "lo", "es"]), "bb")
            for i in range(60)]


def test_language_of_unseen_texts(spark, invented):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(invented)]
    df = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !", None)], "doc_id long, text string, lang string")
    model = language.fit(df.filter("doc_id < 40"))
    got = {r.doc_id: r for r in language.predict(df.filter("doc_id >= 40"), model).collect()}
    assert all(got[i].nearest == rows[i][2] and not got[i].rejected for i in range(40, 60))
    assert got[90].nearest == got[91].nearest == "und" and got[90].score == 0


def test_language_learned_with_one_letter_repeated(spark, invented):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(invented)] + [(90, "a" * 100_000, "aa")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.filter("doc_id < 40 OR doc_id = 90"))
    assert np.isfinite(model.centroids).all()
    got = {r.doc_id: r.nearest for r in language.predict(df, model).collect()}
    assert got == {i: lang for i, _, lang in rows}


def test_language_sample_holds_copies_once(spark, invented, monkeypatch):
    sizes, cluster = [], language.cluster
    monkeypatch.setattr(language, "cluster", lambda rows, k: sizes.append(len(rows)) or cluster(rows, k))
    rows = [(t, lang) for t, lang in invented] + [invented[0]] * 200
    language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert sizes == [30, 30]


def test_quality_of_unseen_texts(spark, invented):
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), int(i % 3 > 0))
            for i, (t, _) in enumerate(invented)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(90, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 40], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert all((got[i] >= 0.7) == bool(rows[i][2]) for i in range(40, 60)) and 0 <= got[90] <= 1


def test_quality_of_a_text_does_not_depend_on_its_neighbours(invented, monkeypatch):
    texts = [t for t, _ in invented[:20]] + ["", "x", "a\nb" * 3000, "é" * 2047]
    together, bags = quality.encode_passages(texts)
    alone = np.concatenate([quality.encode_passages([t])[0] for t in texts])
    assert np.array_equal(together, alone) and len(together) == bags.sum()
    monkeypatch.setattr(quality, "SLICE_BYTES", 2 * quality.PASSAGE_BYTES)
    assert np.array_equal(together, quality.encode_passages(texts)[0])


def test_equal_words_have_equal_hashes():
    text = b"Ab ab\tabc  cab AB ab"
    data = np.frombuffer(text, np.uint8)
    hashes, owner = quality.word_hashes(data, np.repeat([0, 1], [len(text) - 1, 1]))
    words = [w.lower() for w in text[:-1].split()] + [b"b"]
    assert len(hashes) == len(words) and owner.tolist() == [0] * (len(words) - 1) + [1]
    assert [[a == b for a in words] for b in words] == [[a == b for a in hashes] for b in hashes]


def test_attention_and_gradients_against_a_slow_version():
    rng = np.random.default_rng(5)
    bags, labels, importance = np.array([1, 3, 2]), np.array([1, 0, 1]), np.array([0.2, 0.5, 0.3])
    passages = rng.normal(0, 1, (6, 4))
    shapes = {"w": (5, 3), "v": (3, 2), "u": (3, 2), "a": 2, "o": 4}
    model = quality.QualityModel(np.zeros(4), np.ones(4), {k: rng.normal(0, 1, n) for k, n in shapes.items()})

    def loss():
        p, total, at = model.weights, 0.0, 0
        for n, label, weight in zip(bags, labels, importance):
            hidden = [np.tanh(np.append(x, 1) @ p["w"]) for x in passages[at:at + n]]
            raw = [np.exp(sum(np.tanh(h @ p["v"]) / (1 + np.exp(-h @ p["u"])) * p["a"])) for h in hidden]
            whole = sum(r / sum(raw) * h for r, h in zip(raw, hidden))
            y = 1 / (1 + np.exp(-(whole @ p["o"][:-1] + p["o"][-1])))
            total -= weight * np.log(y if label else 1 - y)
            at += n
        return total

    for name, grad in quality.gradients(model, passages, bags, labels, importance).items():
        for i in np.ndindex(grad.shape):
            value, sides = model.weights[name][i], []
            for step in (1e-5, -1e-5):
                model.weights[name][i] = value + step
                sides.append(loss())
            model.weights[name][i] = value
            assert np.isclose(grad[i], (sides[0] - sides[1]) / 2e-5, atol=1e-7)


def test_quality_tells_words_of_equal_shape_apart(spark):
    rng = np.random.default_rng(6)
    words = (["bad", "dog", "pit", "run"], ["tub", "gap", "rid", "pod"])
    rows = [(i, " ".join(rng.choice(words[i % 2], 80)), i % 2) for i in range(120)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(200, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 80], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert all((got[i] >= 0.7) == bool(i % 2) for i in range(80, 120))
    assert quality.score(docs.limit(0), model).count() == 0


def test_quality_without_labels(spark):
    docs = table(spark, ["a", None])
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, model).collect()} == {1.0}


def test_messages_give_exact_marginals():
    forest = html_text.parse(["<div class='ad'><p>one two</p></div><p>three <a href='x'>four</a></p>"])
    rng = np.random.default_rng(1)
    model = html_text.ContentModel(rng.normal(0, 1, html_text.N_FEATURES), rng.normal(0, 1, (2, 2, 2)))
    n = len(forest.parent)
    evidence = np.stack(forest.features) @ model.weights
    total = np.zeros((n, 2))
    for states in itertools.product((0, 1), repeat=n):
        score = sum(evidence[i] * s for i, s in enumerate(states)) + sum(
            model.potential[forest.part[i], states[forest.parent[i]], states[i]]
            for i in range(n) if forest.parent[i] != i)
        for i, s in enumerate(states):
            total[i, s] += np.exp(score)
    assert np.allclose(model.marginals(forest)[0], total / total.sum(1, keepdims=True))


def test_page_text(spark):
    prose = "Ther and onesen erblest it hein ti inenan &amp; eranenes whou  therouou."
    page = (f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home"
            f"</a></li></ul></nav><div class='ad'>{prose}</div><article><h1>A title</h1><p><b>{prose}<br><p>{prose}"
            f"</p></article><section class='comments'><p>{prose}</p></section><footer>&copy; x</footer></bod")
    df = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")],
                               "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract(df).collect()}
    clean = prose.replace("&amp;", "&").replace("  ", " ")
    assert got == {1: f"A title\n{clean}\n{clean}", 2: "", 3: ""}


@pytest.mark.parametrize("tag", [
    '<svg class="i"/>', "<svg/>", '<svg d="a>b" />', "<svg-icon name='x'></svg-icon>", "<select-box>",
    "<template-part/>", '<svg d="/>"><text>drawn</text></svg>', "<script>var a = '<p>';</script type=x>",
    "<SELECT><option>drawn</SELECT\n>"])
def test_text_after_skipped_and_similar_elements(tag):
    blocks = html_text.parse([f"<p>before</p>{tag}<p>after</p><p>end</p>"]).blocks
    assert [text for _, _, text in blocks] == ["before", "after", "end"]


def test_empty_tables(spark):
    docs, path = table(spark, []), tokenizer_file()
    assert bpe.decode(bpe.encode(docs, path), path).count() == 0
    assert license_scan.scan_licenses(docs).count() == 0
    learning = spark.createDataFrame([], "text string, lang string")
    assert language.predict(docs, language.fit(learning)).count() == 0
    assert language.predict(table(spark, ["abc"]), language.fit(learning)).first().nearest == "und"


@pytest.mark.parametrize("html,lines", [
    ('before words <img src="a.png"> after words', ["before words after words"]),
    ("press <button>go</button> now", ["press go now"]),
    ("<ruby>漢<rp>(</rp><rt>kan</rt></ruby> and <math><mi>x</mi></math> and <my-part>more</my-part> text",
     ["漢(kan and x and more text"]),
    ("a <ins>new</ins> word", ["a new word"]),
    ("a</p><svg><path d='x'><p>the rest", ["a", "the rest"]),
    ("a <svg><title>t</title><path/></svg> b", ["a b"]),
    ("a</p><svg d='/>'><p>no drawing</p></svg><p>b", ["a", "no drawing", "b"]),
    ("a</p><select><option>1<option>2<p>the rest", ["a", "the rest"]),
    ("one<br>two</p>three<hr>four", ["one two", "three", "four"])])
def test_only_block_elements_end_a_block(html, lines):
    assert [text for _, _, text in html_text.parse([f"<p>{html}</p>"]).blocks] == lines
