"""Operators that work text by text, against plain Python or public libraries.
All texts here are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from lodgelens.llm import bpe, licenses, preferences, quality, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id bigint, text string, source string, lang string"


@pytest.fixture(scope="module")
def vocabulary_file():
    return bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken")


def test_encoding_equals_tiktoken_and_decodes(vocabulary_file):
    vocab = bpe.vocabulary(vocabulary_file)
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocab.ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab's t're vemll d  \n\té漢🙂12$.'　\x1c") for _ in range(rng.randint(0, 40)))
             for _ in range(3000)]
    texts += ["", " ", "\n\n", "x" * 5000, "$é" * 900]
    for text, pieces in zip(texts, bpe.pieces_of(texts), strict=True):
        assert "".join(pieces) == text
        ids = np.frombuffer(vocab.encode(pieces), "<u4")
        assert ids.tolist() == known.encode_ordinary(text)
        assert vocab.decode(ids).decode() == text


def test_encoding_keeps_odd_rows(spark, vocabulary_file):
    docs = spark.createDataFrame([(1, None, "a", None), (None, "", None, "x"), (2, "two words", "a", "x")], DOCS)
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary_file), vocabulary_file).collect()
    assert {(r.doc_id, bytes(r.decoded).decode()) for r in rows} == {(1, ""), (None, ""), (2, "two words")}
    assert bpe.encode_texts(docs.limit(0), vocabulary_file).count() == 0


def test_parts_of_texts_are_decoded_alone(spark, vocabulary_file):
    rng = random.Random(7)
    texts = ["", None, "short", "".join(rng.choice(["né ", "word ", "漢字", "12 ", "\n"]) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, "a", "x") for i, t in enumerate(texts)], DOCS)
    encoded = bpe.encode_texts(docs, vocabulary_file).cache()
    for start, stop in ((0, 3), (2, None), (1000, 1001), (3000, 7001), (5, 5), (10**6, None)):
        rows = bpe.decode_ids(encoded, vocabulary_file, start=start, stop=stop).collect()
        assert {r.doc_id: bytes(r.decoded) for r in rows} == {
            i: (t or "").encode()[start:stop] for i, t in enumerate(texts)}
    vocab = bpe.vocabulary(vocabulary_file)
    ids = np.frombuffer(vocab.encode(next(iter(bpe.pieces_of([texts[3]])))), "<u4").copy()
    offsets = vocab.offsets(ids)
    # Ids far from the part are not looked at.
    ids[:bpe.OFFSET_STEP] = 2**31
    start = int(offsets[1]) + 10
    assert vocab.decode_range(ids, offsets, start, start + 50) == texts[3].encode()[start:start + 50]


def test_encoding_is_checked_in_place(spark, vocabulary_file):
    # Made-up rows with a null, odd characters and a further column.
    texts = [None, "", "It's 12 o'clock…  ok\n", "é中文" * 50]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, n int")
    path = vocabulary_file
    checked = {r.doc_id: r for r in bpe.encode_and_check(docs, path, ["doc_id", "lang"]).collect()}
    encoded = {r.doc_id: r for r in bpe.encode_texts(docs, path).collect()}
    assert all(checked[i].decodes and checked[i].ids == encoded[i].ids and checked[i].offsets == encoded[i].offsets for i in range(4))
    assert list(checked[0].asDict()) == ["doc_id", "lang", "ids", "offsets", "decodes"]


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(inside)}


def test_text_counts_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a b c a b c", "a a a a", "\x85 é　x"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "# ", "é\t"]) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    texts += [" ".join(f"w{i % 40}" for i in range(3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in docs.select("text", quality.text_counts("text").alias("counts")).collect():
        assert row.counts == brute_counts(row.text)


def test_documents_of_shared_lines_are_depleted(spark):
    rows = [(i, f"Subscribe to our letter 7\nown words {'x' * (i + 1)} of this page here", "host") for i in range(40)]
    rows += [(100 + i, "SUBSCRIBE to our letter 8\n" * 3 + f"rest {i}", "host") for i in range(3)]
    rows += [(200, None, "host"), (201, "", None)] + [(300 + i, "one text fetched often", "host") for i in range(50)]
    judged = quality.judge_by_line_frequency(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string"), left_words=0)
    result = {r.doc_id: r for r in judged.withColumn("clean", quality.without_boilerplate("text", "boilerplate_lines")).collect()}
    assert len(result) == len(rows)
    assert {i for i, r in result.items() if r.depleted} == {100, 101, 102}
    assert result[3].clean == "own words xxxx of this page here"


def test_depleted_documents_equal_a_plain_count(spark):
    rng = random.Random(11)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(3, 30))) for _ in range(12)]
    rows = []
    for i in range(400):
        own = [" ".join(f"w{rng.randrange(10**6)}x" for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(0, 4))]
        lines = [*own, *rng.sample(shared, rng.choice([0, 1, 2, 4, 6]))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), rng.choice(["a", "b", None]), 5))
    rows += [(500, None, "a", 5), (501, "", "b", 5), rows[3], rows[3]]
    texts = {(host, text) for _, text, host, _ in rows}
    plain = {text: [re.sub("[0-9]+", "0", x.lower()).strip(" \t") for x in (text or "").split("\n")] for _, text in texts}
    standing = Counter((host, line) for host, text in texts for line in set(plain[text]))
    sizes = Counter(host for host, _ in texts)
    expected = set()
    for i, text, host, _ in rows:
        words = [(len(x.split()), standing[host, x] > max(20, 0.1 * sizes[host])) for x in plain[text] if x]
        total, gone = sum(n for n, _ in words), sum(n for n, often in words if often)
        if gone and (gone > total / 2 or total - gone < 50):
            expected.add(i)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, depleted int")
    judged = quality.judge_by_line_frequency(docs, line_share=0.1).collect()
    assert len(judged) == len(rows) and 20 < len(expected) < 380
    assert {r.doc_id for r in judged if r.depleted} == expected


def test_copies_of_a_passage_mark_no_words():
    # Toxic labels on many copies of one harmless made-up text say little about its words.
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(300)]
    copied = " ".join(["quaint", "story", *rng.choices(plain, k=50)])
    toxic = [" ".join([*rng.choices(plain, k=30), "blarg", *rng.choices(plain, k=30)]) for _ in range(60)] + [copied] * 60
    clean = [" ".join(rng.choices(plain, k=60)) for _ in range(300)]
    model = toxicity.fit([*toxic, *clean], [1] * 120 + [0] * 300)
    found = toxicity.tagged_words(model, [["a", "quaint", "story"], ["some", "blarg", "here"]])
    assert [len(places) for _, places in found] == [0, 1]


def test_toxicity_is_learnt_and_located():
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(200)]
    texts, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=60)
        if i % 3 == 0:
            for _ in range(4):
                words.insert(rng.randrange(60), rng.choice(["blarg", "snorfing", "snorfed"]))
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.fit(texts[:450], labels[:450])
    found = list(toxicity.tagged_words(model, [toxicity.WORD.findall(t) for t in [*texts[450:], ""]]))
    scores = model.document_score(np.array([t for t, _ in found]))
    assert ((scores[:-1] >= 0.5) == np.array(labels[450:], bool)).mean() > 0.97
    assert scores[-1] < 0.5
    assert toxicity.fit([], []).document_score(np.zeros(1))[0] < 0.5


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(1, 5)), np.exp(rng.normal(size=(2, 2)))
    total, marginal = 0.0, np.zeros(5)
    for number in range(32):
        tags = [(number >> t) & 1 for t in range(5)]
        weight = np.exp(scores[0] @ tags) * np.prod([moves[a, b] for a, b in zip(tags, tags[1:], strict=False)])
        total, marginal = total + weight, marginal + weight * np.array(tags)
    assert np.allclose(toxicity.forward_backward(scores, moves)[0][0], marginal / total)


def test_toxic_spans_of_odd_rows(spark):
    model = toxicity.ToxicityModel(weights={"blarg": 12.0})
    docs = spark.createDataFrame([(1, "a BLARG blarg, b", "s", "x"), (2, None, None, None), (2, "", "s", "x")], DOCS)
    rows = toxicity.score_toxicity(docs, model).collect()
    assert [[tuple(s) for s in r.toxic_spans] for r in rows] == [[(2, 13)], [], []]
    assert rows[0].toxicity > 0.5 > rows[1].toxicity == rows[2].toxicity


def test_license_notices_are_found_once_each(spark):
    texts = ["x\nReleased under the MIT license.\n" * 2, "licensed under CC BY-NC 4.0", "the license of the work", "", None,
             "under " * 300 + licenses.TEMPLATES["MIT-text"].replace("granted", "given")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["MIT", "MIT"], 1: ["CC-BY-NC-4.0"], 2: [], 3: [], 4: [], 5: ["MIT-text"]}


def test_changed_copies_of_every_license_are_found():
    """Each template as a wrapped comment, with one word in twelve replaced outside the deciding phrases."""
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST_COVERAGE)
    for name, wordings in licenses.TEMPLATES.items():
        for text in [wordings] if isinstance(wordings, str) else wordings:
            words, inside = [], False
            for i, word in enumerate(text.split()):
                inside = inside or "{" in word
                words.append("altered" if i % 12 == 11 and not inside else word.strip("{}"))
                inside = inside and "}" not in word
            copy = "\n".join("# " + " ".join(words[i:i + 9]) for i in range(0, len(words), 9))
            found = scanner.scan(f"Some code\n{copy}\nmore code follows here")
            assert [x[0] for x in found] == [name], (name, copy)


def test_sibling_licenses_are_told_apart():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST_COVERAGE)
    expected = {
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "Licensed under the GNU Affero General Public License v3.0": "AGPL-3.0",
        "Licensed under the GPLv2": "GPL-2.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC-ND 3.0": "CC-BY-NC-ND-3.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License": "CC-BY-ND-3.0",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "Licensed under the 3-Clause BSD License": "BSD-3-Clause",
    }
    assert {t: [x[0] for x in scanner.scan(f"Some words. {t}. More words.")] for t in expected} == {
        t: [name] for t, name in expected.items()}
    assert scanner.scan("Licensed under the Apache License, Version 7.0") == []
    assert scanner.scan("It names the GNU Lesser General Public License, Version 2.1, and others") == []


def test_preferences_share_their_prompt(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", None), (None, 0, "user", "lost")]
    chosen = spark.createDataFrame([*start, (1, 3, "assistant", "good"), (2, 0, "user", "same")], schema)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "bad"), (1, 4, "user", "?"), (2, 0, "user", "same")], schema)
    rows = preferences.format_preferences(chosen, rejected).orderBy("conv_id", "turn", "part").collect()
    assert [(r.conv_id, r.turn, r.part) for r in rows] == [
        (1, 0, "prompt"), (1, 1, "prompt"), (1, 2, "prompt"), (1, 3, "chosen"), (1, 3, "rejected"), (1, 4, "rejected"),
        (2, 0, "prompt")]
    assert [r.rendered[r.loss_from:r.loss_to] for r in rows] == ["", "", "", "good<|im_end|>\n", "bad<|im_end|>\n", "", ""]
    assert preferences.format_preferences(chosen.limit(0), rejected.limit(0)).count() == 0


def test_tokenizer_folder_is_a_parameter():
    assert bpe.vocabulary_path("x", "/folder") == os.path.join("/folder", "x")
