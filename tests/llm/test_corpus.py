"""Operators that compare documents with one another, against brute force.
All documents here are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lodgelens.functions.components import connected_components
from lodgelens.llm import line_chunks, metric_search, mixing, sharding, simhash
from lodgelens.llm.words import word_count


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(0)
    rows = [(i, rng.randint(0, 100), "x") for i in range(500)] + [(None, None, "y"), (7, 5, "x"), (7, 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, size bigint, shard_note string").repartition(7)
    result = sharding.shard_by_bytes(docs, "size", ["doc_id"], 8).orderBy("shard", "slot").collect()
    assert len(result) == len(rows)
    ids = [-1 if r.doc_id is None else r.doc_id for r in result]
    assert ids == sorted(ids)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in result:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"] or 0
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(abs(s - sum(sizes.values()) / 8) for s in sizes.values()) <= 100
    assert sharding.shard_by_bytes(docs.limit(0), "size", ["doc_id"], 8).count() == 0


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 50)
    rng = random.Random(0)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (1, None, "empty")], "doc_id bigint, text string, source string")

    def mix(table):
        return {(r.doc_id, r.source): r for r in mixing.mix_sources(
            table, "source", word_count("text"), ["doc_id", "text"], [5, 2, 1], 1.5, 2).collect()}

    result = mix(docs)
    assert len(result) == 3001
    taken, targets, sizes = defaultdict(int), {}, {}
    for r in result.values():
        taken[r.source] += r.copies * r["size"]
        targets[r.source], sizes[r.source] = r.target, r.source_size
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - targets[s]) <= 9 for s in targets)
    # Fill by weight, source by source, until nothing is left over.
    weights, budget = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}, 1.5 * sum(sizes.values())
    expected, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while budget > 1e-6 and open_:
        part, budget = budget / sum(weights[s] for s in open_), 0.0
        for s in list(open_):
            expected[s] += part * weights[s]
            if expected[s] >= 2 * sizes[s]:
                budget += expected[s] - 2 * sizes[s]
                expected[s] = 2.0 * sizes[s]
                open_.remove(s)
    assert all(abs(expected[s] - targets[s]) < 1e-3 for s in sizes)
    assert {k: r.copies for k, r in mix(docs.repartition(5)).items()} == {k: r.copies for k, r in result.items()}
    assert mix(docs.limit(0)) == {}


def brute_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100 + rng.randrange(80), 100 + rng.randrange(80)) for _ in range(50)]
    found = connected_components(spark.createDataFrame([*links, (None, 5)], "a bigint, b bigint"))
    expected = brute_components({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in expected.items() if n != c}


def test_simhash_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_POINTS", 40)
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(250):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    found = [(r.a, r.b) for r in simhash.near_fingerprints(table, 4).collect()]
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert all(((a ^ b) & (2**64 - 1)) for a, b in found)
    assert brute_components(signed, found) == brute_components(signed, pairs)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text + " more"), (9, text), (9, text), (1, "other words entirely here now"), (2, None), (4, " "), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    result = sorted(tuple(r) for r in simhash.near_duplicate_groups(docs).select("doc_id", "component_id").na.fill(-1).collect())
    assert result == [(-1, 2), (1, 1), (2, 2), (3, 3), (4, 2), (5, 3), (9, 3), (9, 3)]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_passages_stay_once(spark):
    rng = random.Random(6)

    def lines(n):
        return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(3, 25))) for _ in range(n)]

    passage = [" ".join(f"p{i}x{j}" for j in range(18)) for i in range(5)]
    rows = [(i, "\n".join([*lines(4), *(passage if i % 3 == 0 else []), *lines(3)])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "short notice"), (103, "short notice"), (None, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    result = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(docs).collect()}
    assert len(result) == len(rows)
    held = [i for i, t in result.items() if t and any(p in t for p in passage)]
    assert held == [0]
    original = dict(rows)
    # The row without an id comes first, so its copy under id 1 is emptied; all else is untouched.
    assert all(result[i] == original[i] for i in original if i is None or i % 3 and i != 1 or i >= 100)
    assert result[1] == ""
    assert line_chunks.remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeats_of_short_lines_and_unspaced_text_go_whole(spark):
    rng = random.Random(8)
    passages = {
        "one word a line": [f"w{rng.randrange(10**6)}" for _ in range(100)],
        "common words": [rng.choice(["yes", "no", "", "end"]) + " " + rng.choice("abcd") for _ in range(100)],
        "one Chinese line": ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(300))],
    }
    rows = []
    for n, passage in enumerate(passages.values()):
        for copy in range(2):
            rows.append((10 * n + copy, "\n".join([f"head {n} {copy}", *passage, f"tail {n} {copy}"])))
    # Lines that stand elsewhere one by one, but together only here.
    rows += [(100 + i, f"item {i}") for i in range(30)] + [(200, "\n".join(f"item {i}" for i in range(30)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    result = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(docs).collect()}
    copies = {10 * n + 1: f"head {n} 1\ntail {n} 1" for n in range(len(passages))}
    assert result == dict(rows) | copies


def test_repeats_of_few_lines_go_whole(spark):
    rng = random.Random(9)

    def lines(n, words):
        return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(words)) for _ in range(n)]

    # Passages of two to six lines, each in two documents.
    rows, expected = [], {}
    for n in range(60):
        passage = lines(2 + n % 5, rng.randint(10, 15))
        for copy in range(2):
            head, tail = lines(2, 7), lines(2, 7)
            rows.append((100 * copy + n, "\n".join([*head, *passage, *tail])))
            expected[100 * copy + n] = "\n".join([*head, *([] if copy else passage), *tail])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(docs).collect()} == expected


def test_chunk_hashes_see_all_lines_in_order():
    def hashes(text):
        table = pd.DataFrame({"_id": [1], "_text_hash": [2], "_text": [text]})
        rows = next(line_chunks._chunk_hashes(iter([table])))
        return list(zip(rows["_line"], rows["_end"], rows["_chunk"], strict=True))

    a, b, c = "a " * 8, "b " * 8, "c " * 8
    [(_, _, first)] = hashes(f"{a}\n{b}\n{c}")
    # The same lines after another one have the same hash; in another order they don't.
    assert (1, 4, first) in hashes(f"{c}\n{a}\n{b}\n{c}")
    assert first not in [h for *_, h in hashes(f"{b}\n{a}\n{c}")]


def test_copies_of_a_passage_have_the_same_boundary():
    rng = random.Random(11)

    def shared_boundaries(text):
        table = pd.DataFrame({"_id": [1], "_text_hash": [2], "_text": [text]})
        rows = next(line_chunks._chunk_hashes(iter([table])))
        return set(rows["_boundary"][rows["_new"]])

    for _ in range(200):
        def lines(n):
            return [" ".join(rng.choice("abcdef") for _ in range(rng.randint(0, 12))) for _ in range(n)]

        passage = "\n".join([*lines(rng.randint(0, 4)), "x " * rng.randint(10, 25), "y " * 10])
        one, other = ("\n".join([*lines(3), passage, *lines(3)]) for _ in range(2))
        assert shared_boundaries(passage) and shared_boundaries(passage) <= shared_boundaries(one) & shared_boundaries(other)


def test_lines_go_only_if_they_equal_earlier_ones(spark, monkeypatch):
    real = line_chunks._chunk_hashes

    def colliding(batches):
        for rows in real(batches):
            yield rows.assign(_chunk=b"the same", _boundary=1)

    monkeypatch.setattr(line_chunks, "_chunk_hashes", colliding)
    texts = ["\n".join(f"{x}{i} " * 20 for i in range(2)) for x in "abc"]
    rows = [(i, text) for i, text in enumerate([*texts, texts[0].split("\n")[0]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    result = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(docs).collect()}
    assert result == dict(rows) | {3: ""}


def test_texts_are_cut_once_if_rows_are_chosen_by_the_result(spark):
    # A made-up passage that stands in two documents.
    rows = [(i, "\n".join([f"head {i}", *(f"p{j} " * 12 for j in range(3))])) for i in range(2)]
    cut = line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    chosen = cut.where((F.col("removed_lines") == 0) | (F.length("text") > 0))
    assert {r.doc_id: r.text for r in chosen.collect()} == dict(rows) | {1: "head 1"}
    assert chosen._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_search_equals_brute_force(spark, monkeypatch):
    for name, value in (("NODE_VECTORS", 60), ("PAGE_VECTORS", 8), ("ROUTING_VECTORS", 5), ("BLOCK_QUERIES", 10)):
        monkeypatch.setattr(metric_search, name, value)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-5, 6, (600, 6))
    vectors[100:250] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [1, 2, None, 4, 5, 6]), (None, [0] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = metric_search.top_by_inner_product(table, table.where("vec_id % 20 = 0"), 7).collect()
    expected = set()
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:7]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert metric_search.top_by_inner_product(table.limit(0), table, 3).count() == 0


def test_search_finds_all_copies_of_the_longest_vector(monkeypatch):
    monkeypatch.setattr(metric_search, "PAGE_VECTORS", 16)
    rng = np.random.default_rng(2)
    for _ in range(40):
        longest = rng.normal(size=64)
        longest = np.floor(1024 * longest / np.linalg.norm(longest)).astype(np.int64)
        vectors = np.vstack([np.tile(longest, (300, 1)), rng.integers(-50, 50, (100, 64))])
        ids = rng.permutation(400)
        length = float(np.sqrt((longest**2).sum()))
        route = metric_search.raised(vectors[-1:], length)[0]
        node = metric_search.Node(ids, vectors, length, route)
        to_route = float(metric_search.distances(np.append(longest, 0.0)[None], route[None])[0, 0])
        # A query that has met ten copies elsewhere looks no farther than they are.
        for reach in (float("inf"), 0.0):
            found = node.search(-1, longest, to_route, reach, 10, length)
            assert sorted(-i for _, i in found) == sorted(ids[:300].tolist())[:10]
