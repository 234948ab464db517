"""The filter audit against a plain version that applies the filters one by one.
All documents here are made up for the tests."""

import random
import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from lodgelens.llm import filter_audit

DOCUMENTS = "doc_id bigint, source string, text string, failed int, part string"


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in (
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", bool(re.search(r"[#$%&*|]", text)))) if fails}


def audited_one_by_one(rows):
    """(part, order, step) to the counts, from (part, failed filters, good, toxic) of each document."""
    expected = {}
    for part in {r[0] for r in rows}:
        own, removals = [r for r in rows if r[0] == part], defaultdict(int)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[1]], [r for r in left if letter not in r[1]]
                removals[letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in r[1] for r in own) - len(gone), sum(r[1] == {letter} for r in own),
                    sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (its_part, order, step), counts in expected.items():
            if its_part == part:
                counts.append(removals[order[step - 1]])
    return {key: tuple(counts) for key, counts in expected.items()}


def made_up_documents():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["word", "Word", "a", "b%", "\t", "longer", "é", *map(str, range(60))], k=rng.randint(0, 120)))
             for _ in range(60)]
    texts += [None, "", " \n ", "x " * 200_000, "UPPER CASE"]
    rows = [(i, rng.choice(["web", "books", None, ""]), rng.choice(texts), 9, "not the part") for i in range(400)]
    return [*rows, rows[5], rows[5], (None, "web", texts[0], 9, ""), (None, "web", texts[0], 9, "")]


def test_audit_equals_filters_applied_one_by_one(spark):
    rows = made_up_documents()
    least = {}
    for doc_id, _, text, *_ in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    plain = []
    for doc_id, source, text, *_ in rows:
        repeated = {"E"} if doc_id is not None and least[text or ""] < doc_id else set()
        plain.append((source or "", failures(text or "") | repeated, (doc_id or 0) % 3 == 1, (doc_id or 0) % 7 == 1))
    failed = filter_audit.failed_filters(spark.createDataFrame(rows, DOCUMENTS).repartition(5))
    number = F.coalesce("doc_id", F.lit(0))
    result = filter_audit.audit_filters(failed.withColumns({"good": number % 3 == 1, "toxic": number % 7 == 1})).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in result} == audited_one_by_one(plain)
    assert len(result) == 3 * 120 * 5


def test_full_bloom_filter_changes_nothing(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_documents(), DOCUMENTS)
    expected = sorted(map(tuple, filter_audit.failed_filters(docs).collect()), key=str)
    monkeypatch.setattr(filter_audit, "BUCKET_COUNTERS", 8)
    assert sorted(map(tuple, filter_audit.failed_filters(docs).collect()), key=str) == expected


def test_bloom_filter_clears_unique_texts(spark):
    hashes = spark.range(5000).select(F.xxhash64(F.greatest("id", F.lit(10))).alias("h"))
    found = filter_audit.possible_repeats(hashes, hashes, "h")
    assert found.where(F.col("h") == F.xxhash64(F.lit(10).cast("bigint"))).count() == 11
    assert found.count() < 1000


def test_no_documents_have_no_parts(spark):
    failed = filter_audit.failed_filters(spark.createDataFrame([], DOCUMENTS))
    assert filter_audit.audit_filters(failed.withColumns({"good": F.lit(True), "toxic": F.lit(True)})).count() == 0
