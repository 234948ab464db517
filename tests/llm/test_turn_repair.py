"""Conversation repair against brute force.  All turns here are made up for the tests."""

import random
import re
from functools import lru_cache

import pytest

from lodgelens.llm import turn_repair


def cheapest_of_all(initials, faults):
    """The least (cost, edits) over all repairs, found by recursion."""

    @lru_cache(None)
    def rest(at, last, inserted):
        found = [(0, "")] if at == len(initials) and last in "-a" else []
        role = "a" if last == "u" else "u"

        def go(cost, edit, after):
            if after:
                found.append((cost + after[0], edit + after[1]))

        if inserted < 3:
            go(3, "I", rest(at, role, inserted + 1))
        if at < len(initials):
            go(4, "D", rest(at + 1, last, 0))
            if faults[at] in "t-":
                more = 3 if faults[at] == "t" else 0
                go(3 + more, "R", rest(at + 1, role, 0))
                if initials[at] == role or initials[at] == "s" and last == "-":
                    go(more, "K", rest(at + 1, initials[at], 0))
        return min(found, default=None)

    return rest(0, "-", 0)


@pytest.mark.parametrize("piece_turns", [1, 3, 512])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(monkeypatch, piece_turns):
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", piece_turns)
    rng = random.Random(piece_turns)
    for _ in range(1500):
        turns = rng.randint(0, 12)
        initials, faults = "".join(rng.choices("suao", k=turns)), "".join(rng.choices("bdt---", k=turns))
        assert turn_repair.cheapest_edits(initials, faults) == cheapest_of_all(initials, faults)


def repaired_plainly(rows):
    """Counts, audit and repaired turns of one conversation, given as (turn, role, text) in order."""
    faults, seen = "", set()
    for _, role, text in rows:
        text_end = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults += "b" if not text_end else "d" if (role, text) in seen else "-" if text_end[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(r[1][0] if r[1][:1] in ("s", "u", "a") else "o" for r in rows)
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, audit = cheapest_of_all(initials, faults)
    left, at = [], 0
    for edit in audit:
        if edit != "D":
            last = left[-1][0] if left else ""
            role = rows[at][1] if edit == "K" else "assistant" if last.startswith("u") else "user"
            left.append((role, "" if edit == "I" else rows[at][2]))
        at += edit != "I"
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit), left


def test_tables_equal_a_plain_repair(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "PIECE_BITS", 2)
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", 4)
    rng = random.Random(7)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No", "", "\t ", None, "So? ", "Well!", "é", "x" * 100_000]
    made_up = []
    for conv in [None, 2**60 + 1, *range(60)]:
        turns = [None, *rng.sample(range(40), rng.randint(0, 15))]
        made_up += [(conv, turn, rng.choice(roles), rng.choice(texts), 1) for turn in turns]
    made_up += made_up[30:34]  # repeated rows
    table = spark.createDataFrame(made_up, "conv_id bigint, turn bigint, role string, text string, position int")
    audits, repaired = turn_repair.repair_conversations(table.repartition(6))
    found = {}
    for row in repaired.collect():
        found.setdefault(row.conv_id, {})[row.position] = (row.role, row.text)
    result = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert result.keys() == {r[0] for r in made_up}
    for conv, counts in result.items():
        rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in made_up if c == conv),
                      key=lambda r: (r[0] is not None, r[0] or 0))
        expected, left = repaired_plainly(rows)
        assert counts == expected
        assert [found.get(conv, {})[i] for i in range(len(left))] == left
        assert len(found.get(conv, {})) == len(left)


def test_no_turns_give_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert [table.count() for table in turn_repair.repair_conversations(none)] == [0, 0]
