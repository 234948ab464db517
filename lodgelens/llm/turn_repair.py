"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation has an optional system turn and then user and assistant
turns in alternation.  It is reached by the cheapest edits of the given turns:
keep, change the role, delete, or insert an empty turn.

Edits are chosen by a shortest path over (turn, last role).  A path weighs one
integer.  Its high digits hold the cost.  Below them, a digit for each edit
spells the edits in order, filled up with zeros at the end.  The lowest digits
count the edits, so that the next one finds its place; they never decide, as
paths equal in all edits have equally many.  The least integer is thus the
cheapest path and, among equally cheap ones, the first in the alphabet.

A long conversation is cut into pieces of PIECE_TURNS turns.  The shortest paths
through a piece, from each role to each, serve as edges of the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.words import SPACES
from lodgelens.session import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
CHANGE_COST, DELETE_COST, CUT_OFF_COST = 3, 4, 3
# Edits by their digits, in alphabetical order; zero ends the text.
DIGITS = "-" + "".join(sorted((KEEP, REROLE, DELETE, INSERT)))
DIGIT_BITS = 3
COUNT_BITS = 48
PIECE_BITS = 9
PIECE_TURNS = 1 << PIECE_BITS
# The last role of what is repaired so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
LEGAL_PAIRS = ("su", "ua", "au")
# The most edits for each turn: two insertions and the turn's own.
EDITS_PER_TURN = 3
ROWS_AT_ONCE = 10_000


class Paths:
    """Least weights of the paths to each last role, with room for ``turns`` turns."""

    def __init__(self, turns: int, start: int = NOTHING) -> None:
        self.letters = DIGIT_BITS * EDITS_PER_TURN * (turns + 1)
        self.least: list[int | None] = [None] * 4
        self.least[start] = 0

    def after(self, weight: int, cost: int, letters: int, count: int) -> int:
        """The weight of a path with ``count`` more edits, given as their digits."""
        end = self.letters - DIGIT_BITS * ((weight & ((1 << COUNT_BITS) - 1)) + count)
        return weight + (cost << self.letters + COUNT_BITS) + (letters << end + COUNT_BITS) + count

    def parts(self, weight: int) -> tuple[int, int, int]:
        """A path's cost, its edits' digits, and their count."""
        count = weight & ((1 << COUNT_BITS) - 1)
        letters = (weight >> COUNT_BITS) & ((1 << self.letters) - 1)
        return weight >> self.letters + COUNT_BITS, letters >> self.letters - DIGIT_BITS * count, count

    def step(self, edges: list[tuple[int, int, int, int, int]], stay: bool = False) -> None:
        """Follow edges (from, to, cost, digits, count), which all lie between
        the same two turns; with ``stay``, paths may also go on without one."""
        least = list(self.least) if stay else [None] * 4
        for start, end, cost, letters, count in edges:
            if self.least[start] is not None:
                weight = self.after(self.least[start], cost, letters, count)
                if least[end] is None or weight < least[end]:
                    least[end] = weight
        self.least = least

    def insert(self) -> None:
        """Empty turns may be inserted here; more than two never pay."""
        self.step(INSERT_USER, stay=True)
        self.step(INSERT_ASSISTANT, stay=True)


def _edge(start: int, end: int, edit: str, cost: int) -> tuple[int, int, int, int, int]:
    return start, end, cost, DIGITS.index(edit), 1


TO_USER, TO_ASSISTANT = [(role, USER) for role in (NOTHING, SYSTEM, ASSISTANT)], [(USER, ASSISTANT)]
INSERT_USER = [_edge(*move, INSERT, CHANGE_COST) for move in TO_USER]
INSERT_ASSISTANT = [_edge(*move, INSERT, CHANGE_COST) for move in TO_ASSISTANT]


def _turn_edges(initial: str, fault: str) -> list[tuple[int, int, int, int, int]]:
    deleted = [_edge(role, role, DELETE, DELETE_COST) for role in range(4)]
    if fault in "bd":
        return deleted
    more = CUT_OFF_COST if fault == "t" else 0
    kept = {"s": [(NOTHING, SYSTEM)], "u": TO_USER, "a": TO_ASSISTANT}.get(initial, [])
    return [*deleted, *[_edge(*move, REROLE, CHANGE_COST + more) for move in TO_USER + TO_ASSISTANT],
            *[_edge(*move, KEEP, more) for move in kept]]


# The edges of a turn by its role's initial (o: any other) and its fault (-: none).
TURN_EDGES = {initial + fault: _turn_edges(initial, fault) for initial in "suao" for fault in "bdt-"}


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """The least cost of repairing turns, and the initials of the edits.

    Each turn has a role initial (s, u, a, o) and a fault (b: blank, d:
    duplicate, t: cut off, -: none)."""
    turns = list(map(str.__add__, initials, faults))
    whole = Paths(len(turns))
    for at in range(0, len(turns), PIECE_TURNS):
        piece, edges = turns[at:at + PIECE_TURNS], []
        for start in (role for role in range(4) if whole.least[role] is not None):
            paths = Paths(len(piece), start)
            for turn in piece:
                paths.insert()
                paths.step(TURN_EDGES[turn])
            edges += [(start, end, *paths.parts(w)) for end, w in enumerate(paths.least) if w is not None]
        whole.step(edges)
    whole.insert()
    cost, letters, count = whole.parts(min(whole.least[end] for end in (NOTHING, ASSISTANT) if whole.least[end] is not None))
    return cost, "".join(DIGITS[int(digit)] for digit in f"{letters:o}") if count else ""


def repaired_turns(initials: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns that edits leave: the place of the given turn (None: inserted) and its new role (None: as it was)."""
    at, last = 0, NOTHING
    for edit in audit:
        if edit == DELETE:
            at += 1
            continue
        if edit == KEEP and initials[at] == "s":
            last = SYSTEM
        else:
            last = ASSISTANT if last == USER else USER
        role = None if edit == KEEP else "assistant" if last == ASSISTANT else "user"
        yield (None if edit == INSERT else at), role
        at += edit != INSERT


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, pieces in batch[["conversation", "pieces"]].itertuples(index=False):
            initials, faults = ("".join(p[name] for p in pieces) for name in ("initials", "faults"))
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials))
            rows.append((key, illegal, *cheapest_edits(initials, faults), initials, [p["first"] for p in pieces],
                         [len(p["faults"]) for p in pieces]))
        yield pd.DataFrame(rows, columns=["conversation", "illegal", "cost", "audit", "initials", "firsts", "lengths"])


def _outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each turn of the repaired conversations."""
    for batch in batches:
        rows = []
        for key, initials, audit, firsts, lengths in batch[
                ["conversation", "initials", "audit", "firsts", "lengths"]].itertuples(index=False):
            numbers = [first + i for first, length in zip(firsts, lengths, strict=True) for i in range(length)]
            for position, (at, role) in enumerate(repaired_turns(initials, audit)):
                rows.append((key, position, None if at is None else numbers[at], role))
                if len(rows) == ROWS_AT_ONCE:
                    yield _outline_rows(rows)
                    rows = []
        yield _outline_rows(rows)


def _outline_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conversation", "position", "number", "new_role"]).astype({"number": "Int64"})


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The first table has one row for each conversation: ``conv_id``, ``gaps``
    (turn numbers missing between the least and the greatest), the turns that
    are ``blank``, ``duplicate`` (role and text stood before) or cut off
    (``truncated``), each counted by its first fault, the neighbouring turns
    with ``illegal`` roles, the ``cost`` of the repair and its edits' initials
    (``audit``).  The second has the repaired turns: ``conv_id``, ``position``
    from 0, ``role`` and ``text``.

    Turns stand in order of number (null first), then role, then a hash of the
    text.  Null roles and texts count as one space.  Rows with a null ``conv_id``
    form one conversation.  Other columns are ignored; no rows give two empty tables.
    """
    blank = F.lit(" ")
    texts = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text")]
    # Numbered where they lie: a conversation's turns may be spread over several tasks.
    laid = saved(texts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "number", F.monotonically_increasing_id()), "turns")
    message = ["conv_id", "role", F.sha2("text", 256).alias("digest")]
    firsts = laid.groupBy(*message).agg(F.min("number").alias("number")).select("number", F.lit(True).alias("first"))
    last = F.substring(F.regexp_replace("text", f"{SPACES}$", ""), -1, 1)
    seen = laid.select("conv_id", "turn", "number", F.substring("role", 1, 1).alias("initial"), last.alias("last")).join(
        firsts, "number", "left")
    fault = (F.when(F.col("last") == "", "b").when(F.col("first").isNull(), "d")
             .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"))
    marked = saved(seen.select(
        "conv_id", "turn", "number", F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o").alias("initial"),
        fault.alias("fault")), "marked-turns")

    def spelled(column: str) -> Column:
        return F.array_join(F.transform("turns", lambda t: t[column]), "").alias(column + "s")

    # A piece has PIECE_TURNS turns at most, so no group grows with its conversation.
    pieces = marked.groupBy("conv_id", F.shiftright("number", PIECE_BITS)).agg(
        F.sort_array(F.collect_list(F.struct("number", "initial", "fault"))).alias("turns")).select(
        "conv_id", F.struct(F.col("turns")[0]["number"].alias("first"), spelled("initial"), spelled("fault")).alias("piece"))
    planned = pieces.groupBy(F.col("conv_id").cast("string").alias("conversation")).agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    plans = saved(planned.mapInPandas(
        _plan, "conversation string, illegal bigint, cost bigint, audit string, initials string, "
               "firsts array<bigint>, lengths array<bigint>"), "repair-plans")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(name) for f, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))])
    audits = counts.join(plans, F.col("conv_id").cast("string").eqNullSafe(F.col("conversation"))).select(
        *counts.columns, "illegal", "cost", "audit")
    outline = plans.mapInPandas(_outline, "conversation string, position bigint, number bigint, new_role string")
    repaired = outline.join(laid.select("number", "role", "text"), "number", "left").select(
        F.col("conversation").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "position", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return audits, repaired
