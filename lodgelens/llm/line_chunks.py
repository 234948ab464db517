"""Removal of passages that recur across documents.

A passage is a run of whole lines with at least LEAST_WORDS words.  Texts are
cut at boundaries that their lines choose: a rolling hash runs over every two
successive lines, and within each shortest passage the two with the least value
have a boundary between them.  That depends on the passage's own lines only, so
a passage has the same boundaries wherever it stands, and at least one.  Texts
therefore share passages only where they share boundaries.

From each shared boundary, chunks grow line by line in both directions until
they are passages: from each line on, the fewest lines that make one, and up to
each line, the fewest that do.  Together they cover all of a passage that
recurs, however short or long its lines are, and lines that are common one by
one but stand together for the first time are not taken for one.

Chunks with equal hashes are candidates; their lines are compared byte by byte
before any goes.  The first occurrence of a chunk, by document id and line,
stays; the lines of every other one are removed.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.filter_audit import mark_possible
from lodgelens.session import saved

# Repeats of fewer words stay: notices and set phrases are no copied passages.
LEAST_WORDS = 20
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no blanks between words.
UNSPACED = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
UNSPACED_WORD_CHARACTERS = 2
# Other text without blanks, such as encoded data, counts by its length.
LONG_WORD_CHARACTERS = 16

PRIME = (1 << 127) - 1
MULTIPLIER = 0x1E3779B97F4A7C15F39CC0605CEDC835
LONG = (1 << 63) - 1


def words_in(line: str) -> int:
    """Words of a line, in scripts with and without blanks."""
    unspaced = 0 if line.isascii() else len(UNSPACED.findall(line))
    return max(len(line.split()), unspaced // UNSPACED_WORD_CHARACTERS, len(line) // LONG_WORD_CHARACTERS)


def chunks(lines: list[str]) -> list[tuple[int, int]]:
    """First line and end of every chunk, at most two for each line."""
    words = [0, *accumulate(map(words_in, lines))]
    found, end = [], 0
    for start in range(len(lines)):
        while end <= len(lines) and words[end] - words[start] < LEAST_WORDS:
            end += 1
        if end > len(lines):
            break
        found.append((start, end))
        # Further ends up to which no later line makes a passage.
        last = end + 1
        while last <= len(lines) and words[last] - words[start + 1] < LEAST_WORDS:
            found.append((start, last))
            last += 1
    return found


def boundaries(values: list[int], found: list[tuple[int, int]]) -> list[int]:
    """For each chunk, the line before which its boundary lies: ``values`` has
    the rolling hash over each line and the one before it, and the first line
    with the least value wins.  A chunk of one line is bounded by itself; it
    gets that line's number, negative and less one."""
    chosen, least, seen = [], deque(), 0
    for start, end in found:
        for line in range(max(seen, start + 1), end):
            while least and values[least[-1]] > values[line]:
                least.pop()
            least.append(line)
        seen = max(seen, end)
        while least and least[0] <= start:
            least.popleft()
        chosen.append(least[0] if end - start > 1 else -start - 1)
    return chosen


def _chunk_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every chunk with its hash and that of its boundary; ``_new`` marks the
    first chunk of each boundary."""
    powers = [1, MULTIPLIER]
    for batch in batches:
        rows = []
        for doc, text_hash, text in zip(batch["_id"], batch["_text_hash"], batch["_text"], strict=True):
            lines = text.split("\n")
            found = chunks(lines)
            if not found:
                continue
            hashes = [xxhash.xxh3_128_intdigest(line.encode("utf-8", "replace")) for line in lines]
            rolling = [0]
            for value in hashes:
                rolling.append((rolling[-1] * MULTIPLIER + value) % PRIME)
            pairs = [0, *((x * MULTIPLIER + y) % PRIME for x, y in zip(hashes, hashes[1:]))]
            last = None
            for (a, b), boundary in zip(found, boundaries(pairs, found), strict=True):
                while len(powers) <= b - a:
                    powers.append(powers[-1] * MULTIPLIER % PRIME)
                value = (rolling[b] - rolling[a] * powers[b - a]) % PRIME
                bound = hashes[a] if boundary < 0 else pairs[boundary]
                rows.append((doc, text_hash, a, b, value.to_bytes(16, "little"), bound & LONG, boundary != last))
                last = boundary
        yield pd.DataFrame(rows, columns=["_id", "_text_hash", "_line", "_end", "_chunk", "_boundary", "_new"]).astype(
            {"_id": "Int64"})


def repeated_lines(lines: list[str], matches: Iterable[dict]) -> set[int]:
    """Numbers of the lines in those spans that are equal, byte by byte, to the
    lines of an earlier text; ``_earlier`` has these from ``_from`` on."""
    gone = set()
    for match in matches:
        first, earlier = match["_from"], match["_earlier"].split("\n")
        for span in match["_spans"]:
            start, end = span["_from"], span["_to"]
            if lines[start:end] == earlier[start - first:end - first]:
                gone.update(range(start, end))
    return gone


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and with
    ``removed_lines``, the number of lines that went.

    A null text stays null.  Rows equal in id and text are one document and
    lose the same lines; other rows may share an id.  Repeats within a text
    count like repeats across texts.  A column named ``removed_lines`` is
    replaced.  An empty table gives no rows.

    Whole texts move only if they may lose lines; a Bloom filter of bounded size
    tells the others, which stay where they are.
    """
    docs = docs.drop("removed_lines")
    keyed = docs.select(
        F.col(doc_id).cast("bigint").alias("_id"), F.xxhash64(text).alias("_text_hash"), F.col(text).alias("_text"))
    places = saved(keyed.where(F.col("_text").isNotNull()).mapInPandas(
        _chunk_hashes, "_id bigint, _text_hash bigint, _line int, _end int, _chunk binary, _boundary bigint, _new boolean"),
        "chunks")
    shared = places.where("_new").groupBy("_boundary").agg(F.count(F.lit(1)).alias("_times")).where("_times > 1")
    # One kind of join at every size, so that the work grows in proportion.
    grown = saved(places.join(shared.hint("merge"), "_boundary", "left_semi").drop("_boundary", "_new"), "chunks-at-shared-boundaries")
    # Repeated rows make their chunks look repeated here; below, they turn out to be one occurrence.
    # Written, so that the join knows their size and can split a chunk that is very common.
    firsts = saved(grown.groupBy("_chunk").agg(
        F.min(F.struct("_id", "_text_hash", "_line", "_end")).alias("_first"), F.count(F.lit(1)).alias("_times")).where(
        "_times > 1").select(F.col("_chunk").alias("_first_chunk"), "_first"), "repeated-chunks")
    same_text = F.col("_id").eqNullSafe(F.col("_first._id")) & (F.col("_text_hash") == F.col("_first._text_hash"))
    later = grown.join(firsts.hint("merge"), grown["_chunk"] == firsts["_first_chunk"]).where(
        ~(same_text & (F.col("_line") == F.col("_first._line"))))
    # An occurrence that overlaps the first one leaves that whole.
    start = F.when(same_text, F.greatest("_line", "_first._end")).otherwise(F.col("_line"))
    # Chunks that lie in an earlier text as they do here are compared with it in one piece.
    matches = saved(later.groupBy(
        F.col("_id").alias("_cut_id"), F.col("_text_hash").alias("_cut_hash"), F.col("_first._id").alias("_first_id"),
        F.col("_first._text_hash").alias("_first_hash"), (F.col("_first._line") - F.col("_line")).alias("_offset")).agg(
        F.min(start).alias("_from"), F.max("_end").alias("_to"),
        F.collect_set(F.struct(start.alias("_from"), F.col("_end").alias("_to"))).alias("_spans")), "matches")

    def key(doc: str, text_hash: str) -> Column:
        return F.xxhash64(F.col(doc).cast("bigint"), text_hash).alias("_key")

    earlier = mark_possible(keyed.select("*", key("_id", "_text_hash")), matches.select(
        "_first_id", "_first_hash").distinct().select(key("_first_id", "_first_hash")), "_key", 1, "_is_first").where("_is_first").groupBy(
        "_id", "_text_hash").agg(F.first("_text").alias("_text"))
    lines = F.slice(F.split("_text", "\n", -1), F.col("_from") + F.col("_offset") + 1, F.col("_to") - F.col("_from"))
    # Written, so that the chunks' shuffles are over before whole texts move.
    cuts = saved(matches.join(earlier.hint("merge"), matches["_first_id"].eqNullSafe(earlier["_id"]) & (
        matches["_first_hash"] == earlier["_text_hash"])).groupBy("_cut_id", "_cut_hash").agg(F.collect_list(F.struct(
            "_from", "_spans", F.concat_ws("\n", lines).alias("_earlier"))).alias("_cuts")), "cuts")

    @F.pandas_udf("text string, removed_lines int")
    def cut(texts: pd.Series, matches: pd.Series) -> pd.DataFrame:
        rows = []
        for body, found in zip(texts, matches, strict=True):
            if body is None or found is None:
                rows.append((body, 0))
                continue
            lines = body.split("\n")
            gone = repeated_lines(lines, found)
            rows.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
        return pd.DataFrame(rows, columns=["text", "removed_lines"])

    hashed = docs.withColumn("_text_hash", F.xxhash64(text))
    marked = mark_possible(hashed.select("*", key(doc_id, "_text_hash")), cuts.select(key("_cut_id", "_cut_hash")), "_key", 1,
                           "_may_lose")
    joined = marked.where("_may_lose").join(
        cuts.hint("merge"), marked[doc_id].cast("bigint").eqNullSafe(cuts["_cut_id"])
        & (marked["_text_hash"] == cuts["_cut_hash"]), "left")
    # Declared nondeterministic, so that a filter on the result doesn't cut every text a second time.
    shorter = joined.withColumn("_cut", cut.asNondeterministic()(F.col(text), F.col("_cuts"))).select(
        *[F.col("_cut.text").alias(text) if c == text else F.col(c) for c in docs.columns], "_cut.removed_lines")
    return shorter.union(marked.where(~F.col("_may_lose")).select(*docs.columns, F.lit(0).alias("removed_lines")))
