"""Byte-level BPE encoding and decoding of whole texts.

Pre-tokenisation cuts a text into pieces before any merging: contractions
('s 't 're 've 'm 'll 'd), runs of letters, of digits or of other characters,
each with one blank before it if there is one, and white space.  Here a small
automaton does it on arrays instead of a regular expression.  A table turns
code points into character classes; each class is a function from state to
state; and the composition of such functions is associative.  So the
functions of a long text are composed in parallel, block by block, and the
state before every character follows by table look-up.  State and class say
whether a new piece starts.

Each piece is merged once and then comes from a cache.
"""

from __future__ import annotations

import base64
import functools
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

# Character classes.  An apostrophe that a contraction's letters follow has a
# class of its own, by the number of these letters.
LETTER, DIGIT, OTHER, BLANK, SPACE, APOSTROPHE_1, APOSTROPHE_2, TEXT_END = range(8)
# States: what the last character belonged to.  AWAIT_1 and AWAIT_2 are inside
# a contraction with so many letters to come; FRESH follows a whole piece.
IN_LETTERS, IN_DIGITS, IN_OTHERS, AFTER_BLANK, AFTER_SPACE, AWAIT_1, AWAIT_2, FRESH = range(8)

# For each class, the next state after each of the states above.
NEXT_STATE = np.array([
    [IN_LETTERS] * 5 + [FRESH, AWAIT_1, IN_LETTERS],
    [IN_DIGITS] * 8,
    [IN_OTHERS] * 8,
    [AFTER_BLANK] * 8,
    [AFTER_SPACE] * 8,
    [AWAIT_1, AWAIT_1, IN_OTHERS, IN_OTHERS] + [AWAIT_1] * 4,
    [AWAIT_2, AWAIT_2, IN_OTHERS, IN_OTHERS] + [AWAIT_2] * 4,
    [FRESH] * 8,
], dtype=np.uint8)
# For each class, the states in which the character continues a piece.
CONTINUES = {
    LETTER: (IN_LETTERS, AFTER_BLANK, AWAIT_1, AWAIT_2), DIGIT: (IN_DIGITS, AFTER_BLANK),
    OTHER: (IN_OTHERS, AFTER_BLANK), APOSTROPHE_1: (IN_OTHERS, AFTER_BLANK), APOSTROPHE_2: (IN_OTHERS, AFTER_BLANK),
    BLANK: (AFTER_BLANK, AFTER_SPACE), SPACE: (AFTER_BLANK, AFTER_SPACE), TEXT_END: (),
}
# Unicode white space; Python's str.isspace also has U+001C to U+001F.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
END_MARK = 0x110000  # stands between texts; no code point
# Pieces held by a task's cache before it starts anew, and characters cut up at a time.
CACHED_PIECES = 200_000
CHARACTERS_AT_ONCE = 500_000
# Rows of a result batch.
ROWS_AT_ONCE = 200
# Ids from one kept offset to the next.
OFFSET_STEP = 256


@functools.cache
def _class_table() -> np.ndarray:
    """The class of every code point."""
    first = {"L": LETTER, "N": DIGIT}
    table = np.fromiter(
        (first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(END_MARK)), np.uint8, END_MARK)
    table = np.append(table, np.uint8(TEXT_END))
    table[WHITE_SPACE] = SPACE
    table[0x20] = BLANK
    return table


@functools.cache
def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that classes compose to: their state tables, the number
    of each class's own function, and the number of "a, then b" at [a, b]."""
    functions = [tuple(range(8))]
    numbers = {functions[0]: 0}
    for row in NEXT_STATE:
        numbers.setdefault(tuple(row.tolist()), len(numbers))
    functions = list(numbers)
    for f in functions:  # grows while it is read, until nothing new turns up
        for g in list(functions):
            for h in (tuple(g[s] for s in f), tuple(f[s] for s in g)):
                if h not in numbers:
                    numbers[h] = len(functions)
                    functions.append(h)
    composed = np.zeros((len(functions), 256), np.uint8)  # rows of 256: "a, then b" lies at 256 * a + b
    for a, f in enumerate(functions):
        composed[a, :len(functions)] = [numbers[tuple(g[s] for s in f)] for g in functions]
    own = np.array([numbers[tuple(row.tolist())] for row in NEXT_STATE], np.uint8)
    return np.array(functions, np.uint8), own, composed


def states_before(classes: np.ndarray) -> np.ndarray:
    """The automaton's state before each character.

    The classes are laid out as blocks side by side.  One pass over the block
    length composes the functions of all blocks at once; the blocks' own
    functions, composed in turn, give each block's first state.
    """
    functions, own, composed = _monoid()
    n = len(classes)
    length = max(1, int(n**0.5))
    blocks = -(-n // length)
    steps = np.zeros(blocks * length, np.uint8)  # 0: the function that changes nothing
    steps[:n] = own[classes]
    steps = np.ascontiguousarray(steps.reshape(blocks, length).T)
    reached = np.zeros((length + 1, blocks), np.uint8)
    for i in range(length):
        reached[i + 1] = composed.take((reached[i].astype(np.uint16) << 8) + steps[i])
    start, starts = FRESH, np.empty(blocks, np.uint8)
    for b, whole in enumerate(reached[length].tolist()):
        starts[b] = start
        start = int(functions[whole, start])
    return functions.take((reached[:length].astype(np.uint16) << 3) + starts).T.reshape(-1)[:n]


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Where pieces start in an array of code points, in which END_MARK
    follows every text (and counts as a piece)."""
    classes = _class_table()[points]
    quotes = np.flatnonzero(points[:-2] == ord("'")) if len(points) > 2 else np.empty(0, np.int64)
    if len(quotes):
        one, two = points[quotes + 1], points[quotes + 2]
        classes[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = APOSTROPHE_1
        for pair in ("re", "ve", "ll"):
            classes[quotes[(one == ord(pair[0])) & (two == ord(pair[1]))]] = APOSTROPHE_2
    continues = np.zeros((8, 8), bool)
    for kind, states in CONTINUES.items():
        continues[kind, list(states)] = True
    starts = ~continues.take((classes << 3) + states_before(classes))
    # White space before a text's next word leaves its last character to that word, or alone.
    white = (classes == BLANK) | (classes == SPACE)
    inner = ~white & (classes != TEXT_END)
    starts[1:-1] |= white[1:-1] & white[:-2] & inner[2:]
    return np.flatnonzero(starts)


def pieces_of(texts: list[str]) -> Iterator[list[str]]:
    """Each text's pieces, in order; together they are the text."""
    group, held = [], 0
    for text in [*texts, None]:
        if group and (text is None or held + len(text) > CHARACTERS_AT_ONCE):
            joined = "".join(group)
            lengths = np.array([len(t) for t in group])
            points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            ends = np.cumsum(lengths)
            starts = piece_starts(np.insert(points, ends, END_MARK))
            # Back to places in the joined text: less one for every end mark before.
            marks = ends + np.arange(len(ends))
            which = np.searchsorted(marks, starts)
            is_mark = marks[np.minimum(which, len(marks) - 1)] == starts
            places = (starts - which)[~is_mark]
            per_text = np.bincount(which[~is_mark], minlength=len(group))
            cuts = places.tolist()
            pieces = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)], strict=False)]
            at = 0
            for count in per_text.tolist():
                yield pieces[at:at + count]
                at += count
            group, held = [], 0
        if text is not None:
            group.append(text)
            held += len(text)


class PieceCache(dict):
    """Packed ids by piece; a piece asked for the first time is merged."""

    def __init__(self, vocab: Vocabulary) -> None:
        super().__init__()
        self.vocab = vocab

    def __missing__(self, piece: str) -> bytes:
        parts = self.vocab.merge(piece.encode("utf-8", "replace"))
        ids = self[piece] = b"".join(map(self.vocab.packed.__getitem__, parts))
        return ids


class Vocabulary:
    """Ranks of byte strings, read from a file with one base64 token and its
    rank a line."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.pieces = PieceCache(self)

    def merge(self, piece: bytes) -> list[bytes]:
        """Merge the neighbours of lowest rank, leftmost first, while any two have a rank."""
        ranks = self.ranks
        if piece in ranks:
            return [piece]
        if len(piece) > 200:
            return self._merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        none = len(ranks) + (1 << 32)
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs:
            best = min(pairs)
            if best == none:
                break
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        return parts

    def _merge_long(self, piece: bytes) -> list[bytes]:
        """The same for long pieces, with a heap and linked neighbours."""
        import heapq

        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # of the part that starts here; 0: merged into an earlier one
        before = list(range(-1, n))
        waiting = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(waiting)

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n and (r := ranks.get(piece[i:end[end[i]]])) is not None:
                heapq.heappush(waiting, (r, i, end[end[i]]))

        while waiting:
            _, i, stop = heapq.heappop(waiting)
            if not end[i] or end[i] >= n or end[end[i]] != stop:
                continue  # one of the two has changed since
            end[end[i]], end[i] = 0, stop
            if stop < n:
                before[stop] = i
            offer(i)
            offer(before[i])
        out, i = [], 0
        while i < n:
            out.append(piece[i:end[i]])
            i = end[i]
        return out

    def encode(self, pieces: list[str]) -> bytes:
        """The pieces' ids as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where every OFFSET_STEP-th id starts in the text's bytes."""
        sizes = self.sizes.take(ids)
        return (np.cumsum(sizes) - sizes)[::OFFSET_STEP]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decode_range(self, ids: np.ndarray, offsets: np.ndarray, start: int, stop: int | None) -> bytes:
        """Bytes ``start`` to ``stop`` of the text, from the ids around them only."""
        if not len(ids) or stop is not None and stop <= start:
            return b""
        first = int(np.searchsorted(offsets, start, "right")) - 1
        last = len(ids) if stop is None else int(np.searchsorted(offsets, stop)) * OFFSET_STEP
        skipped = int(offsets[first])
        return self.decode(ids[first * OFFSET_STEP:last])[start - skipped:None if stop is None else stop - skipped]


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per Python process."""
    return Vocabulary(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder comes from TOKENIZER_DIR if not given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _with_columns(docs: DataFrame, columns: list[str], new: list[StructField], compute: Callable[..., list[pa.Array]],
                  keep: list[str] | None = None) -> DataFrame:
    """Add the columns that ``compute`` makes of the values of ``columns``, to
    all others or to those named in ``keep``.

    Rows come in large batches and leave in small ones, so that results don't
    pile up in memory."""
    keep = docs.columns if keep is None else keep

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = compute(*[part.column(batch.schema.get_field_index(c)).to_pylist() for c in columns])
                kept = [part.column(batch.schema.get_field_index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=[*keep, *[f.name for f in new]])

    return docs.mapInArrow(add, StructType([*[docs.schema[c] for c in keep], *new]))


ENCODED = [StructField("ids", BinaryType()), StructField("offsets", ArrayType(LongType()))]


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` and ``offsets`` to ``docs``, which must not have them yet.

    ``ids`` holds the text's ids packed as little-endian unsigned 32-bit
    integers.  ``offsets`` holds the byte of the UTF-8 text at which every
    OFFSET_STEP-th id starts, so that a part of a text can be decoded without
    what comes before it.  A null or empty text has no ids; an empty table
    gives no rows.  ``path`` must be readable on every executor.
    """

    def encode(texts: list[str | None]) -> list[pa.Array]:
        vocab = vocabulary(path)
        ids = [vocab.encode(pieces) for pieces in pieces_of([t or "" for t in texts])]
        return [pa.array(ids, pa.binary()),
                pa.array([vocab.offsets(np.frombuffer(i, "<u4")) for i in ids], pa.list_(pa.int64()))]

    return _with_columns(docs, [text], ENCODED, encode)


def encode_and_check(docs: DataFrame, path: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``ids`` and ``offsets`` as above, and
    ``decodes``: whether the ids decode to the text's very bytes.

    One Python process encodes and decodes with one vocabulary, and texts don't
    travel back."""

    def encode(texts: list[str | None]) -> list[pa.Array]:
        vocab = vocabulary(path)
        ids = [np.frombuffer(vocab.encode(pieces), "<u4") for pieces in pieces_of([t or "" for t in texts])]
        same = [vocab.decode(i) == (t or "").encode() for i, t in zip(ids, texts, strict=True)]
        return [pa.array([i.tobytes() for i in ids], pa.binary()),
                pa.array([vocab.offsets(i) for i in ids], pa.list_(pa.int64())), pa.array(same, pa.bool_())]

    return _with_columns(docs, [text], [*ENCODED, StructField("decodes", BooleanType())], encode, keep)


def decode_ids(encoded: DataFrame, path: str, ids: str = "ids", start: int = 0, stop: int | None = None,
               offsets: str = "offsets") -> DataFrame:
    """Add ``decoded``, the bytes that packed ``ids`` stand for; null ids give no bytes.

    With ``start`` or ``stop``, counted in bytes of the text from 0, only that
    part is decoded; this needs the ``offsets`` of the encoding.
    """
    if start < 0 or stop is not None and stop < 0:
        raise ValueError("start and stop count from the beginning of the text")

    def decode(many: list[bytes | None]) -> list[pa.Array]:
        vocab = vocabulary(path)
        return [pa.array([vocab.decode(np.frombuffer(i or b"", "<u4")) for i in many], pa.binary())]

    def decode_part(many: list[bytes | None], places: list[list[int] | None]) -> list[pa.Array]:
        vocab = vocabulary(path)
        return [pa.array([vocab.decode_range(np.frombuffer(i or b"", "<u4"), np.array(p or [], np.int64), start, stop)
                          for i, p in zip(many, places, strict=True)], pa.binary())]

    new = [StructField("decoded", BinaryType())]
    if start == 0 and stop is None:
        return _with_columns(encoded, [ids], new, decode)
    return _with_columns(encoded, [ids, offsets], new, decode_part)
