"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word of a text as toxic or not, from the word, its
beginnings and its neighbours' tags.  Labels exist for whole documents only, so
the labelled tokens it learns from are derived first: in documents marked
toxic, the words whose form hardly ever occurs in unmarked ones.  The forward-
backward algorithm gives each word's probability of being toxic.  Words above
one half form the offending spans, and their summed probability is turned into
the document's score by a logistic curve fitted to the document labels.

The model is fitted in the driver on a bounded sample of labelled documents.
Every document is then scored whole, in parallel.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fitting sample: so many documents of each label, and so many characters of each.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARACTERS = 10_000
# Beginnings of words that serve as features, by length.
BEGINNINGS = (4, 5, 6)
# A feature is used if it is found in so many places.  It marks a token if it is so
# many times more frequent in toxic documents than in the others, and if chance
# would hardly lead to that: the logarithm of the likelihood ratio is this high.
# A place is a word with both neighbours, so that copies of a passage are one.
LEAST_PLACES = 10
MARKING_RATIO = 30
MARKING_CERTAINTY = 10
# Words that one chain holds; a longer text is a row of chains.
CHAIN_WORDS = 64
ROUNDS = 40
# Scored words that a task remembers, and characters scored at a time.
CACHED_WORDS = 200_000
CHARACTERS_AT_ONCE = 1_000_000
# One in so many chains without a marked word is learnt from.
HARMLESS_PART = 5
STEP = 0.5
PENALTY = 1e-4
WORD = re.compile(r"\w+")


def features(word: str) -> list[str]:
    """A word's features: its lower-case form and its beginnings."""
    word = word.lower()
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def chains(scores: np.ndarray) -> np.ndarray:
    """Word scores as rows of CHAIN_WORDS, filled up with zeros."""
    rows = -(-len(scores) // CHAIN_WORDS)
    out = np.zeros(rows * CHAIN_WORDS)
    out[: len(scores)] = scores
    return out.reshape(rows, CHAIN_WORDS)


def forward_backward(scores: np.ndarray, moves: np.ndarray,
                     count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's probability of being toxic, and if asked for, the expected
    number of moves from tag to tag, for chains of log scores and move potentials."""
    n, length = scores.shape
    toxic = np.exp(np.clip(scores, -30, 30))
    ahead, back = np.empty((length, n)), np.empty((length, n))
    before = np.full(n, 0.5)
    for t in range(length):
        one = toxic[:, t] * ((1 - before) * moves[0, 1] + before * moves[1, 1]) if t else toxic[:, t]
        none = (1 - before) * moves[0, 0] + before * moves[1, 0] if t else 1.0
        ahead[t] = before = one / (one + none)
    back[-1] = after = np.full(n, 0.5)
    for t in range(length - 2, -1, -1):
        seen = toxic[:, t + 1] * after
        one, none = moves[1, 1] * seen + moves[1, 0] * (1 - after), moves[0, 1] * seen + moves[0, 0] * (1 - after)
        back[t] = after = one / (one + none)
    both = ahead * back
    marginal = both / (both + (1 - ahead) * (1 - back))
    if not count_moves:
        return marginal.T, None
    left, right = np.stack([1 - ahead[:-1], ahead[:-1]]), np.stack([1 - back[1:], back[1:] * toxic.T[1:]])
    pairs = left[:, None] * moves[:, :, None, None] * right[None]
    return marginal.T, (pairs / pairs.sum((0, 1))).sum((2, 3))


@dataclass
class ToxicityModel:
    """Feature weights, the potentials of moves between tags, and the curve
    from a document's tagged words to its score."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -5.0
    moves: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    curve: tuple[float, float] = (4.0, -4.0)

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    def marginals(self, scores: np.ndarray) -> np.ndarray:
        """Probabilities of the words of many texts, given their scores as chains."""
        return forward_backward(scores, self.moves)[0]

    def document_score(self, tagged: np.ndarray) -> np.ndarray:
        slope, start = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * np.log1p(tagged) + start, -30, 30)))


def _places_of_features(vocabulary: dict[str, int], texts: list[np.ndarray]) -> Counter:
    """In how many places each feature stands; texts are given as their words' numbers."""
    size = len(vocabulary) + 1
    tokens = np.concatenate([np.append(own, size - 1) for own in texts])  # the last number stands between texts
    neighbours = (np.roll(tokens, 1) * 1_000_003 + np.roll(tokens, -1)) % (1 << 31)
    times = np.bincount(np.unique((tokens << 31) + neighbours) >> 31, minlength=size)
    counts: Counter = Counter()
    for word, number in vocabulary.items():
        if times[number]:
            counts.update(dict.fromkeys(features(word), int(times[number])))
    return counts


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit a model to texts and their labels (1: toxic).  Without texts of
    both labels, the model finds no word toxic."""
    labels = np.asarray(labels)
    words = [[sys.intern(w) for w in WORD.findall(t)] for t in texts]  # one object a word, not one a token
    if len(set(labels.tolist())) < 2:
        return ToxicityModel()
    vocabulary = {w: i for i, w in enumerate(sorted({w for own in words for w in own}))}
    numbers = [np.array([vocabulary[w] for w in own], np.int64) for own in words]
    in_clean, in_toxic = (_places_of_features(vocabulary, [n for n, label in zip(numbers, labels, strict=True) if label == wanted])
                          for wanted in (0, 1))
    toxic_per_clean = in_toxic.total() / max(1, in_clean.total())
    expected = {f: (in_clean[f] + 0.5) * toxic_per_clean for f in in_toxic}
    marking = {f for f, n in in_toxic.items() if n >= MARKING_RATIO * expected[f]
               and n * np.log(n / expected[f]) - n + expected[f] >= MARKING_CERTAINTY}
    known = {f: i for i, f in enumerate(sorted(
        f for f in in_toxic.keys() | in_clean.keys() if in_toxic[f] + in_clean[f] >= LEAST_PLACES))}

    used = [[known[f] for f in features(w) if f in known] for w in vocabulary]
    word_of = np.repeat(np.arange(len(used)), [len(u) for u in used])
    feature_of = np.fromiter((f for u in used for f in u), np.int64, len(word_of))
    marks = np.array([any(f in marking for f in features(w)) for w in vocabulary], bool)

    blocks = [chains(n + 1).astype(np.int64) - 1 for n in numbers]  # -1: no word
    tokens = np.concatenate(blocks)
    present = tokens >= 0
    of_toxic = np.repeat(labels.astype(bool), [len(b) for b in blocks])
    tags = np.where(present, marks[tokens] & of_toxic[:, None], False)
    # Most chains hold no marked word; a part of them shows the field what is harmless.
    learnt = tags.any(1) | (np.arange(len(tags)) % HARMLESS_PART == 0)
    tokens, present, tags = tokens[learnt], present[learnt], tags[learnt]
    seen_moves = np.array([[(~tags[:, :-1] & ~tags[:, 1:]).sum(), (~tags[:, :-1] & tags[:, 1:]).sum()],
                           [(tags[:, :-1] & ~tags[:, 1:]).sum(), (tags[:, :-1] & tags[:, 1:]).sum()]], float)

    # Gradient ascent with a step size of its own for each weight.
    weights, bias, moves = np.zeros(len(known)), -3.0, np.zeros((2, 2))
    sums = [np.full(len(known), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    model = ToxicityModel()
    for _ in range(ROUNDS):
        per_word = bias + np.bincount(word_of, weights[feature_of], len(vocabulary))
        marginal, expected = forward_backward(np.where(present, per_word[tokens], -30.0), np.exp(moves), count_moves=True)
        wrong = np.where(present, tags - marginal, 0.0)
        by_word = np.bincount(tokens[present], wrong[present], len(vocabulary))
        slopes = [np.bincount(feature_of, by_word[word_of], len(known)) - PENALTY * weights, by_word.sum(),
                  (seen_moves - expected) * np.array([[0, 1], [1, 1]])]
        sums = [s + g * g for s, g in zip(sums, slopes, strict=True)]
        weights, bias, moves = (
            p + STEP * g / np.sqrt(s) for p, g, s in zip((weights, bias, moves), slopes, sums, strict=True))
    model.weights = {f: float(weights[i]) for f, i in known.items() if abs(weights[i]) > 1e-3}
    model.bias, model.moves = float(bias), np.exp(moves)

    tagged = np.array([t for t, _ in tagged_words(model, words)])
    x, (slope, start) = np.log1p(tagged), model.curve
    for _ in range(500):
        off = labels - 1 / (1 + np.exp(-(slope * x + start)))
        slope, start = slope + 2 * (off * x).mean(), start + 2 * off.mean()
    model.curve = (float(slope), float(start))
    return model


class WordScores(dict):
    """Scores by word, computed when first asked for."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        score = self[word] = self.model.word_score(word)
        return score


def tagged_words(model: ToxicityModel, texts: Iterable[list[str]],
                 scores: WordScores | None = None) -> Iterator[tuple[float, np.ndarray]]:
    """For each text, given as its words, the summed probability of its toxic
    words, and their places."""
    scores = WordScores(model) if scores is None else scores
    rows = [np.fromiter(map(scores.__getitem__, own), np.float64, len(own)) for own in texts]
    blocks = [chains(r - model.bias) + model.bias for r in rows]
    if not blocks:
        return
    marginal = model.marginals(np.concatenate(blocks))
    at = 0
    for own, block in zip(rows, blocks, strict=True):
        p = marginal[at:at + len(block)].reshape(-1)[: len(own)]
        at += len(block)
        places = np.flatnonzero(p > 0.5)
        yield float(p[places].sum()), places


def fit_on_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str) -> ToxicityModel:
    """Fit on SAMPLE_DOCUMENTS texts of each label at most.

    The labelled ids are chosen first, by a hash, so that only their texts
    move.  Null texts and labels are left out.  Of a text with more than
    SAMPLE_CHARACTERS, a stretch of that length is learnt from, wherever a hash
    of the text puts it.
    """
    chosen = [labels.where(F.col(label) == value).select(F.col(doc_id).alias("_chosen"), F.col(label).alias("_label")).orderBy(
        F.xxhash64("_chosen"), "_chosen").limit(SAMPLE_DOCUMENTS) for value in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # 2 * SAMPLE_DOCUMENTS rows at most
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    stretch = F.substring(text, start.cast("int"), F.lit(SAMPLE_CHARACTERS))
    rows = docs.join(sample, F.col(doc_id) == F.col("_chosen")).where(F.col(text).isNotNull()).select(
        stretch, "_label").limit(2 * SAMPLE_DOCUMENTS).collect()
    rows.sort()
    return fit([r[0] for r in rows], [int(r[1]) for r in rows])


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in groups of about CHARACTERS_AT_ONCE."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held > CHARACTERS_AT_ONCE:
            yield group
            group, held = [], 0
    if group:
        yield group


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (start and end character
    of each run of toxic words) to ``docs``.

    Null and empty texts get the score of a text without toxic words.  Nothing
    but the text bears on the score.  Columns of the added names are replaced.
    An empty table gives no rows.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the fitting sample

    @F.pandas_udf("toxicity double, toxic_spans array<struct<start:int,end:int>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value)
        for texts in batches:
            if len(scores) > CACHED_WORDS:
                scores.clear()
            texts = texts.fillna("").tolist()
            found = [x for group in _groups(texts) for x in tagged_words(shared.value, map(WORD.findall, group), scores)]
            spans = []
            for body, (_, places) in zip(texts, found, strict=True):
                own, wanted, last = [], set(places.tolist()), -2
                for i, m in enumerate(WORD.finditer(body) if wanted else ()):
                    if i in wanted:
                        if last == i - 1:
                            own[-1]["end"] = m.end()
                        else:
                            own.append({"start": m.start(), "end": m.end()})
                        last = i
                spans.append(own)
            yield pd.DataFrame({
                "toxicity": shared.value.document_score(np.array([t for t, _ in found])), "toxic_spans": spans})

    return docs.withColumn("_scored", score(F.col(text))).select(
        *docs.columns, "_scored.toxicity", "_scored.toxic_spans")
