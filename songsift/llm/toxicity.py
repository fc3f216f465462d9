"""Toxic passages: the maximum-scoring segments of a text's word log-odds.

Each word that marks toxic texts, or begins like such words, scores its log-odds, and every
other word a small loss. One linear scan finds all maximal segments. How high a segment must score to mean anything
follows from extreme-value statistics: among ``n`` words without toxic passages, about
``K n exp(-rate S)`` segments reach the score ``S`` by chance.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songsift.llm.text_columns import per_value

_WORD = re.compile(r"[^\W_]+")
_PASSAGE = [T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
            T.StructField("score", T.DoubleType())]
RESULT = T.StructType([T.StructField("score", T.DoubleType()),
                       T.StructField("passages", T.ArrayType(T.StructType(_PASSAGE)))])
#: Lengths of the word beginnings that are scored like words, for languages rich in endings.
STEMS = (4, 5, 6, 7)
#: Words whose scores a worker remembers before it starts afresh.
_MAX_KNOWN = 200_000
#: How finely word scores are counted for the calibration.
_STEP = 0.1
_CONTEXTS = T.ArrayType(T.StructType([T.StructField("word", T.StringType()),
                                      T.StructField("before", T.StringType())]))


def maximal_segments(steps: list[tuple[float, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of alternating losses and gains, in linear time.

    ``steps`` holds (loss before, gain) pairs with positive gains. A result (i, j, score)
    covers the gains i to j, both included. No segment can be made longer or shorter, or
    be joined with a neighbour, and score more.
    """
    total, found = 0.0, []  # first, last, total before, total after, nearest lower start
    for at, (loss, gain) in enumerate(steps):
        total -= loss
        first, left, right = at, total, total + gain
        total = right
        below = len(found) - 1
        while below >= 0:
            if found[below][2] >= left:
                below = found[below][4]
            elif found[below][3] >= right:
                break
            else:
                first, _, left, _, lower = found[below]
                del found[below:]
                below = lower
        found.append((first, at, left, right, below))
    return [(first, last, right - left) for first, last, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Scores of words and beginnings (``begin-``), the loss of any other word, and the
    calibration of segment scores.
    """

    gains: dict[str, float]
    loss: float
    rate: float = 1.0
    chance: float = 1.0
    slope: float = 1.0
    middle: float = 0.0
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def gain(self, word: str) -> float:
        """The highest score of the word and its beginnings, or 0."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= _MAX_KNOWN:
                self._known.clear()
            found = self._known[word] = max(self.gains.get(token, 0.0) for token in (
                word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)))
        return found

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and each segment's first and last word with its score."""
        words = list(map(str.lower, _WORD.findall(text or "")))
        hits = [(i, gain) for i, gain in enumerate(map(self.gain, words)) if gain]
        steps = [(self.loss * (i - before - 1), gain)
                 for (before, _), (i, gain) in zip([(-1, 0), *hits], hits)]
        return len(words), [(hits[a][0], hits[b][0], s) for a, b, s in maximal_segments(steps)]

    def excess(self, score: float, words: int) -> float:
        """By how much a score exceeds what chance makes of so many words."""
        return self.rate * score - float(np.log(self.chance * max(words, 1)))

    def strongest(self, text: str | None) -> float:
        words, found = self.segments(text)
        return self.excess(max((s for *_, s in found), default=0.0), words)

    def assess(self, text: str | None, expected_by_chance: float) -> dict:
        words, found = self.segments(text)
        top = self.excess(max((s for *_, s in found), default=0.0), words)
        least = -float(np.log(expected_by_chance))
        kept = [x for x in found if self.excess(x[2], words) >= least]
        places = [m.span() for m in _WORD.finditer(text)] if kept else []
        return {"score": float(1 / (1 + np.exp(-np.clip(self.slope * (top - self.middle), -40, 40)))),
                "passages": [{"start": places[a][0], "end": places[b][1], "score": s}
                             for a, b, s in kept]}


def _contexts(text: str) -> list[dict]:
    words = list(map(str.lower, _WORD.findall(text)))
    return [{"word": w, "before": b} for b, w in dict.fromkeys(zip(["", *words], words))]


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id",
                 text: str = "text", toxic: str = "toxic", sample: int = 10_000,
                 prior: float = 0.1, least: float = 1.0, significance: float = 3.0,
                 loss: float = 0.1) -> ToxicityModel:
    """Learn word log-odds and their calibration from about ``sample`` labelled texts.

    ``sample`` bounds the labelled texts used, picked by a hash of ``key``. A word counts
    once for every different word before it, so copies of a text don't add up. The
    Dirichlet prior spreads ``prior`` times all counts as the classes' common word
    frequencies. Words and beginnings are kept if their log-odds exceed ``least`` and lie
    ``significance`` standard errors above 0. ``loss`` is what every other word takes off
    a passage's score. Labels other than 0 and 1 are left out. Without toxic examples every score is 0.
    """
    spark = documents.sparkSession
    known = labels.where(F.col(toxic).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
    share = sample / max(known.count(), 1)
    draw = F.pmod(F.xxhash64("key", F.lit("toxicity sample")), F.lit(1 << 30))
    # About ``sample`` ids: small by construction, so the texts need not be shuffled.
    picked = F.broadcast(known.where(draw < int(min(share, 1.0) * (1 << 30))))
    texts = documents.where(F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text")).join(picked, "key")
    pairs = texts.select("toxic", F.explode(per_value(lambda: _contexts, _CONTEXTS)(
        F.col("text"))).alias("pair")).select("toxic", "pair.*")
    counts = (pairs.groupBy("word", "before")
              .agg(F.max("toxic").alias("in_toxic"), F.max(1 - F.col("toxic")).alias("in_clean"))
              .groupBy("word").agg(F.sum("in_toxic").alias("t"), F.sum("in_clean").alias("c")))
    counts = counts.persist()
    n_toxic, n_clean = counts.agg(F.sum("t"), F.sum("c")).first()
    if not n_toxic or not n_clean:
        counts.unpersist()
        return ToxicityModel({}, loss, middle=1e9)
    stems = [F.when(F.char_length("word") > n, F.concat(F.substring("word", 1, n), F.lit("-"))) for n in STEMS]
    tokens = counts.select(F.explode(F.array_compact(F.array("word", *stems))).alias("token"), "t", "c"
                           ).groupBy("token").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    strength = prior * (n_toxic + n_clean)
    alpha = F.lit(prior) * (F.col("t") + F.col("c"))
    in_toxic, in_clean = F.col("t") + alpha, F.col("c") + alpha
    odds = (F.log(in_toxic / (n_toxic + strength - in_toxic))
            - F.log(in_clean / (n_clean + strength - in_clean)))
    gains = dict(tokens.select("token", odds.alias("odds")).where(
        (odds > least) & (odds > significance * F.sqrt(1 / in_toxic + 1 / in_clean))).collect())
    counts.unpersist()
    if not gains:
        return ToxicityModel({}, loss, middle=1e9)
    model = ToxicityModel(gains, loss)
    return _calibrate(spark, model, texts)


def decay_rate(scores: np.ndarray, counts: np.ndarray) -> float:
    """The rate at which ever higher segments of clean words become rarer.

    It is the positive ``x`` at which ``exp(x * score)`` is 1 on average over single words.
    Scores that are never positive, or not negative on average, have no such rate and give 1.
    """
    scores, share = scores[counts > 0], counts[counts > 0] / max(counts.sum(), 1)
    if share @ scores >= 0 or scores.max() <= 0:
        return 1.0
    low, high = 0.0, 1.0
    while share @ np.exp(high * scores) < 1:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * scores) < 1 else (low, middle)
    return high


def _calibrate(spark: SparkSession, model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Fit how often clean texts reach a score, then turn excess scores to probabilities."""
    kind = T.StructType([T.StructField("words", T.LongType()), T.StructField("top", T.DoubleType()),
                         T.StructField("gains", T.ArrayType(T.LongType()))])
    steps = int(max(model.gains.values()) / _STEP) + 2

    def measure(text: str) -> dict:
        words, found = model.segments(text)
        gains = np.array([model.gain(w) for w in map(str.lower, _WORD.findall(text))])
        return {"words": words, "top": max((s for *_, s in found), default=0.0),
                "gains": np.bincount(np.ceil(gains / _STEP).astype(int), minlength=steps).tolist()}

    rows = texts.select("toxic", per_value(lambda: measure, kind)(F.col("text")).alias("m")
                        ).select("toxic", "m.*").collect()
    toxic = np.array([r["toxic"] for r in rows], float)
    words, top = (np.array([r[c] for r in rows], float) for c in ("words", "top"))
    clean = toxic == 0
    gains = sum((np.array(r["gains"]) for r in rows if not r["toxic"]), np.zeros(steps))
    model.rate = decay_rate(np.where(np.arange(steps) > 0, np.arange(steps) * _STEP, -model.loss), gains)
    reached = top[clean & (top > 0)]
    model.chance = float((np.exp(model.rate * reached.min()) * len(reached) if len(reached) else 1.0)
                         / max(words[clean].sum(), 1.0))
    excess = model.rate * top - np.log(model.chance * np.maximum(words, 1))
    # Newton's method for a logistic curve, kept from running off where classes separate.
    x = np.column_stack([np.ones(len(excess)), excess])
    curve = np.array([0.0, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        pull = x.T @ (toxic - p) - 1e-2 * curve
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), pull)
    model.slope = float(max(curve[1], 1e-3))
    model.middle = float(-curve[0] / model.slope)
    return model


def assess_toxicity(spark: SparkSession, text: Column, model: ToxicityModel,
                    expected_by_chance: float = 0.05) -> Column:
    """A struct of the text's toxicity from 0 to 1 and its toxic passages.

    A passage is kept if fewer than ``expected_by_chance`` such segments would turn up in
    a clean text of this length. Offsets count code points. NULL and empty texts have no
    passages and the score of a clean text.
    """
    shared = spark.sparkContext.broadcast(model)
    return per_value(lambda: lambda t: shared.value.assess(t, expected_by_chance), RESULT)(text)
