"""Language identification with error-correcting output codes.

Every language gets a binary codeword. One linear classifier per bit reads hashed
byte n-grams and says how far it leans to 1 or 0. Decoding adds up, per language, the
loss of each bit against its codeword; the language with the least loss wins. Two
codewords at nearly the same loss make the answer ambiguous.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songsift.llm.text_columns import per_value

#: The answer for a text without any letter.
UNDETERMINED = "und"
BUCKETS = 1 << 12
#: Bytes counted at a time, so that a text of any length needs little memory.
_SLICE = 1 << 20
#: Upper-case ASCII letters become lower case and everything else in ASCII a space.
_FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
              for b in range(256))
_LETTER = re.compile(r"[^\W\d_]")

PREDICTION = T.StructType([
    T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("ambiguous", T.BooleanType())])


def ngram_profile(text: str) -> np.ndarray:
    """Relative weights of a text's hashed 1- to 3-byte sequences, of Euclidean length 1."""
    folded, counts = text.encode().translate(_FOLD), np.zeros(BUCKETS)
    for at in range(0, len(folded), _SLICE):
        part = np.frombuffer(folded[max(0, at - 2):at + _SLICE], np.uint8).astype(np.uint32)
        code = part + np.uint32(1)
        for width in (1, 2, 3):
            if width > 1:
                code = (code[:-1] << np.uint32(8)) + part[width - 1:]
            buckets = code * np.uint32(2654435761) >> np.uint32(20)
            # What lies within the two bytes before the slice was counted with the last one.
            counts += np.bincount(buckets[3 - width if at else 0:], minlength=BUCKETS)
    weights = np.sqrt(counts)
    return weights / max(np.linalg.norm(weights), 1e-9)


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text or ""))


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``n`` classes: own bits first, then random splits."""
    extra = max(4, int(np.ceil(6 * np.log2(max(n, 2)))))
    random = np.random.default_rng(seed)
    splits = [random.permutation(np.where(np.arange(n) < (n + 1) // 2, 1.0, -1.0))
              for _ in range(extra)]
    return np.column_stack([2 * np.eye(n) - 1, *splits])


@dataclass
class LanguageCodes:
    """Languages with their codewords, and one linear classifier per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None, ambiguous_below: float) -> dict:
        if not self.languages or not has_letter(text):
            return {"lang": UNDETERMINED, "score": 0.0, "ambiguous": True}
        leaning = ngram_profile(text) @ self.weights + self.bias
        loss = np.logaddexp(0, -self.codes * leaning).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best, second = np.sort(share)[::-1][:2] if len(share) > 1 else (1.0, 0.0)
        return {"lang": self.languages[int(loss.argmin())], "score": float(best),
                "ambiguous": bool(best - second < ambiguous_below)}


def fit_language_codes(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       key: str = "doc_id", sample: int = 4000) -> LanguageCodes:
    """Learn from about ``sample`` labelled rows, spread evenly over the languages.

    ``sample`` bounds what reaches the Spark driver: one fixed-size n-gram profile per
    row. Rows are picked by a hash of ``key``, so a rerun picks the same ones. Rows
    without a label or a letter teach nothing. Without any labelled row the result
    answers ``und`` for every text.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = dict(rows.groupBy("lang").count().orderBy(F.desc("count"), "lang")
                  .limit(sample).collect())
    if not counts:
        return LanguageCodes([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    each = max(1, sample // len(counts))
    draw = F.pmod(F.xxhash64("key", F.lit("language sample")), F.lit(1 << 30))
    kept = F.lit(False)
    for name, count in counts.items():
        kept = kept | ((F.col("lang") == name) & (draw < int(each / count * (1 << 30)) + 1))
    profile = per_value(lambda: lambda t: ngram_profile(t).astype("f4").tobytes()
                        if has_letter(t) else None, T.BinaryType())
    picked = rows.where(kept).select("lang", profile(F.col("text")).alias("profile")).where(
        "profile is not null").limit(2 * sample).collect()
    languages = sorted({row["lang"] for row in picked})
    if not languages:
        return LanguageCodes([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    profiles = np.stack([np.frombuffer(row["profile"], "f4") for row in picked])
    truth = np.array([languages.index(row["lang"]) for row in picked])
    codes = codewords(len(languages))
    weights, bias = _fit_bits(profiles, codes[truth])
    return LanguageCodes(languages, codes, weights, bias)


def _fit_bits(x: np.ndarray, y: np.ndarray, steps: int = 300, ridge: float = 1e-5):
    """Logistic regression of all bits at once, by accelerated gradient descent."""
    weights, bias = np.zeros((x.shape[1], y.shape[1]), "f4"), np.zeros(y.shape[1], "f4")
    ahead, bias_ahead, rate, y = weights, bias, 4.0, y.astype("f4")
    for step in range(steps):
        pull = y / (1 + np.exp(np.clip(y * (x @ ahead + bias_ahead), -30, 30))) / len(x)
        new = ahead + rate * (x.T @ pull - ridge * ahead)
        new_bias = bias_ahead + rate * pull.sum(axis=0)
        momentum = step / (step + 3)
        ahead = new + momentum * (new - weights)
        bias_ahead = new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def identify_language(spark: SparkSession, text: Column, model: LanguageCodes,
                      ambiguous_below: float = 0.1) -> Column:
    """A struct of language, score from 0 to 1 and whether two languages are close.

    NULL, empty and letterless texts give ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)
    return per_value(lambda: lambda t: shared.value.predict(t, ambiguous_below),
                     PREDICTION)(text)
