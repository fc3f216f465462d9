"""Toxicity, language codes and the count-vector tree against plain versions, on made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from songsift.llm import language_id, near_duplicates, toxicity


def plain_segments(steps, first, last):
    """The best run of gains, then the best ones to its left and right."""
    runs = [(steps[a][1] + sum(gain - loss for loss, gain in steps[a + 1:b + 1]), a, b)
            for a in range(first, last) for b in range(a, last)]
    if not runs:
        return []
    score, a, b = max(runs)
    return plain_segments(steps, first, a) + [(a, b, pytest.approx(score))] + plain_segments(steps, b + 1, last)


def test_maximal_segments_equal_a_search_of_all_runs():
    draw = random.Random(3)
    for length in range(30):
        steps = [(draw.uniform(0, 5), draw.uniform(0.1, 4)) for _ in range(length)]
        assert toxicity.maximal_segments(steps) == plain_segments(steps, 0, length)


def test_decay_rate():
    # 1/4 e^x + 3/4 e^-x is 1 where e^x is 3. A score that no word has changes nothing.
    assert toxicity.decay_rate(np.array([-1.0, 1.0, 900.0]), np.array([3, 1, 0])) == pytest.approx(math.log(3))
    assert toxicity.decay_rate(np.array([-1.0, 1.0]), np.array([3, 0])) == 1
    assert toxicity.decay_rate(np.array([-1.0, 5.0]), np.array([3, 1])) == 1


def plain_log_odds(texts, prior=0.1, least=1.0, significance=3.0):
    """Log-odds of words and beginnings, each counted once per word before it and class."""
    pairs = {(toxic, before, word) for text, toxic in texts for before, word in
             zip(["", *text.lower().split()], text.lower().split())}
    counts = Counter()
    for toxic, _, word in pairs:
        for token in [word] + [f"{word[:n]}-" for n in (4, 5, 6, 7) if len(word) > n]:
            counts[toxic, token] += 1
    total = {k: sum(toxic == k for toxic, *_ in pairs) for k in (0, 1)}
    found = {}
    for token in {token for _, token in counts}:
        extra = prior * (counts[0, token] + counts[1, token])
        n = {k: counts[k, token] + extra for k in (0, 1)}
        odds = {k: math.log(n[k] / (total[k] + prior * sum(total.values()) - n[k])) for k in (0, 1)}
        if odds[1] - odds[0] > max(least, significance * math.sqrt(1 / n[0] + 1 / n[1])):
            found[token] = pytest.approx(odds[1] - odds[0])
    return found


def test_toxicity_learns_the_plain_log_odds(spark):
    draw = random.Random(8)
    clean = [f"{a}{b}" for a in "klmnpr" for b in ("anta", "o", "iru")]
    marked = ["grumbling", "grumbles", "vex"]  # stand for toxic words
    texts = [(" ".join(draw.choices(clean + marked * 4 * toxic, k=60)), toxic) for toxic in [0, 1] * 40]
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(98, None), (99, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(98, 1), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert model.gains == plain_log_odds(texts) and {"vex", "grum-"} <= set(model.gains)
    for text in (None, "", "...", texts[0][0]):
        result = model.assess(text, 0.05)
        assert 0 <= result["score"] < 0.5 and not result["passages"]
    words = " ".join(["kanta"] * 30 + ["vex", "grumbles"] * 5 + ["kanta"] * 30)
    result = model.assess(words, 0.05)
    (passage,) = result["passages"]
    assert result["score"] > 0.5 and words[passage["start"]:passage["end"]] == " ".join(["vex", "grumbles"] * 5)
    # Without labels, nothing is toxic.
    assert toxicity.fit_toxicity(docs, labels.limit(0)).assess(words, 0.05)["score"] < 0.5


@pytest.mark.parametrize("size", [4, 7, 1 << 20])
def test_profiles_count_every_short_sequence_once(monkeypatch, size):
    monkeypatch.setattr(language_id, "_SLICE", size)
    text = "Où est l'Été? 42 fois, ÇA va bien"
    folded = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in text.encode().lower())
    counts = Counter()
    for width in (1, 2, 3):
        for at in range(len(folded) - width + 1):
            code = folded[at] + 1
            for b in folded[at + 1:at + width]:
                code = code * 256 + b
            counts[code * 2654435761 % 2 ** 32 >> 20] += 1
    plain = np.array([math.sqrt(counts[i] / sum(counts.values())) for i in range(language_id.BUCKETS)])
    assert np.allclose(language_id.ngram_profile(text), plain)


def test_the_codeword_with_the_least_loss_wins():
    draw = np.random.default_rng(4)
    codes = language_id.codewords(5)
    assert len({tuple(c) for c in codes}) == 5
    model = language_id.LanguageCodes(list("abcde"), codes, draw.normal(size=(language_id.BUCKETS, codes.shape[1])),
                                      draw.normal(size=codes.shape[1]))
    for text in ("one text", "dva", "drei Texte", "ñ"):
        lean = language_id.ngram_profile(text) @ model.weights + model.bias
        loss = [sum(math.log(1 + math.exp(-bit * x)) for bit, x in zip(code, lean)) for code in codes]
        share = sorted((math.exp(-x) / sum(math.exp(-y) for y in loss) for x in loss), reverse=True)
        assert model.predict(text, 0.3) == {"lang": "abcde"[loss.index(min(loss))], "score": pytest.approx(share[0]),
                                            "ambiguous": share[0] - share[1] < 0.3}
    for text in (None, "", "12 !"):
        assert model.predict(text, 0.3)["lang"] == "und"


@pytest.mark.parametrize("fan", [2, 3, 32])
def test_the_tree_loses_no_link(monkeypatch, fan):
    monkeypatch.setattr(near_duplicates, "FAN", fan)
    draw, sets = np.random.default_rng(1), []
    for _ in range(60):
        base = np.unique(draw.integers(0, 1 << 63, draw.integers(1, 200)).astype(np.uint64))
        copies = [base[draw.random(len(base)) > 0.05 * draw.random()] for _ in range(draw.integers(1, 6))]
        sets += [copy for copy in copies if len(copy)]
    points = np.stack([near_duplicates.point(s) for s in sets])
    plain = [set(s.tolist()) for s in sets]
    similar = [(i, j) for i in range(len(sets)) for j in range(i)
               if 10 * len(plain[i] & plain[j]) >= 9 * len(plain[i] | plain[j])]
    links = near_duplicates.linked_pairs(np.arange(len(sets)), points, 9, 10, sets)
    assert set(map(lambda link: (max(link), min(link)), links)) <= set(similar)

    def groups(pairs):
        group = list(range(len(sets)))
        for a, b in pairs:
            group = [group[a] if g == group[b] else g for g in group]
        return len(set(group))

    assert groups(links) == groups(similar) == len(sets) - len(links)


def test_words_are_hashed_together_and_equal_words_alike(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SLICE", 50)
    long = "x" * near_duplicates.LONG_WORD
    text = f"  One\ttwo one\n\x0b{long} {long}x ab ba \x00 \u00a0a\u00e9 A\u00e9 TWO {long.upper()}X {'y ' * 80}" + "z" * 100_000
    found, words = near_duplicates.word_hashes(text).tolist(), text.encode().lower().split()
    assert len(found) == len(words)
    assert len(set(found)) == len(set(words)) == len(set(zip(found, words)))
    assert [len(near_duplicates.word_hashes(t)) for t in (None, "", " \n", "a")] == [0, 0, 0, 1]
    together = near_duplicates._hashes_of_slice(b"a bc  d")
    assert together.tolist() == [near_duplicates.word_hashes(w)[0] for w in ("a", "bc", "d")]
