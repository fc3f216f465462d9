"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text. Dynamic programming
over end positions keeps only the best score and how many tokens it takes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T

from songsift.llm.text_columns import per_value

SPACE = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
MAX_SEGMENTS = 400_000
_NONE = float("-inf")


def token_counter(pieces: list[tuple[str, float]]):
    """A function from a text to its number of tokens under ``pieces``.

    Spaces are written as U+2581 and one is put in front of the text. Of segmentations
    with the same score, the one wins whose last piece is longest, then whose piece
    before that is, and so on. A character that is no piece by itself may stand alone as
    unknown and then takes one token for each of its UTF-8 bytes.
    """
    import ahocorasick

    automaton, singles = ahocorasick.Automaton(), set()
    for piece, score in dict(reversed(pieces)).items():
        if piece:
            automaton.add_word(piece, (len(piece), score))
            if len(piece) == 1:
                singles.add(piece)
    automaton.make_automaton()
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
    # No piece goes on after a space, so the parts between spaces are independent.
    if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
        split = lambda text: [text] if text else []
    else:
        split = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall

    def count(segment: str) -> int:
        best, tokens = [0.0] + [_NONE] * len(segment), [0] * (len(segment) + 1)

        def unknown_until(done: int, end: int) -> None:
            """Close the positions up to ``end``, where no more pieces end."""
            for at in range(done, end):
                char = segment[at]
                if char not in singles and best[at] + unknown > best[at + 1]:
                    best[at + 1] = best[at] + unknown
                    tokens[at + 1] = tokens[at] + len(char.encode())

        done = 0
        # At each end the automaton lists longer pieces first, so ties keep the longest.
        for last, (length, score) in automaton.iter(segment):
            if last > done:
                unknown_until(done, last)
                done = last
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1] = best[start] + score
                tokens[last + 1] = tokens[start] + 1
        unknown_until(done, len(segment))
        return tokens[-1]

    class Counts(dict):
        def __missing__(self, segment: str) -> int:
            tokens = count(segment)
            if len(segment) <= 64:
                if len(self) > MAX_SEGMENTS:
                    self.clear()
                self[segment] = tokens
            return tokens

    counts = Counts()

    def tokens_of(text: str | None) -> int:
        if not text:
            return 0
        return sum(map(counts.__getitem__, split(SPACE + text.replace(" ", SPACE))))

    return tokens_of


def count_tokens(spark: SparkSession, text: Column, pieces: list[tuple[str, float]]) -> Column:
    """The number of unigram tokens of each text; NULL and empty texts have none."""
    shared = spark.sparkContext.broadcast(pieces)
    return per_value(lambda: token_counter(shared.value), T.LongType())(text)
