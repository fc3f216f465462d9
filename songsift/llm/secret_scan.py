"""Secrets in texts, by fixed patterns and by how badly a string fits a tokenizer.

Written language packs several characters into a token. Random strings don't, because
no merge was ever learned for them. Strings with few characters per token are reported,
unless they have the shape of a digest or an identifier that is no secret.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T

from songsift.llm.text_columns import per_value
from songsift.llm.vocabularies import SPLIT_PATTERN

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Shapes that are no secrets: digests, UUIDs, dates and numbers.
_KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}"
    r"|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9+/_=-]+)")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                  T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def secret_finder(ranks: dict[bytes, int], max_chars_per_token: float = 2.1):
    """A function from a text to its secrets as (kind, start, end), in code points."""
    import tiktoken

    vocabulary = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                   special_tokens={})

    def is_random(string: str) -> bool:
        return (not _KNOWN.fullmatch(string)
                and len(string) < max_chars_per_token * len(vocabulary.encode_ordinary(string)))

    def find(text: str | None) -> list[tuple[str, int, int]]:
        text, found = text or "", []
        if "=" in text or ":" in text:
            found += [(ASSIGN, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        if "AKIA" in text:
            found += [(ACCESS, *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
        strings = [m.span() for m in _STRING.finditer(text)]
        for start, end in strings:
            found += [(HEX, *m.span()) for m in _HEX.finditer(text, start, end)]
        # Both lists are in order, so one pass over them tells which strings are taken already.
        taken, at, reach = sorted(span[1:] for span in found), 0, 0
        for start, end in strings:
            while at < len(taken) and taken[at][0] < end:
                reach = max(reach, taken[at][1])
                at += 1
            if reach <= start and is_random(text[start:end]):
                found.append((RANDOM, start, end))
        return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))

    return find


def find_secrets(spark: SparkSession, text: Column, ranks: dict[bytes, int],
                 max_chars_per_token: float = 2.1) -> Column:
    """All secrets of a text as an array of (kind, start, end), by start and then kind.

    ``assign`` is a value given to a name such as ``password``, ``access`` a cloud access
    key, ``hex`` a long hexadecimal run, and ``random`` a string of at least 20 characters
    that needs a token for every ``max_chars_per_token`` characters or fewer and overlaps
    none of the others. Offsets count code points, and the end is exclusive. NULL and
    empty texts give an empty array.
    """
    shared = spark.sparkContext.broadcast(ranks)

    def prepare():
        find = secret_finder(shared.value, max_chars_per_token)
        return lambda text: [dict(zip(("kind", "start", "end"), span)) for span in find(text)]

    return per_value(prepare, SPANS)(text)
