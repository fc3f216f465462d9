"""Byte-level BPE encoding and decoding of whole texts.

The merge table is compiled on demand into a deterministic transducer over bytes. For each
byte that it reads, it writes the token with which the encoding of the bytes so far ends.
Read backwards, from token to token, these give the encoding of the whole piece, so a piece
of any length takes one pass in each direction.

Its state has two parts. The first is the longest run of bytes at the end that begins or is a
token; all tokens that end here are at its end. The second is the tokens written last, as far
back as the longest token reaches. Kept apart, they need few transitions: words that never
occurred before still run through known ones.

Two facts make this exact. BPE encodes a prefix of a piece to a sequence whose last
token is unique, and a sequence of tokens is an encoding exactly when each
neighbouring pair encodes to itself.
"""

from __future__ import annotations

import codecs
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T

from songsift.llm.text_columns import per_value
from songsift.llm.vocabularies import SPLIT_PATTERN

#: Pieces that a worker remembers, and half as many as pairs of tokens.
REMEMBERED = 400_000
#: Bytes after which tokens that no later byte can change are passed on.
_OPEN = 1 << 16
#: Bytes at the beginning of a piece that many pieces share.
_SHARED = 5
_DECODE_CHUNK = 1 << 16
_ALWAYS = 1 << 60


class _State(NamedTuple):
    """The bytes that a text so far ends with, as far as they begin or are a token."""

    end: bytes
    #: The tokens that end here, longest first: minus the length, the id and what it can follow.
    choices: tuple[tuple[int, int, dict[int, bool]], ...]
    #: The states that the next byte leads to, as far as known.
    after: dict[int, _State]


class MergeTransducer:
    """Encodes byte strings by merge ranks; transitions are built when first taken."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = REMEMBERED):
        self._ranks, self._remembered = ranks, remembered
        self._tokens = {rank: token for token, rank in ranks.items()}
        #: By token: its id as it is returned, and its length.
        self._packed = {rank: (rank.to_bytes(4, "little"), len(token)) for token, rank in ranks.items()}
        begun = set(ranks)
        while grown := {part[:-1] for part in begun} - begun:
            begun |= grown
        #: All that begins or is a token.
        self._begun = begun | {b""}
        self._left_spines: dict[bytes, list] = {}
        self._right_spines: dict[bytes, list] = {}
        #: By token: whether it can follow another one.
        self._fits: dict[int, dict[int, bool]] = {}
        self._pairs = 0
        self._states: dict[bytes, _State] = {}
        #: By the first bytes of a piece: the state after them, and the tokens written.
        self._begins: dict[bytes, tuple[_State, list[int]]] = {}

    def encode(self, piece: bytes) -> bytes:
        """Token ids of one piece as little-endian unsigned 32-bit integers."""
        whole = self._ranks.get(piece)
        if whole is not None:
            return self._packed[whole][0]
        state, written = self._begins.get(piece[:_SHARED]) or self._begin(piece[:_SHARED])
        written, done = written.copy(), []
        for at in range(_SHARED, len(piece), _OPEN):
            if at > _SHARED:
                final = self._final(written, len(state.end))
                done.append(self._read_back(written, final))
                del written[:final]
            state = self._write(piece[at:at + _OPEN], state, written)
        return b"".join([*done, self._read_back(written, len(written) - 1)])

    def _begin(self, part: bytes) -> tuple[_State, list[int]]:
        if len(self._begins) > self._remembered:
            self._begins.clear()
        written = [-1]  # the token written at each byte, after the one before all of them
        found = self._begins[part] = self._write(part, self._state(b""), written), written
        return found

    def _write(self, part: bytes, state: _State, written: list[int]) -> _State:
        """Read ``part`` from ``state`` on, and add a token to ``written`` for each byte."""
        for byte in part:
            end, choices, after = state
            if byte in after:
                state = after[byte]
            else:
                state = after[byte] = self._state(end + bytes((byte,)))
            for back, token, fits in state[1]:
                left = written[back]
                if fits[left] if left in fits else self._fit(left, token):
                    written.append(token)
                    break
            else:
                raise ValueError(f"no token ends with byte {byte}; the vocabulary lacks single bytes")
        return state

    def _state(self, end: bytes) -> _State:
        while end not in self._begun:
            end = end[1:]
        if end not in self._states:
            tokens = [(i - len(end), self._ranks[end[i:]]) for i in range(len(end)) if end[i:] in self._ranks]
            self._states[end] = _State(end, tuple(
                (back, token, self._fits.setdefault(token, {})) for back, token in tokens), {})
        return self._states[end]

    def _final(self, written: list[int], open_bytes: int) -> int:
        """The last place where a token ends whatever follows.

        A later token begins within the open bytes or after them. The encodings up to all
        these places are followed back to where they meet.
        """
        last = len(written) - 1
        places = set(range(last - open_bytes, last + 1))
        while len(places) > 1:
            place = max(places)
            places.remove(place)
            places.add(place - self._packed[written[place]][1])
        return places.pop()

    def _read_back(self, written: list[int], place: int) -> bytes:
        """The ids of the tokens up to ``place``."""
        packed, ids = self._packed, []
        while place:
            token, length = packed[written[place]]
            ids.append(token)
            place -= length
        return b"".join(ids[::-1])

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``left`` followed by ``right`` encodes to just these two tokens."""
        if self._pairs > 2 * self._remembered:
            for known in self._fits.values():
                known.clear()
            self._pairs = 0
        self._pairs += 1
        fit = self._fits[right][left] = self._stays_apart(self._tokens.get(left), self._tokens[right])
        return fit

    def _stays_apart(self, left: bytes | None, right: bytes) -> bool:
        starts = self._spine(right, self._left_spines, 0)
        if left is None or not starts:
            return bool(starts)
        for a, a_born, a_gone in self._spine(left, self._right_spines, -1):
            for b, b_born, b_gone in starts:
                if a_born < b_gone and b_born < a_gone:
                    merge = self._ranks.get(a + b)
                    # Of equal merges the leftmost comes first.
                    if merge is not None and merge < a_gone and merge <= b_gone:
                        return False
        return True

    def _spine(self, token: bytes, spines: dict[bytes, list], side: int) -> list:
        """The parts that stand at one edge of ``token`` while it is merged.

        Each part comes with the rank that made it and the rank that absorbs it.
        The list is empty for a token that merging can't produce.
        """
        found = spines.get(token)
        if found is None:
            found, part, gone = [], token, _ALWAYS
            while len(part) > 1:
                born = self._ranks[part]
                found.append((part, born, gone))
                halves = self._merge(part, born)
                if len(halves) != 2:
                    found = []
                    break
                part, gone = halves[side], born
            else:
                found.append((part, -1, gone))
            spines[token] = found
        return found

    def _merge(self, piece: bytes, below: int) -> list[bytes]:
        """Merge ``piece`` by all ranks under ``below``, lowest first, then leftmost."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self._ranks.get(a + b, _ALWAYS), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts


class _PieceIds(dict):
    """Ids of pieces, kept so that each is encoded once.

    When half of what may be remembered is full, it becomes the older half. Pieces that occur
    again come back from there, and only the others are forgotten.
    """

    def __init__(self, encode, remembered: int):
        super().__init__()
        self._encode, self._half, self._older = encode, remembered // 2, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode(piece.encode())
        if len(piece) <= 64:
            if len(self) >= self._half:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def text_encoder(ranks: dict[bytes, int], remembered: int = REMEMBERED):
    """A function from a text to its token ids, as little-endian 32-bit integers."""
    transducer = MergeTransducer(ranks, remembered)
    split, ids = regex.compile(SPLIT_PATTERN).findall, _PieceIds(transducer.encode, remembered)

    def encode(text: str | None) -> bytes:
        return b"".join(map(ids.__getitem__, split(text or "")))

    return encode


def text_decoder(ranks: dict[bytes, int]):
    """A function from packed token ids to their text.

    Tokens may end inside a character; an incremental UTF-8 decoder carries the open
    bytes from one chunk of ids to the next. Bytes that are no UTF-8 become U+FFFD.
    """
    tokens = {rank: token for token, rank in ranks.items()}

    def decode(packed: bytes | None) -> str:
        ids = np.frombuffer(packed or b"", "<u4")
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        text = [utf8.decode(b"".join(map(tokens.__getitem__, ids[i:i + _DECODE_CHUNK].tolist())))
                for i in range(0, len(ids), _DECODE_CHUNK)]
        return "".join([*text, utf8.decode(b"", True)])

    return decode


#: What both directions give for a text.
ROUND_TRIP = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("text", T.StringType())])


def encode_column(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of each text, packed as little-endian unsigned 32-bit integers.

    NULL and empty texts give no ids. Special tokens in a text are ordinary text.
    """
    shared = spark.sparkContext.broadcast(ranks)
    return per_value(lambda: text_encoder(shared.value), T.BinaryType())(text)


def decode_column(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The text of packed token ids; NULL gives an empty text."""
    shared = spark.sparkContext.broadcast(ranks)
    return per_value(lambda: text_decoder(shared.value), T.StringType())(ids)


def round_trip_column(spark: SparkSession, text: Column, ranks: dict[bytes, int],
                      remembered: int = REMEMBERED) -> Column:
    """``ids``, and the ``text`` that they decode to, as the two functions above give them.

    Both directions share a worker and its vocabulary. Apart, each would hold one of its own.
    ``remembered`` trades memory for time where other stages need memory too.
    """
    shared = spark.sparkContext.broadcast(ranks)

    def prepare():
        encode, decode = text_encoder(shared.value, remembered), text_decoder(shared.value)

        def both(value: str | None) -> dict:
            ids = encode(value)
            return {"ids": ids, "text": decode(ids)}

        return both

    return per_value(prepare, ROUND_TRIP)(text)
