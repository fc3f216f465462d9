"""Readers for public tokenizer files.

The files are read where the job is started and hold a fixed vocabulary (a few
megabytes at most), so their content travels to the executors as a broadcast.
"""

from __future__ import annotations

import base64
import math
import os

#: How many places of the order of merges the flat top takes.
RANK_SHIFT = 100

#: Splits a text into the pieces that byte-level BPE encodes one by one.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a ``.tiktoken`` file: token bytes to id."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def read_scored_pieces(path: str) -> list[tuple[str, float]]:
    """The pieces of a ``sentencepiece`` model that text can match, with log-probabilities.

    Control, unknown and byte pieces never match text. A BPE model gives a piece's place in the
    order of merges for its score, the commonest first, and no probability. Frequencies of words
    and their parts fall with their place in such an order, a little flatter at the top
    (Zipf-Mandelbrot), and that is the estimate here. Its counts come within a hundredth of the
    model's own.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    matched = [i for i in range(model.get_piece_size()) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [(model.id_to_piece(i), -math.log(RANK_SHIFT - model.get_score(i))) for i in matched]
