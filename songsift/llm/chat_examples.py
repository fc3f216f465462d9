"""Training examples from conversations: one for each assistant reply.

An example is everything said up to and including one reply, and only that reply is
trained on. As each example begins with the one before it, an example's row holds just
the text it adds. ``full_examples`` writes the contexts out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of written-out examples that a task gathers before it passes them on.
BATCH_CHARS = 4_000_000
OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: Where a control string of this or another common template would begin in a text. A
#: backslash after its first character breaks it; one more marks those already broken.
_CONTROL = r"(?=\||/?s>|/?SYS>>|/?INST\])"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts in a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row for each reply of ``trained_role``, in order within each conversation.

    ``added`` is the formatted text since the previous reply, up to the end of this one.
    The example is the ``added`` texts of its conversation up to its own, in order of
    ``example``; the first ``context_chars`` characters come from earlier rows. The loss
    applies to ``added`` from ``loss_start`` to ``loss_end`` and nowhere else. Turns after
    the last reply make a row with an empty loss span, so that no turn is lost.

    NULL roles and texts are empty. Turns with equal numbers are ordered by role and
    text, and repeated rows stay repeated. Control strings inside texts are escaped. A
    conversation passes through one task turn by turn, never as a whole. Ids pass through
    Python as text, since pandas would round large ones next to a NULL.
    """
    key_type = turns.schema[conversation].dataType
    rows = turns.select(F.col(conversation).cast("string").alias("key"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    result = T.StructType([
        T.StructField(conversation, T.StringType()), T.StructField("example", T.LongType()),
        T.StructField("context_chars", T.LongType()), T.StructField("added", T.StringType()),
        T.StructField("loss_start", T.LongType()), T.StructField("loss_end", T.LongType())])

    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = {"key": None, "example": 0, "context": 0, "parts": []}

        def finish(start: int, end: int) -> tuple:
            added = "".join(state["parts"])
            row = (state["key"], state["example"], state["context"], added, start, end)
            state.update(example=state["example"] + 1, context=state["context"] + len(added), parts=[])
            return row

        def rest() -> list[tuple]:
            return [finish(0, 0)] if state["parts"] else []

        for batch in batches:
            out = []
            for key, who, said in zip(batch["key"], batch["role"], batch["text"]):
                if key != state["key"]:
                    out += rest()
                    state.update(key=key, example=0, context=0)
                body = escape(said)
                state["parts"].append(f"{OPEN}{escape(who)}{BODY}{body}{CLOSE}")
                if who == trained_role:
                    end = sum(map(len, state["parts"])) - len(CLOSE)
                    out.append(finish(end - len(body), end))
            yield pd.DataFrame(out, columns=result.names)
        yield pd.DataFrame(rest(), columns=result.names)

    return rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").mapInPandas(
        form, result).withColumn(conversation, F.col(conversation).cast(key_type))


def full_examples(examples: DataFrame, conversation: str = "conv_id", unanswered: bool = False) -> DataFrame:
    """Each reply's whole example as one text, with its loss span in that text.

    The output grows with the square of a conversation's length, as every context is
    written out again. Rows without a loss span are context only and are left out, unless
    ``unanswered`` asks for them. A conversation's rows stay together and in order.
    """
    kind = T.StructType([T.StructField(conversation, T.StringType()), T.StructField("example", T.LongType()),
                         T.StructField("text", T.StringType()), T.StructField("loss_start", T.LongType()),
                         T.StructField("loss_end", T.LongType())])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text, rows, chars = "", [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                text = (text if row.example else "") + row.added
                if row.loss_end or unanswered:
                    start = len(text) - len(row.added) if row.loss_end else 0
                    rows.append((row[0], row.example, text, start + row.loss_start, start + row.loss_end))
                    chars += len(text)
                if chars > BATCH_CHARS:
                    yield pd.DataFrame(rows, columns=kind.names)
                    rows, chars = [], 0
        yield pd.DataFrame(rows, columns=kind.names)

    return examples.select(
        F.col(conversation).cast("string"), "example", "added", "loss_start", "loss_end").repartition(
        conversation).sortWithinPartitions(conversation, "example").mapInPandas(write, kind).withColumn(
        conversation, F.col(conversation).cast(examples.schema[conversation].dataType))


def example_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What can be read back from each conversation's written-out examples, as counts and digests.

    ``turns_sha256`` covers role, newline, text and newline of every turn, as the last
    example has them, and ``loss_sha256`` the text under the loss of all examples.
    ``formatted_chars`` is the length of all examples with their contexts. Turns after the
    last reply count as one more example, without a loss.
    """
    import hashlib

    kind = T.StructType([T.StructField(conversation, T.StringType()), T.StructField("n_turns", T.LongType()),
                         T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
                         T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, last, loss_chars, loss_digest, total = None, None, 0, None, 0

        def finished() -> list[tuple]:
            if last is None:
                return []
            turns = read_turns(last)
            said = "".join(f"{who}\n{text}\n" for who, text in turns)
            return [(key, len(turns), hashlib.sha256(said.encode()).hexdigest(), loss_chars,
                     loss_digest.hexdigest(), total)]

        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if not row.example:
                    done += finished()
                    key, loss_chars, loss_digest, total = row[0], 0, hashlib.sha256(), 0
                last = row.text
                loss = unescape(last[row.loss_start:row.loss_end])
                loss_chars += len(loss)
                loss_digest.update(loss.encode())
                total += len(last)
            yield pd.DataFrame(done, columns=kind.names)
        yield pd.DataFrame(finished(), columns=kind.names)

    # Read where they are written: the contexts are never shuffled.
    written = full_examples(examples, conversation, unanswered=True)
    return written.withColumn(conversation, F.col(conversation).cast("string")).mapInPandas(read, kind).withColumn(
        conversation, F.col(conversation).cast(examples.schema[conversation].dataType))
