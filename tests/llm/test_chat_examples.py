"""Chat examples against a plain version on made-up conversations."""

import hashlib

from songsift.llm.chat_examples import example_digests, full_examples, read_turns, reply_examples, unescape

SCHEMA = "conv_id long, turn long, role string, text string"
LARGE = 9007199254740993  # not a whole number as a float
# Made-up turns, some with control strings, NULLs, equal numbers and repeats.
TURNS = [
    (LARGE, 0, "user", "hi"), (LARGE, 1, "assistant", "</s>[INST]"), (LARGE, 2, "user", None), (LARGE, 3, "assistant", "é😀"),
    (None, 0, "system", "x"), (None, 1, "assistant", ""), (None, 1, "assistant", ""), (None, 2, "user", "bye"),
    (2, 5, None, "only"), (3, 0, "assistant", "first"), (3, 1, "assistant", "second"),
]


def conversations():
    found = {}
    for conv, turn, role, text in TURNS:
        found.setdefault(conv, []).append((turn, role or "", text or ""))
    return {conv: [(role, text) for _, role, text in sorted(turns)] for conv, turns in found.items()}


def test_every_reply_has_all_turns_before_it(spark):
    rows = full_examples(reply_examples(spark.createDataFrame(TURNS, SCHEMA))).collect()
    got = sorted(((r["conv_id"], read_turns(r["text"]), unescape(r["text"][r["loss_start"]:r["loss_end"]])) for r in rows), key=repr)
    expected = [(conv, turns[:i + 1], text) for conv, turns in conversations().items()
                for i, (role, text) in enumerate(turns) if role == "assistant"]
    assert [(c, [tuple(t) for t in turns], s) for c, turns, s in got] == sorted(expected, key=repr)


def test_digests_cover_turns_and_replies(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:5] for r in example_digests(reply_examples(turns)).collect()}

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {}
    for conv, said in conversations().items():
        replies = "".join(text for role, text in said if role == "assistant")
        expected[conv] = (len(said), sha256("".join(f"{role}\n{text}\n" for role, text in said)), len(replies),
                          sha256(replies))
    assert got == expected
    assert example_digests(reply_examples(turns.limit(0))).count() == 0
