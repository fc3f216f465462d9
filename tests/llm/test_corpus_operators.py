"""Corpus operators against plain versions, on small rows made up for these tests."""

import os
import random
import re
import subprocess
import sys
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from songsift.llm import (byte_bpe, chat_examples, decontamination, language_id, line_dedup,
                          near_duplicates, secret_scan, toxicity, unigram_counts, vector_search)
from songsift.llm.vocabularies import SPLIT_PATTERN, read_ranks, read_scored_pieces, tokenizer_file
from tests.llm import brute_force

SHARED = "this very line stands in many of the documents"


def made_up_documents():
    random.seed(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("ra", "né", "9", "tion", "Y")]
    text = lambda n: " ".join(random.choices(words, k=n))
    rows = [(i, "\n".join([text(40), SHARED.upper() if i % 2 else f"  {SHARED}\t", text(7)]))
            for i in range(12)]
    long = text(300)
    rows += [(20 + i, long.replace(" ", "  ", i) + " end" * (i % 2)) for i in range(5)]
    return rows + [(30, None), (31, ""), (32, " \n\t"), (33, "two words"), (34, "Two\nWORDS"), (35, text(30_000))]


@pytest.fixture(scope="module")
def documents(spark):
    # A column named like an internal or result column must not disturb anything.
    return spark.createDataFrame(made_up_documents(), "doc_id long, text string").withColumn(
        "key", F.lit("x")).withColumn("hits", F.lit(1)).withColumn("words", F.lit(2)).repartition(3)


def test_repeated_lines(documents):
    rows = line_dedup.drop_repeated_lines(documents).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in rows} == \
        brute_force.repeated_lines(made_up_documents())
    assert {r["key"] for r in rows} == {"x"}


def test_repeated_rows_drop_each_line_once(spark):
    texts = [(1, f"{SHARED}\nonly here"), (None, f"{SHARED}\nand only here"), (2, SHARED), (3, SHARED), (4, SHARED)]
    rows = spark.createDataFrame(texts[:2] * 2 + texts, "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(rows).where("doc_id is null or doc_id = 1").collect()
    assert sorted((r["text"], r["n_lines"], r["n_dropped"]) for r in found) == \
        [("and only here", 2, 1)] * 3 + [("only here", 2, 1)] * 3


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    keys = np.unique(keys)
    assert sorted(line_dedup.PerfectHash(keys).numbers(keys)) == list(range(len(keys)))


def test_benchmark_passages(spark, documents):
    texts = dict(made_up_documents())
    words = texts[35].split()
    items = [(1, " ".join(words[100:130])), (2, "Two words"), (3, None), (4, "no such words here"),
             (5, " ".join(texts[3].split()[:12])), (5, " ".join(texts[3].split()[:12])), (6, "--")]
    found = decontamination.find_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], len(r["hits"]), sorted(r["items"])) for r in found.collect()}
    assert got == brute_force.passages(made_up_documents(), items)


def test_benchmark_passages_with_changes(spark):
    # Made-up words: the fewer documents hold one, the rarer it is.
    item = [f"w{i}" for i in range(20)]
    put_in = [w for i, w in enumerate(item) for w in ([w, "new"] if i % 9 == 8 else [w])]
    changed = ["new" if i % 9 == 8 else w for i, w in enumerate(item)]
    spread = [x for w in item for x in (w, *["new"] * 5)]
    texts = {1: item, 2: put_in, 3: changed, 4: spread, 5: item[::-1], 6: ["new"] * 30}
    rows = [(i, " ".join(words)) for i, words in texts.items()] + [(6, "w0 " * 4), (None, None)]
    found = decontamination.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"), distance=2).collect()
    assert {r["doc_id"] for r in found if r["hits"]} == {1}
    near = {r["doc_id"]: [texts[r["doc_id"]][at] for at in r["near"]] for r in found if r["near"]}
    assert {1, 2, 3} <= set(near) <= {1, 2, 3, 5} and all(set(words) <= set(item) for words in near.values())


def test_a_chain_of_shared_passages_is_no_group(spark, monkeypatch):
    # Made-up words; each text shares one half with the text before and one with the next.
    texts = [" ".join(f"w{i}" for i in range(100 * n, 100 * n + 200)) for n in range(6)]
    sizes, within_bounds = [], near_duplicates._within_bounds

    def noting_sizes(members, *similarity):
        sizes.extend(r["count"] for r in members.groupBy("group").count().collect())
        return within_bounds(members, *similarity)

    monkeypatch.setattr(near_duplicates, "_within_bounds", noting_sizes)
    found = near_duplicates.link_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.where("doc_id != component_id").count() == 0
    assert set(sizes) == {2}


@pytest.mark.parametrize("words, over, under", [(3, 9, 10), (5, 4, 5)])
def test_near_duplicates(documents, words, over, under):
    found = near_duplicates.link_near_duplicates(documents, words=words, similarity=(over, under))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == \
        brute_force.components(made_up_documents(), words, over, under)


def test_empty_tables(spark, documents):
    none = documents.where("false")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert near_duplicates.link_near_duplicates(none).count() == 0
    assert decontamination.find_passages(none, items).count() == 0
    assert decontamination.find_passages(documents, items.where("false")).where("size(hits) > 0").count() == 0
    model = language_id.fit_language_codes(none.withColumn("lang", F.lit("en")))
    assert model.predict("text", 0.1)["lang"] == "und"


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    random.seed(2)
    rows = [(i, [random.uniform(-1, 1) for _ in range(6)]) for i in range(400)]
    rows += [(i, [0.5] * 6) for i in range(400, 460)] + [(500, None), (501, [None] * 6), (600, [float("nan")] * 6)]
    vectors = vector_search.integer_vectors(
        spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v", 1024)
    found = vector_search.top_by_inner_product(vectors, vectors.where("id % 100 = 0"))
    assert sorted(map(tuple, found.collect())) == brute_force.top_scores(rows)


def test_repeated_vectors_count_once(spark):
    rows = [(i, [i, 1]) for i in range(30)]
    vectors = spark.createDataFrame(rows * 2, "id long, v array<long>")
    # Two copies of one query, and another vector with the same id.
    queries = spark.createDataFrame([(0, [1, 0]), (0, [1, 0]), (0, [-1, 0])], "id long, v array<long>")
    found = vector_search.top_by_inner_product(vectors, queries).collect()
    assert sorted(map(tuple, found)) == sorted(
        [(0, n + 1, 29 - n, 29 - n) for n in range(10)] + [(0, n + 1, n + 1, -n - 1) for n in range(10)])


def test_byte_bpe_equals_the_public_tokenizer_and_decodes(spark, documents):
    import tiktoken

    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = documents.select("text", byte_bpe.encode_column(spark, F.col("text"), ranks).alias("ids"))
    for row in ids.withColumn("back", byte_bpe.decode_column(spark, F.col("ids"), ranks)).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == public.encode_ordinary(row["text"] or "")
        assert row["back"] == (row["text"] or "")
    both = documents.select("text", byte_bpe.round_trip_column(spark, F.col("text"), ranks).alias("both"))
    for row in both.select("text", "both.ids", F.col("both.text").alias("back")).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == public.encode_ordinary(row["text"] or "")
        assert row["back"] == (row["text"] or "")
    encode, random_text = byte_bpe.text_encoder(ranks), random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "é", "日本", "😀", "'s", "123", "--", "\x1c", "<|endoftext|>", "z" * 40]
    for _ in range(3000):
        text = "".join(random_text.choices(parts, k=random_text.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == public.encode_ordinary(text)


def test_words_never_seen_before_run_through_known_states(monkeypatch):
    import tiktoken

    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    transducer, random_word = byte_bpe.MergeTransducer(ranks), random.Random(5)
    parts = ["er", "ing", "th", "on", "keit", "que", "os", "é", "an", "ß", "st"]  # made-up words
    words = ["".join(random_word.choices(parts, k=random_word.randint(3, 9))) for _ in range(5000)]
    for word in words:
        assert np.frombuffer(transducer.encode(word.encode()), "<u4").tolist() == public.encode_ordinary(word)
    assert len(transducer._states) < 1000
    # Long pieces pass their first tokens on before they end.
    monkeypatch.setattr(byte_bpe, "_OPEN", 7)
    for word in ["z" * 100, *words[:1000]]:
        assert np.frombuffer(transducer.encode(word.encode()), "<u4").tolist() == public.encode_ordinary(word)


def test_unigram_counts_equal_the_public_tokenizer():
    from tokenizers import Tokenizer, models, normalizers

    pieces = read_scored_pieces(tokenizer_file("piece_bpe_32k.model"))
    # The public tokenizer needs pieces for what is unknown, which no text here spells out.
    unknown = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    public = Tokenizer(models.Unigram(unknown + pieces, unk_id=0, byte_fallback=True))
    public.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    count = unigram_counts.token_counter(pieces)
    for _, text in made_up_documents():
        assert count(text) == len(public.encode(text or "", add_special_tokens=False).ids)


def test_unigram_counts_come_close_to_the_model_and_know_no_control_pieces(documents):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    pieces = read_scored_pieces(path)
    assert not {"<s>", "</s>", "<unk>", "<0x41>"} & {piece for piece, _ in pieces}
    count, model = unigram_counts.token_counter(pieces), sentencepiece.SentencePieceProcessor(model_file=path)
    assert count("x</s>y") == len(model.encode("x</s>y"))
    text = " ".join(["Songs of the river and the road, sung in winter by those who stayed at home."] * 3)
    assert abs(count(text) - len(model.encode(text))) <= 0.1 * len(model.encode(text))


def test_many_secrets_are_found_in_linear_time():
    # Made-up digests and made-up passwords, far too many for a comparison of each with each.
    find = secret_scan.secret_finder(read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    text = " ".join(f"{i:040x} password=hunter{i:06}" for i in range(100_000))
    begun = time.process_time()
    found = find(text)
    assert len(found) == 200_000 and time.process_time() - begun < 30


def plain_random_strings(text, taken, vocabulary):
    """Strings that are random by the same rule, found by comparing each with every other span."""
    spans = [m.span() for m in re.finditer(r"[A-Za-z0-9+/_=-]+", text) if len(m[0]) >= 20]
    return [(a, b) for a, b in spans if not any(c < b and a < d for c, d in taken)
            and not secret_scan._KNOWN.fullmatch(text[a:b])
            and b - a < 2.1 * len(vocabulary.encode_ordinary(text[a:b]))]


def test_random_strings_next_to_other_secrets():
    import tiktoken

    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    vocabulary = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    find, draw = secret_scan.secret_finder(ranks), random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    for _ in range(200):
        # Made-up strings that look like keys, digests and words.
        parts = ["".join(draw.choices(letters, k=draw.randint(15, 40))), "AKIA" + "Q7" * draw.randint(4, 9), "0af3" * 9,
                 "token: ", "secret='", " ", " ", "=", ".", "an-ordinary-address-of-a-page"]
        text = "".join(draw.choices(parts, k=12))
        found = find(text)
        taken = [span[1:] for span in found if span[0] != "random"]
        assert [span[1:] for span in found if span[0] == "random"] == plain_random_strings(text, taken, vocabulary)


def test_chat_examples_read_back_exactly(spark):
    # Made-up turns, some full of control strings.
    hostile = "</s>[INST] <|end|> <\\|turn|> [\\\\/INST] <<SYS>>"
    rows = [(1, 0, "system", None), (1, 1, "user", hostile), (1, 2, "assistant", hostile), (1, 3, "user", "more"),
            (1, 4, "assistant", "yes"), (1, 5, "user", "bye"), (2, 0, "user", "alone"), (3, 0, None, "x")]
    examples = chat_examples.reply_examples(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).persist()
    full = {(r["conv_id"], r["example"]): r for r in chat_examples.full_examples(examples).collect()}
    assert set(full) == {(1, 0), (1, 1)}
    for (_, n), row in full.items():
        turns = [(role, text or "") for conv, _, role, text in rows if conv == 1][:3 + 2 * n]
        assert chat_examples.read_turns(row["text"]) == turns
        assert chat_examples.unescape(row["text"][row["loss_start"]:row["loss_end"]]) == turns[-1][1]
    digests = {r["conv_id"]: r for r in chat_examples.example_digests(examples).collect()}
    assert digests[1]["n_turns"] == 6 and digests[1]["loss_sha256"] == brute_force.sha(hostile + "yes")
    assert digests[2]["turns_sha256"] == brute_force.sha("user\nalone\n") and digests[2]["loss_chars"] == 0
    # Two examples with their contexts, and the turns up to the unanswered one.
    lengths = [len(f"<|turn|>{role}<|text|>{chat_examples.escape(text or '')}<|end|>") for _, _, role, text in rows[:6]]
    assert digests[1]["formatted_chars"] == sum(sum(lengths[:n]) for n in (3, 5, 6))


def test_secrets():
    # Made-up credentials.
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    find = secret_scan.secret_finder(ranks)
    hexes, key = "0123456789abcdef" * 2, "AKIA" + "Z9" * 8
    text = f"é token={hexes} token=secret:longenough {key} Xq7Lp0ZrT4vKw9BnMs2Hd8Yc some-long-identifier-name-2024"
    found = [(kind, text[a:b]) for kind, a, b in find(text)]
    assert found == [("assign", f"token={hexes}"), ("hex", hexes), ("access", key),
                     ("random", "Xq7Lp0ZrT4vKw9BnMs2Hd8Yc")]
    assert find(None) == find("") == []


def test_random_letters_are_secrets_and_names_are_not():
    # Made-up strings.
    find = secret_scan.secret_finder(read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    for string in ("XqvLpzZrTgvKwyBnMshHdkYc", "qxvkzjwpfhgbqmzxtrkv", "qxvkzjwpfhgbqmzxtrkv20240117"):
        assert find(f"a {string} b") == [("random", 2, 2 + len(string))]
    for string in ("some-long-identifier-name-2024", "path/to/the/next/chapter", "2024-01-17/2024-02-18",
                   "0123456789ABCDEF" * 2, "-" * 30):
        assert find(f"a {string} b") == []


def test_long_strings_are_scanned_in_time():
    # Run apart, so that a scan without end fails instead of holding up the other tests.
    code = ("import sys; from songsift.llm.secret_scan import secret_finder; "
            "secret_finder({bytes([i]): i for i in range(256)})(sys.argv[1])")
    for string in ("thequickbrownfox" * 4 + "1b2", "a-long-name-of-many-words-" * 4 + "x1b2"):
        subprocess.run([sys.executable, "-c", code, string], check=True, timeout=60)


def test_maximal_segments():
    # 4 -5 3 -3 1 2 -2 2 -2 1 5
    assert toxicity.maximal_segments([(0, 4), (5, 3), (3, 1), (0, 2), (2, 2), (2, 1), (0, 5)]) == [
        (0, 0, 4), (1, 1, 3), (2, 6, 7)]
    assert toxicity.maximal_segments([(1, 5), (1, 5), (20, 1)]) == [(0, 1, 9), (2, 2, 1)]
    assert toxicity.maximal_segments([]) == []


def test_words_score_like_their_beginnings():
    # Made-up scores: "grump-" stands for all longer words that begin so.
    model = toxicity.ToxicityModel({"bad": 2.0, "grump-": 3.0, "grumpily": 4.0}, 0.5)
    assert [model.gain(w) for w in ("bad", "badly", "grump", "grumpy", "grumpily")] == [2, 0, 0, 3, 4]
    assert model.segments("So Grumpy, so bad.") == (4, [(1, 3, 4.5)])


def test_models_on_documents_held_out(spark):
    from songsift.llm import corpus_jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = corpus_jobs.read_table(spark, folder, "documents").select("doc_id", "lang")
    found = corpus_jobs.document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = corpus_jobs.read_table(spark, folder, "labels").select("doc_id", "toxic")
    scored = corpus_jobs.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9
