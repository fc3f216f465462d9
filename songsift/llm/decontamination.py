"""Benchmark passages in documents, found through a positional inverted index.

The rarest words of each benchmark window are looked up in the documents. Their postings,
shifted by the word's place in the benchmark text, must meet at one position; only there
are the texts compared word by word. Postings that almost meet show passages with words
put in, left out or changed. Every step is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from songsift.llm.key_filter import likely_rows
from songsift.llm.line_dedup import LOWER, UPPER
from songsift.llm.saved import saved

#: A word is a run of digits, ASCII letters and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def find_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                  text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = 10, anchors: int = 2, distance: int | None = None) -> DataFrame:
    """Which words of each document lie in a window of a benchmark text.

    A window is ``window`` consecutive words of an item; an item with fewer words is one
    window. ``anchors`` is how many of a window's rarest words must meet before texts are
    compared; it doesn't change the result. Returns one row per row of ``documents``:
    ``key``, ``n_words``, ``hits`` (places of such words, from 0) and ``items`` (the
    distinct items, as text). NULL texts have no words, and both arrays are empty then.

    With a ``distance``, ``near`` has the places where ``anchors`` (two at least) of the
    ``anchors + 1`` rarest words of a window stand as in the benchmark, give or take
    ``distance`` words between them. So one word of each window may be another. Words that
    no document holds aren't among the rarest, and windows with several are passed over.
    """
    # Tables of the benchmark are written out, so that Spark knows their size when it picks a join.
    items = saved(benchmark.select(F.col(item).cast("string").alias("item"),
                                   words_of(F.col(item_text)).alias("item_words")).where(
        F.size("item_words") > 0).distinct().withColumn("number", F.xxhash64("item", "item_words")), "benchmark-items")
    terms = saved(items.select(F.explode("item_words").alias("word")).distinct(), "benchmark-words")
    # The documents' words in order: their place in the array is their position.
    texts = saved(documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(
        words_of(F.col(text)), F.array().cast("array<string>")).alias("words")), "word-positions")
    # How often each benchmark word occurs: a window's rarest words select its postings.
    frequency = saved(likely_rows(texts.select(F.explode("words").alias("word")), "word", terms).groupBy("word").agg(
        F.count("*").alias("n")).join(terms, "word"), "benchmark-word-counts")
    windows = saved(_anchored_windows(items, frequency, window, anchors if distance is None else anchors + 1).where(
        F.col("missing") <= (0 if distance is None else 1)), "benchmark-windows")
    places = saved(windows.select("number", F.explode("rarest").alias("offset")).distinct().join(
        items, "number").select("number", "offset", F.get("item_words", "offset").alias("word")), "benchmark-places")
    postings = likely_rows(texts.select("row", F.posexplode("words").alias("at", "word")), "word",
                           places.select("word")).join(places, "word")
    # Which of an item's places met at one start, as bits. Places 64 apart share a bit,
    # which can only let more through to the comparison.
    offsets = [] if distance is None else [F.collect_set("offset").alias("offsets")]
    met = postings.groupBy("row", "number", (F.col("at") - F.col("offset")).alias("start")).agg(
        F.bit_or(_bit(F.col("offset"))).alias("met"), *offsets)
    met = met if distance is None else saved(met, "meeting-postings")
    masks = windows.where("missing = 0").select("number", F.aggregate(
        F.slice("rarest", 1, anchors), F.lit(0).cast("long"), lambda mask, offset: mask.bitwiseOR(_bit(offset))).alias("mask"))
    complete = F.exists("masks", lambda mask: mask.bitwiseAND(F.col("met")) == mask)
    starts = met.join(masks.groupBy("number").agg(F.collect_set("mask").alias("masks")), "number").where(
        complete).groupBy("row", "number").agg(F.collect_list("start").alias("starts"))
    candidates = saved(starts.join(items, "number").groupBy("row").agg(
        F.collect_list(F.struct("item", "item_words", "starts")).alias("found")), "benchmark-candidates")
    # Only texts that may hold a passage are shuffled; the others are known by their length.
    compared = likely_rows(texts.select("row", "words"), "row", candidates.select("row")).join(candidates, "row")
    hits = F.filter(F.transform("found", lambda f: F.struct(f["item"].alias("item"), F.flatten(F.transform(
        f["starts"], lambda start: _hits(F.col("words"), f["item_words"], start, window))).alias("hits"))),
        lambda f: F.size(f["hits"]) > 0)
    passages = compared.select("row", _once(hits, lambda found: F.struct(
        F.array_distinct(F.flatten(found["hits"])).alias("hits"),
        F.array_distinct(found["item"]).alias("items"))).alias("f")).select("row", "f.hits", "f.items")
    result = texts.select("row", "key", F.size("words").cast("long").alias("n_words")).join(passages, "row", "left")
    near = []
    if distance is not None:
        result = result.join(_near_places(met, windows, distance, max(2, anchors)), "row", "left")
        near = [F.coalesce("near", F.array().cast("array<int>")).alias("near")]
    return result.select(F.col("key").alias(key), "n_words",
                         F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"), *near)


def _bit(offset: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (offset % 64).cast("int"))


def _anchored_windows(items: DataFrame, frequency: DataFrame, window: int, anchors: int) -> DataFrame:
    """For every window, the places in its item of its rarest words that documents hold.

    ``missing`` is how many of its words no document holds. Such a window can't occur whole.
    """
    word = items.select("number", F.size("item_words").alias("length"),
                        F.posexplode("item_words").alias("offset", "word"))
    counted = word.join(frequency, "word", "left").select(
        "number", "length", "offset", F.coalesce("n", F.lit(0)).alias("n"))
    first = F.greatest(F.lit(0), F.col("offset") - window + 1)
    last = F.greatest(F.lit(0), F.least(F.col("offset"), F.col("length") - window))
    in_window = counted.select("number", "offset", "n", F.explode(F.sequence(first, last)).alias("start"))
    held = F.when(F.col("n") > 0, F.struct("n", "offset"))
    rarest = F.slice(F.array_sort(F.collect_list(held)), 1, anchors)
    return in_window.groupBy("number", "start").agg(
        rarest.alias("r"), F.count_if(F.col("n") == 0).alias("missing")).select(
        "number", F.col("r.offset").alias("rarest"), "missing")


def _near_places(met: DataFrame, windows: DataFrame, distance: int, least: int) -> DataFrame:
    """Each row's places of rare words, ``least`` of which begin a window at most ``distance`` apart."""
    before = Window.partitionBy("row", "number").orderBy("start").rangeBetween(-distance, 0)
    seen = F.transform("offsets", lambda offset: F.struct(
        offset.alias("offset"), (F.col("start") + offset).alias("at")))
    close = met.select("row", "number", "start", seen.alias("seen")).select(
        "row", "number", F.flatten(F.collect_list("seen").over(before)).alias("close")).where(
        F.size(F.array_distinct("close.offset")) > 1)
    per_item = windows.where(F.size("rarest") > 1).groupBy("number").agg(F.collect_set("rarest").alias("sets"))
    complete = F.filter("sets", lambda rarest: F.size(F.array_intersect(rarest, F.col("close.offset"))) >= least)
    places = F.flatten(F.transform(complete, lambda rarest: F.transform(F.filter(
        "close", lambda c: F.array_contains(rarest, c["offset"])), lambda c: c["at"])))
    return close.join(per_item, "number").select("row", F.explode(places).alias("at")).groupBy(
        "row").agg(F.array_sort(F.collect_set("at")).alias("near"))


def _hits(words: Column, item_words: Column, start: Column, window: int) -> Column:
    """The places in ``words`` that a window of the item covers when it begins at ``start``."""
    length = F.size(item_words)
    need = F.least(length, F.lit(window))
    same = F.array_join(F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.when(
        (start + i >= 0) & (F.get(words, F.greatest(start + i, F.lit(0))) == F.get(item_words, i)), "1"
    ).otherwise("0")), "")
    # A run that long within need - 1 places on either side always covers the place itself.
    covered = _once(same, lambda same: F.filter(F.sequence(F.lit(0), length - 1), lambda i: F.contains(
        F.substr(same, F.greatest(i - need + 2, F.lit(1)), i + need - F.greatest(i - need + 1, F.lit(0))),
        F.repeat(F.lit("1"), need))))
    return F.transform(covered, lambda i: start + i)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used inside."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
