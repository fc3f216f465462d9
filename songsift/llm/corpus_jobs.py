"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and works on whole tables and whole texts.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.llm import (byte_bpe, chat_examples, clustering, decontamination, language_id, line_dedup,
                          manifest, minhash, near_duplicates, secret_scan, toxicity, unigram_counts,
                          vector_search)
from songsift.llm.vocabularies import read_ranks, read_scored_pieces, tokenizer_file

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
SCORED_PIECES = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def key_remainder(key: Column, modulus: int) -> Column:
    """The CRC-32 of a key's decimal text, modulo ``modulus``: a stable way to deal rows out."""
    return F.crc32(key.cast("string").cast("binary")) % modulus


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the scored piece vocabulary."""
    pieces = read_scored_pieces(tokenizer_file(SCORED_PIECES))
    return read_table(spark, data_dir, "documents").select(
        "doc_id", unigram_counts.count_tokens(spark, F.col("text"), pieces).alias("n_tokens"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled documents that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = key_remainder(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(documents, labels)
    found = toxicity.assess_toxicity(spark, F.col("text"), model)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts per kind, and where they stand."""
    ranks = read_ranks(tokenizer_file(BYTE_RANKS))
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", secret_scan.find_secrets(spark, F.col("text"), ranks).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("found", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", of_kind(secret_scan.ASSIGN).alias("n_assign"),
                        of_kind(secret_scan.ACCESS).alias("n_access"), of_kind(secret_scan.HEX).alias("n_hex"),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's byte-level BPE ids, counted and digested, and its decoded text's digest."""
    ranks = read_ranks(tokenizer_file(BYTE_RANKS))
    return read_table(spark, data_dir, "documents").select(
        "doc_id", byte_bpe.round_trip_column(spark, F.col("text"), ranks).alias("both")).select(
        "doc_id", (F.length("both.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"), F.sha2("both.text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, learned from those that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = key_remainder(F.col("doc_id"), 4) == 2
    model = language_id.fit_language_codes(documents.where(~held_out))
    found = language_id.identify_language(spark, F.col("text"), model)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        "found.ambiguous")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's line counts and the digest of what is left without repeated lines."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items.

    ``n_near`` also counts words of passages that were changed a little.
    """
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"), distance=2)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose 3-word shingles overlap to nine tenths."""
    return near_duplicates.link_near_duplicates(
        read_table(spark, data_dir, "documents"), words=3, similarity=(9, 10))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    vectors = vector_search.integer_vectors(read_table(spark, data_dir, "embeddings"),
                                            "vec_id", "embedding", 1024)
    return vector_search.top_by_inner_product(vectors, vectors.where(F.col("id") % 100 == 0))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations as one example per reply and digests what they hold."""
    return chat_examples.example_digests(chat_examples.reply_examples(conversations))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding of 64 components, with figures and digest of the cluster."""
    vectors = clustering.whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024, 64)
    found = clustering.cluster_vectors(vectors, 64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]

    def of_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)

    return found.vectors.select(
        F.col("id").alias("vec_id"), "cluster", "distance",
        of_cluster(found.inertia, "long").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"))


def min_hash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose 5-word shingles overlap to 85 in 100; one of each is kept."""
    return minhash.group_near_duplicates(read_table(spark, data_dir, "documents"), similarity=(85, 100)).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


#: What a document's leaf covers, in this order.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against texts of which a third lost their capitals."""
    documents = read_table(spark, data_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    text = F.when(key_remainder(F.col("doc_id"), 3) == 0, lowered).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "lang", manifest.leaf(*map(F.col, LEAF_FIELDS)).alias("leaf"),
                              manifest.leaf(*map(F.col, LEAF_FIELDS[:-1]), text).alias("now"))
    proven = manifest.prove_leaves(leaves, group="lang", order="doc_id", carry=("now",))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(), 256).alias("proof_sha256"),
                         manifest.folded("now").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
