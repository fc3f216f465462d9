"""Text expressions: null markers, lower-casing, lengths and tokenizer stages."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from songsift.settings import DEFAULT_SETTINGS, NULL_MARKERS, ClassifierSettings

# Java regular expression whose word class covers Unicode letters, marks, digits,
# connector punctuation and joiners; used by the Unicode-aware tokenizer variant.
UNICODE_GAP_PATTERN = r"(?U)\W+"


def null_if_marker(col: Column, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """NULL when the value exactly equals one of ``markers``, the value otherwise."""
    return F.when(~col.isin(*markers) | col.isNull(), col)


def is_marker(col: Column, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    return F.coalesce(col.isin(*markers), F.lit(False))


def lowercase(col: Column) -> Column:
    """Unicode lower-casing; characters without case are unchanged."""
    return F.lower(col)


def char_count(col: Column) -> Column:
    """Number of Unicode code points; NULL stays NULL."""
    return F.char_length(col)


def missing_text(col: Column) -> Column:
    """True for NULL or empty text; white space and punctuation count as text."""
    return col.isNull() | (col == F.lit(""))


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list (181 words), the classifier's default."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenizer(input_col: str, output_col: str = "words",
              settings: ClassifierSettings = DEFAULT_SETTINGS,
              pattern: str | None = None) -> RegexTokenizer:
    """Lower-cases, then splits on runs of non-word characters, dropping empty pieces."""
    return RegexTokenizer(
        inputCol=input_col, outputCol=output_col,
        pattern=pattern if pattern is not None else settings.token_pattern,
        gaps=True, toLowercase=settings.to_lowercase,
        minTokenLength=settings.min_token_length,
    )


def stop_words_remover(input_col: str = "words", output_col: str = "filtered_words",
                       settings: ClassifierSettings = DEFAULT_SETTINGS) -> StopWordsRemover:
    return StopWordsRemover(
        inputCol=input_col, outputCol=output_col, stopWords=english_stop_words(),
        caseSensitive=settings.stop_words_case_sensitive, locale="en_US",
    )


def hashing_tf(input_col: str = "filtered_words", output_col: str = "rawFeatures",
               settings: ClassifierSettings = DEFAULT_SETTINGS) -> HashingTF:
    """Term counts per MurmurHash3 (seed 42) bucket; colliding terms add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col,
                     numFeatures=settings.num_features, binary=settings.binary_tf)


def sparse_entries(vector_col: str) -> Column:
    """Array of (bucket, value) structs of an ML vector's non-zero entries.

    Sparse vectors (vector type 0, what the hashing stage emits) are read as
    stored, without densifying; a dense vector contributes its non-zero slots.
    """
    u = F.unwrap_udt(F.col(vector_col))
    sparse = F.arrays_zip(u["indices"].alias("bucket"), u["values"].alias("value"))
    slots = F.sequence(F.lit(0), F.size(u["values"]) - 1)
    dense = F.filter(F.arrays_zip(slots.alias("bucket"), u["values"].alias("value")),
                     lambda e: e["value"] != F.lit(0.0))
    return F.when(u["type"] == F.lit(0), sparse).otherwise(dense)
