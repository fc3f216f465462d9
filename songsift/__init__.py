"""songsift: supervised text classification of song lyrics on Spark.

The package merges labelled lyric corpora, profiles their labels, turns text into
hashed TF-IDF features, trains and evaluates a random forest with Spark ML, persists
it, and scores whole request tables or request streams into ranked per-genre
probabilities. Every step is a DataFrame job; only model-sized data (labels, IDF
weights, trees) ever reaches the Spark driver.
"""

from songsift.settings import ClassifierSettings, DEFAULT_SETTINGS

__all__ = ["ClassifierSettings", "DEFAULT_SETTINGS"]
