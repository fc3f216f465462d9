"""Column names, fixed values and classifier defaults shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# The five columns every source corpus must provide, in canonical output order.
REQUIRED_COLUMNS: tuple[str, ...] = ("artist_name", "track_name", "release_date", "genre", "lyrics")

# Strings that a null-marker-aware reader turns into nulls (the pandas CSV defaults).
NULL_MARKERS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Error texts returned instead of a result.
NO_LYRICS_ERROR = "No lyrics provided"
LOAD_ERROR = "Failed to load model"


@dataclass(frozen=True)
class ClassifierSettings:
    """Every parameter of the six-stage classifier and its train/test split.

    The defaults are the settings of the original genre classifier: an ASCII word
    tokenizer, English stop words, 10,000 hashed buckets, IDF without a minimum
    document frequency, a frequency-ordered label index that keeps unseen labels,
    and a 100-tree Gini forest of depth 5.
    """

    text_col: str = "lyrics"
    label_col: str = "genre"
    token_pattern: str = r"\W+"
    to_lowercase: bool = True
    min_token_length: int = 1
    stop_words_case_sensitive: bool = False
    num_features: int = 10000
    binary_tf: bool = False
    min_doc_freq: int = 0
    label_order: str = "frequencyDesc"
    handle_invalid: str = "keep"
    num_trees: int = 100
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset: str = "sqrt"
    bootstrap: bool = True
    subsampling_rate: float = 1.0
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    seed: int = 42
    # Forest memory budget per aggregation pass (node grouping; part of the model's settings).
    max_memory_mb: int = 256
    # Share of training rows the forest trains on, by a seeded sample; the weights and
    # label index always use every training row.
    forest_sample_fraction: float = 1.0
    # Rows of a partition that the fit works on, so that partitions grow in number and not in
    # size. The trees depend on this, but not on how the input is stored or on the cores.
    rows_per_fit_partition: int = 500
    # Beyond this many partitions, they grow in size after all. Each one sends statistics of every
    # tree node at every level, so that the traffic grows with partitions, not with rows. A
    # cluster with more cores than this can use a higher number.
    max_fit_partitions: int = 24
    # Keyed split: md5("<split_seed>:<key>") bucketed into split_buckets.
    split_seed: int = 42
    train_fraction: float = 0.8
    split_buckets: int = 10000


DEFAULT_SETTINGS = ClassifierSettings()
