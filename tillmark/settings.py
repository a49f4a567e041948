"""Typed settings and defaults for sampling, training and random walks."""

from dataclasses import dataclass

LABEL_PREFIX = "__label__"
LOSSES = ("softmax", "negative_sampling")


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        if not getattr(settings, name) > 0:
            raise ValueError(
                f"{name} must be positive, not {getattr(settings, name)!r}"
            )


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for class balancing and the train/validation split."""

    sample_size: int = 5000
    """Expected row count of a frequent class after downsampling."""
    count_threshold: int = 100
    """Minimum row count for a class to be kept."""
    cut: float = 0.9
    """Percentile within a class from which rows are held out for validation."""
    seed: int = 0

    def __post_init__(self) -> None:
        _require_positive(self, "sample_size")
        if not 0 <= self.cut <= 1:
            raise ValueError(f"cut must lie between 0 and 1, not {self.cut!r}")


@dataclass(frozen=True)
class LabeledFolder:
    """A labelled dataset, such as a train split. Without a folder, jobs use their default input."""

    folder: str | None = None
    class_col: str = "tr_merchant"
    text_col: str = "labeled_line"
    folder_fmt: str = "parquet"


@dataclass(frozen=True)
class TrainerSettings:
    """Training hyperparameters. Each trainer uses those that apply to its model family."""

    family: str = "ngram_votes"
    """Classifier type, unless fixed by the job: ``ngram_votes``, ``naive_bayes`` or ``softmax``."""
    lr: float = 0.1
    """Initial learning rate; decays to zero over the epochs."""
    dim: int = 100
    """Embedding dimension."""
    window: int = 5
    """Context window size, in words on each side."""
    epochs: int = 5
    """Number of passes over the training data."""
    min_count: int = 1
    """Minimum number of occurrences for a word to be kept."""
    min_label_count: int = 1
    """Minimum number of lines for a label to be kept."""
    min_char_ngram: int = 0
    max_char_ngram: int = 0
    """Length bounds for character n-gram features; 0 disables them."""
    word_ngrams: int = 5
    """Maximum length of word n-gram features."""
    buckets: int = 2_000_000
    """Number of hash buckets shared by word and character n-grams."""
    loss: str = "softmax"
    """Loss for the softmax family: ``softmax``, or ``negative_sampling`` for very many labels."""
    negatives: int = 5
    """Number of negative labels sampled per line in each epoch."""
    label_prefix: str = LABEL_PREFIX
    """Prefix that marks a label in training text. Saved with the model to decode its labels."""
    seed: int = 0

    def __post_init__(self) -> None:
        _require_positive(
            self, "lr", "dim", "window", "epochs", "word_ngrams", "buckets"
        )
        _require_positive(self, "negatives")
        if self.loss not in LOSSES:
            raise ValueError(f"loss must be one of {LOSSES}, not {self.loss!r}")
        if self.max_char_ngram and not 1 <= self.min_char_ngram <= self.max_char_ngram:
            raise ValueError("min_char_ngram must lie between 1 and max_char_ngram")


@dataclass(frozen=True)
class RandomWalkSettings:
    """Settings for building the merchant graph and generating random walks over it."""

    size: int = 5
    """Number of nodes in each walk."""
    days: int = 2
    """Maximum days between two payments on a card for their merchants to share an edge."""
    number: int = 1000
    """Number of walks that start at each merchant."""
    seed: int = 0

    def __post_init__(self) -> None:
        _require_positive(self, "size", "days", "number")
