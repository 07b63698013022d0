"""A quality classifier that learns from few labels and many unlabelled documents by co-training.

One logistic regression uses text statistics, the other metadata: `source`, `lang` and `n_chars`.
In each round both score all unlabelled documents, and a sample of each model's high-confidence
predictions is added to the other's training set (Blum and Mitchell, 1998). Finally, each model is
calibrated on out-of-fold predictions and their log odds are combined. Calibration reduces an
uninformative view to the base rate, so it does not affect the score.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, xxhash64
from xxhash import xxh3_64_intdigest

from recallyard.llm.batches import annotate, changes
from recallyard.llm.learners import Linear, fit_calibration, fit_logistic, sigmoid
from recallyard.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Texts, Words
from recallyard.sources.scratch import materialize_measuring, collect_metrics

_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    _PUNCTUATION,
    NOT_ALPHANUMERIC.translate(None, _PUNCTUATION + WHITE_SPACE),
)
_SOURCE_SLOTS, _LANGUAGE_SLOTS = 64, 16
_VIEWS = ("text_view", "metadata_view")
_NUM_FOLDS = 3

# Smooth ratios as if each text had this many extra ordinary words, since short texts are noisy.
_PRIOR_WORDS = 4
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The model is fitted on at most `max_labelled` labelled documents, sampled by hash. In each of
    `exchanges` rounds, a view contributes up to `growth` times as many pseudo-labels, stratified
    by class and each with a probability of at least `confidence`. A pseudo-label has a sample
    weight of `pseudo_weight` relative to a true label.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    growth: float = 0.1
    confidence: float = 0.95
    pseudo_weight: float = 0.3


@dataclass(frozen=True)
class QualityModel:
    """One calibrated model per view, and the prior log odds of good quality that both include."""

    views: tuple[Linear, ...]
    base_log_odds: float

    def chances(self, features: tuple[np.ndarray, ...]) -> np.ndarray:
        log_odds = np.full(len(features[0]), self.base_log_odds)
        for view, view_features in zip(self.views, features):
            log_odds += view.log_odds(view_features) - self.base_log_odds
        return sigmoid(log_odds)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on documents, some of which have a `quality` of 0 or 1 in `labels`.

    Documents with null or conflicting labels are treated as unlabelled. If either class has no
    examples, the model predicts the smoothed base rate for every document.
    """
    valid_labels = (
        labels.filter(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("label"))
        .filter("label IN (0, 1)")
    )
    features = annotate(
        docs.select("doc_id", "text", "source", "lang", "n_chars"),
        lambda batch: [_to_list_array(matrix) for matrix in _features(batch)[0]],
        ", ".join(f"{view} array<float>" for view in _VIEWS),
    )
    features, metrics = materialize_measuring(
        features.select("doc_id", *_VIEWS).join(valid_labels, "doc_id", "left"),
        labels=count("label"),
    )
    labelled = _sample_by_hash(
        features.filter("label IS NOT NULL"), metrics["labels"], config.max_labelled
    )
    labelled = labelled.toArrow()

    y_true = labelled["label"].to_numpy()
    base_log_odds = float(np.log((y_true.sum() + 1) / (len(y_true) - y_true.sum() + 1)))
    if len(np.unique(y_true)) < 2:
        return QualityModel((), base_log_odds)

    learners = [_ViewLearner(view, labelled, config) for view in _VIEWS]
    for round_num in range(1, config.exchanges + 1):
        sample_size = round_num * config.growth * len(y_true)
        samples = [
            learner.sure_of(features.filter("label IS NULL"), sample_size)
            for learner in learners
        ]
        for learner, sample in zip(learners, reversed(samples)):
            learner.pseudo_labelled = sample
    return QualityModel(
        tuple(learner.calibrated(base_log_odds) for learner in learners), base_log_odds
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score`, the probability that a document is good, and a `kept` flag.

    A text without words scores 0. A null `source` or `lang` is treated as an ordinary category,
    and a null or negative `n_chars` counts as 0. No shuffle is required.
    """

    def score_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        features, has_words = _features(batch)
        scores = np.where(has_words, model.chances(features), 0.0)
        return scores, scores >= threshold

    return annotate(docs, score_batch, "quality_score double, kept boolean")


class _ViewLearner:
    """Trains one view's model on the true labels and the pseudo-labels from the other view."""

    def __init__(self, view: str, labelled: pa.Table, config: CoTrainingConfig):
        self._view, self._training = view, config
        self._width = len(labelled[view][0])
        self._features = self._matrix(labelled)
        self._labels = labelled["label"].to_numpy()
        self.pseudo_labelled = labelled.slice(0, 0)

    def sure_of(self, unlabelled: DataFrame, sample_size: float) -> pa.Table:
        """Sample and pseudo-label documents that this view classifies with high confidence."""
        model = self._fit(slice(None))
        confidence = self._training.confidence
        weights = ", ".join(f"{weight!r}D" for weight in model.weights.tolist())
        products = f"zip_with({self._view}, array({weights}), (value, weight) -> value * weight)"
        log_odds = expr(
            f"aggregate({products}, {model.bias!r}D, (sum, term) -> sum + term)"
        )
        confident = unlabelled.filter(
            F.abs(log_odds) >= math.log(confidence / (1 - confidence))
        )
        confident = confident.withColumn("label", (log_odds > 0).cast("double"))
        classes = {"junk": 0, "good": 1}
        counts = collect_metrics(
            confident.select("label"),
            **{
                name: count_if(col("label") == label) for name, label in classes.items()
            },
        )
        samples = []
        for name, label in classes.items():
            quota = math.ceil(sample_size * np.mean(self._labels == label))
            samples.append(
                _sample_by_hash(
                    confident.filter(col("label") == label), counts[name], quota
                )
            )
        return reduce(DataFrame.union, samples).toArrow()

    def calibrated(self, base_log_odds: float) -> Linear:
        """Fit the final model and calibrate it on out-of-fold scores."""
        folds = np.arange(len(self._labels)) % _NUM_FOLDS
        scores = np.zeros(len(self._labels))
        for fold in range(_NUM_FOLDS):
            scores[folds == fold] = self._fit(folds != fold).log_odds(
                self._features[folds == fold]
            )
        calibration = fit_calibration(scores, self._labels)
        if calibration.weights[0] <= 0:
            calibration = Linear(np.zeros(1), base_log_odds)
        return self._fit(slice(None)).followed_by(calibration)

    def _fit(self, train_rows: np.ndarray | slice) -> Linear:
        y_true = self._labels[train_rows]
        y_pseudo = self.pseudo_labelled["label"].to_numpy()
        return fit_logistic(
            np.vstack([self._features[train_rows], self._matrix(self.pseudo_labelled)]),
            np.concatenate([y_true, y_pseudo]),
            np.repeat(
                [1.0, self._training.pseudo_weight], [len(y_true), len(y_pseudo)]
            ),
        )

    def _matrix(self, table: pa.Table) -> np.ndarray:
        values = table[self._view].combine_chunks().flatten().to_numpy()
        return values.reshape(-1, self._width).astype(float)


def _sample_by_hash(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest hashes, sorting only about twice as many."""
    row_hash = xxhash64("doc_id", *_VIEWS)
    candidates = df.filter(
        row_hash / 2.0**64 + 0.5 <= (2 * sample_size + 50) / max(row_count, 1)
    )
    return candidates.orderBy(row_hash).limit(sample_size)


def _features(
    batch: pa.RecordBatch,
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return each view's feature matrix and a mask of the texts that contain words."""
    texts = Texts.of(batch["text"])
    words = Words.of(texts, WHITE_SPACE)
    return (
        _extract_text_features(texts, words),
        _extract_metadata_features(batch),
    ), words.counts > 0


def _extract_text_features(texts: Texts, words: Words) -> np.ndarray:
    """Compute language-agnostic word repetition, word length and character class ratios."""
    num_docs = len(words.counts)
    doc_indices = words.owners
    word_ids = words.numbered()[0]
    word_total = words.counts + _PRIOR_WORDS
    byte_total = np.diff(texts.offsets) + _PRIOR_WORDS * _BYTES_PER_WORD

    def count_distinct(keys: np.ndarray, key_doc_indices: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(key_doc_indices << 40 | keys & (1 << 40) - 1)
        return np.bincount(sorted_keys[~changes(sorted_keys)] >> 40, minlength=num_docs)

    pair_starts = words.pairs(word_ids)[0]
    lengths = words.ends - words.starts
    word_counts = (
        count_distinct(word_ids, doc_indices),
        count_distinct(
            word_ids[pair_starts] << 20 ^ word_ids[pair_starts + 1],
            doc_indices[pair_starts],
        ),
        np.bincount(
            doc_indices[pair_starts],
            word_ids[pair_starts] == word_ids[pair_starts + 1],
            num_docs,
        ),
        np.bincount(doc_indices, lengths == 1, num_docs),
        np.bincount(doc_indices, (lengths > 1) & (lengths < 5), num_docs),
        np.bincount(doc_indices, lengths > 24, num_docs),
    )
    byte_counts = (
        np.diff(np.searchsorted(np.flatnonzero(texts.holds(byte_class)), texts.offsets))
        for byte_class in _BYTE_CLASSES
    )
    ratios = np.column_stack(
        [*(n / word_total for n in word_counts), *(n / byte_total for n in byte_counts)]
    )
    return np.column_stack([ratios, np.sqrt(ratios), np.log(word_total)]).astype(
        np.float32
    )


def _extract_metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    def hash_encode(column: str, slots: int) -> np.ndarray:
        values = batch[column].to_pylist()
        return np.eye(slots)[
            [xxh3_64_intdigest(repr(value).encode()) % slots for value in values]
        ]

    log_chars = np.log1p(
        batch["n_chars"].cast(pa.float64(), safe=False).fill_null(0).to_numpy().clip(0)
    )
    encoded = [
        hash_encode("source", _SOURCE_SLOTS),
        hash_encode("lang", _LANGUAGE_SLOTS),
    ]
    return np.column_stack([*encoded, log_chars, log_chars**2]).astype(np.float32)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
