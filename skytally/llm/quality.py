"""Quality scoring with an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text has two feature groups: word n-grams and word-shape n-grams. Shapes look like `Aa,` or
`A!!` and are flagged when a word repeats the previous one. Each n-gram indicator is scaled by its
log-count ratio between the classes, and each group is L2-normalized. A linear model with hinge
loss is fitted by dual coordinate descent (Hsieh et al., 2008).

Training runs in a single task on a bounded sample. Scoring is a single scan with a fixed-size
model, which is broadcast in compressed form and decompressed only where texts are scored.
"""

from __future__ import annotations

import io
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skytally.llm.corpus import select_document_texts
from skytally.llm.ragged import RaggedArray
from skytally.llm.training import (
    PlattCalibration,
    SampleLimits,
    sample_training_examples,
)
from skytally.llm.words import hash_strings, ngram_hashes, split_words
from skytally.llm.workers import BatchStream, map_partitions, map_texts

# Number of hash buckets per feature group; word features precede shape features.
_WORD_FEATURES, _SHAPE_FEATURES = 1 << 21, 1 << 18
_NUM_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES
_WORD_WIDTHS, _SHAPE_WIDTHS = (1, 2), (1, 2, 3, 4)
_SHAPE_REPLACEMENTS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}
_CALIBRATION_FOLDS = 3

# One sorted array of distinct n-gram feature indices per text.
Features = list[np.ndarray]


def fit_quality_model(
    examples: DataFrame,
    limits: SampleLimits = SampleLimits(),
    cost: float = 1.0,
    tolerance: float = 0.05,
) -> QualityModel:
    """Fit a model on a bounded sample of labelled texts (`doc_id`, `text`, `label`; 1 is good).

    `cost` is the SVM C parameter, trading off hinge loss against regularization. Training stops
    when no example's projected gradient exceeds `tolerance`. See `sample_training_examples` for
    how invalid rows are handled. With only one class, all texts score near its label; with no
    examples, they score 0.5.
    """

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = pa.array(ngram_features(batch["text"]), pa.list_(pa.int32()))
        return batch.drop_columns("text").append_column("features", features)

    sample_df = sample_training_examples(examples, limits)
    features_df = map_texts(
        sample_df, extract_features, "doc_id long, label int, features array<int>"
    )
    single_partition_df = features_df.repartition(1).sortWithinPartitions("doc_id")
    schema = "packed binary, bias double, slope double, intercept double"
    model_row = map_partitions(
        single_partition_df, partial(_fit_partition, cost, tolerance), schema
    ).first()
    if model_row is None:
        return QualityModel.of(*np.zeros((2, _NUM_FEATURES), np.float32), 0.0)
    calibration = PlattCalibration(model_row.slope, model_row.intercept)
    return QualityModel(bytes(model_row.packed), model_row.bias, calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the full text is high quality.

    Identical texts get the same score. A null or empty text has no n-grams, so it is scored from
    the bias alone. See `select_document_texts` for how invalid ids and extra columns are handled.
    Empty input returns no rows.
    """
    # Broadcast a fresh copy to exclude any decompressed arrays cached by earlier use.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "score": broadcast_model.value(batch["text"])}
        )

    return map_texts(
        select_document_texts(docs), score_batch, "doc_id long, score double"
    )


@dataclass(frozen=True)
class QualityModel:
    """An NBSVM model with a log-count ratio and a weight per hashed n-gram.

    `packed` stores the nonzero entries. They are decompressed to 19 MB of dense arrays on first
    use, regardless of the training data.
    """

    packed: bytes = field(repr=False)
    bias: float
    calibration: PlattCalibration = PlattCalibration()

    @classmethod
    def of(cls, ratios: np.ndarray, weights: np.ndarray, bias: float) -> QualityModel:
        """Build a model by losslessly compressing the per-feature ratios and weights."""
        nonzero_mask = (ratios != 0) | (weights != 0)
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            used=np.packbits(nonzero_mask),
            values=[ratios[nonzero_mask], weights[nonzero_mask]],
        )
        return cls(buffer.getvalue(), bias)

    @property
    def ratios(self) -> np.ndarray:
        return self._expanded[0]

    @property
    def weights(self) -> np.ndarray:
        return self._expanded[1]

    @cached_property
    def _expanded(self) -> np.ndarray:
        dense_params = np.zeros((2, _NUM_FEATURES), np.float32)
        with np.load(io.BytesIO(self.packed)) as archive:
            dense_params[:, np.unpackbits(archive["used"]).view(bool)] = archive[
                "values"
            ]
        return dense_params

    @classmethod
    def fit(
        cls, features: Features, labels: np.ndarray, cost: float, tolerance: float
    ) -> QualityModel:
        """Fit on all examples and calibrate on out-of-fold margins."""
        folds = np.arange(len(labels)) % _CALIBRATION_FOLDS
        margins = np.zeros(len(labels))
        for fold in range(_CALIBRATION_FOLDS):
            is_train = folds != fold
            train_features, val_features = (
                list(compress(features, mask)) for mask in (is_train, ~is_train)
            )
            margins[~is_train] = _fit_svm(
                train_features, labels[is_train], cost, tolerance
            ).margins(val_features)
        final_model = _fit_svm(features, labels, cost, tolerance)
        return replace(final_model, calibration=PlattCalibration.fit(margins, labels))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(self.margins(ngram_features(texts)))

    def margins(self, features: Features) -> np.ndarray:
        dot_products = (
            self.weights[indices] @ _normalized_feature_values(indices, self.ratios)
            for indices in features
        )
        return np.fromiter(dot_products, float) + self.bias


def ngram_features(texts: pa.Array) -> Features:
    """Return the sorted, distinct feature indices of each text's word and shape n-grams."""
    vocabulary, words = split_words(texts)
    shapes = vocabulary
    for pattern, replacement in _SHAPE_REPLACEMENTS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[words.offsets[:-1][words.lengths > 0]] = False
    word_hashes = RaggedArray(
        hash_strings(pc.utf8_lower(vocabulary))[words.values], words.offsets
    )
    shape_hashes = RaggedArray(
        hash_strings(shapes)[words.values] + is_repeat, words.offsets
    )
    ngram_specs = [(word_hashes, width, 0, _WORD_FEATURES) for width in _WORD_WIDTHS]
    ngram_specs += [
        (shape_hashes, width, _WORD_FEATURES, _SHAPE_FEATURES)
        for width in _SHAPE_WIDTHS
    ]
    indices = np.empty((len(words.values), len(ngram_specs)), np.int32)
    for column, (hashes, width, offset, n_buckets) in zip(indices.T, ngram_specs):
        column[:] = offset + ngram_hashes(hashes, width).values % n_buckets
    return (
        RaggedArray(indices.ravel(), words.offsets * len(ngram_specs))
        .distinct()
        .lists()
    )


def log_count_ratios(features: Features, labels: np.ndarray) -> np.ndarray:
    """Return each feature's log ratio of smoothed relative frequency in class 1 to class 0.

    Features that occur in only one example do not generalize, so their ratio is 0.
    """
    counts = np.zeros((2, _NUM_FEATURES), np.float32)
    for indices, label in zip(features, labels):
        counts[label, indices] += 1
    has_support = counts.sum(axis=0) > 1
    freqs = (counts[:, has_support] + 1) / (counts[:, has_support] + 1).sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    ratios[has_support] = np.log(freqs[1] / freqs[0])
    return ratios


def dual_coordinate_descent(
    get_sparse_vector: Callable[[int], tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM on sparse (indices, values) examples and return its weights and bias.

    Each step optimizes one example's dual variable. Examples held at a bound are skipped until the
    active set converges (shrinking). Training stops after a full pass with no updates.
    """
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals, signs = [0.0] * len(signs), signs.tolist()
    all_examples = list(range(len(signs)))
    rng = np.random.default_rng(0)
    active = all_examples
    while True:
        next_active, updated = [], False
        for i in rng.permutation(active).tolist():
            (indices, values), sign, dual = get_sparse_vector(i), signs[i], duals[i]
            gradient = sign * (float(weights[indices] @ values) + bias) - 1
            if dual == (0 if gradient > 0 else cost):
                continue
            next_active.append(i)
            if abs(gradient) > tolerance:
                curvature = float(values @ values) + 1
                duals[i] = min(max(dual - gradient / curvature, 0), cost)
                step, updated = sign * (duals[i] - dual), True
                weights[indices] += step * values
                bias += step
        if not updated and active is all_examples:
            return weights, bias
        active = next_active if updated else all_examples


def _normalized_feature_values(indices: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return one text's log-count ratios, L2-normalized separately for word and shape features."""
    values = ratios[indices]
    shape_start = indices.searchsorted(np.int32(_WORD_FEATURES))
    for group in (values[:shape_start], values[shape_start:]):
        group /= np.sqrt(group @ group) or 1
    return values


def _fit_svm(
    features: Features, labels: np.ndarray, cost: float, tolerance: float
) -> QualityModel:
    ratios = log_count_ratios(features, labels)

    def get_sparse_vector(example_idx: int) -> tuple[np.ndarray, np.ndarray]:
        indices = features[example_idx].astype(np.intp)
        return indices, _normalized_feature_values(indices, ratios)

    weights, bias = dual_coordinate_descent(
        get_sparse_vector, 2 * labels - 1, cost, tolerance
    )
    return QualityModel.of(ratios, weights, bias)


def _fit_partition(cost: float, tolerance: float, batches: BatchStream) -> BatchStream:
    features, labels = [], []
    for batch in batches:
        features += RaggedArray.from_arrow(batch["features"]).lists()
        labels += batch["label"].to_pylist()
    if not labels:
        return
    model = QualityModel.fit(features, np.array(labels), cost, tolerance)
    features.clear()
    model_fields = dict(packed=model.packed, bias=model.bias)
    yield pa.RecordBatch.from_pylist([model_fields | vars(model.calibration)])
