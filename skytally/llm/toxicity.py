"""k-nearest-neighbour toxicity scoring, with the neighbours returned as evidence.

Texts are encoded as TF-IDF vectors and searched by exact cosine similarity in a block-max index.
With the full vocabulary, neighbours would match on language and topic rather than tone, so terms
are selected by information gain (Yang and Pedersen, 1997) and the vocabulary size is tuned by
leave-one-out cross-validation. Votes are weighted by similarity and converted to probabilities
with Platt scaling.

The corpus is scanned twice, for document frequencies and for scores, and never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError
from skytally.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from skytally.llm.corpus import select_document_texts
from skytally.llm.ragged import RaggedArray, lengths_to_offsets
from skytally.llm.training import (
    PlattCalibration,
    SampleLimits,
    sample_training_examples,
)
from skytally.llm.words import split_words
from skytally.llm.workers import map_texts
from skytally.sources.scratch import materialize

# Word prefixes serve as language-independent stems, so inflected forms of an insult still match.
_STEM_LENGTHS = (4, 5, 6, 7)
# Vocabulary growth factor, and early-stopping patience (consecutive sizes without improvement).
_GROWTH, _PATIENCE = 1.25, 6

_SCORE_SCHEMA = "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, label: int>>"


def fit_toxicity_model(
    examples: DataFrame,
    corpus: DataFrame,
    limits: SampleLimits = SampleLimits(),
    neighbours: int = 9,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a k-NN model on a sample of labelled texts (`doc_id`, `text`, `label`; 1 is toxic).

    Document frequencies are computed over all of `corpus`. `limits` and `max_terms` cap the model
    size. Invalid and duplicate rows are handled by `sample_training_examples`. With only one
    class, all texts score near its label; with no examples, they score 0.5.
    """
    if neighbours < 1 or max_terms < 1:
        raise InvalidArgumentError(
            "the model needs at least one neighbour and one term"
        )
    sample = materialize(sample_training_examples(examples, limits))
    vocabulary = _select_terms_by_information_gain(sample, max_terms)
    idf = _compute_idf(select_document_texts(corpus), vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        term_ids = _lookup_term_ids(batch["text"], vocabulary).to_arrow()
        return batch.drop_columns("text").append_column("terms", term_ids)

    encoded = map_texts(
        sample, encode_batch, "doc_id long, label int, terms array<int>"
    )
    encoded = encoded.toArrow().sort_by("doc_id")
    term_ids = RaggedArray.from_arrow(encoded["terms"].combine_chunks())
    doc_ids = encoded["doc_id"].to_numpy()
    labels = encoded["label"].to_numpy()

    best_model = None
    best_loss = math.inf
    stalled_rounds = 0
    size = 0
    while best_model is None or (size < len(vocabulary) and stalled_rounds < _PATIENCE):
        size = min(int(size * _GROWTH) + 1, len(vocabulary))
        vectors = _tf_idf(term_ids.where(term_ids.values < size), idf)
        index = BlockMaxIndex(vectors, size)
        model = ToxicityModel(
            vocabulary[:size], idf, index, doc_ids, labels, neighbours
        )
        votes = model.votes_of_the_others(vectors)
        calibration = PlattCalibration.fit(votes, labels)
        stalled_rounds += 1
        if (loss := calibration.loss(votes, labels)) < best_loss:
            best_model = replace(model, calibration=calibration)
            best_loss = loss
            stalled_rounds = 0
    return best_model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (the probability that the whole text is toxic) and `evidence`.

    The evidence lists the nearest examples, nearest first, with `doc_id`, `cosine` and `label`.
    A text that is null, empty or has no vocabulary terms has no evidence and is scored as a vote
    of 0. Identical texts get the same score, even when neighbours tie. Invalid IDs and extra
    columns are handled by `select_document_texts`. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, evidence = broadcast_model.value(batch["text"])
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "score": scores, "evidence": evidence}
        )

    return map_texts(select_document_texts(docs), score_batch, _SCORE_SCHEMA)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier holding the vocabulary, IDF weights and indexed training examples."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: PlattCalibration = PlattCalibration()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the score and evidence for each text."""
        vectors = _tf_idf(_lookup_term_ids(texts, self.vocabulary), self.idf)
        nearest, cosines = self.index.nearest(vectors, self.neighbours)
        found = nearest != NO_NEIGHBOUR
        columns = [
            self.doc_ids[nearest[found]],
            cosines[found],
            self.labels[nearest[found]],
        ]
        matches = pa.StructArray.from_arrays(columns, ["doc_id", "cosine", "label"])
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(found.sum(axis=1)).astype(np.int32), matches
        )
        return self.calibration(self._votes(nearest, cosines)), evidence

    def votes_of_the_others(self, examples: SparseVectors) -> np.ndarray:
        """Return the leave-one-out vote for each indexed example."""
        nearest, cosines = self.index.nearest(examples, self.neighbours + 1)
        excluded = nearest == np.arange(len(nearest))[:, None]
        excluded[:, -1] |= ~excluded.any(axis=1)
        return self._votes(nearest, np.where(excluded, 0, cosines))

    def _votes(self, nearest: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        # Smooth with one full-weight non-toxic vote so a few distant neighbours have little effect.
        weights = cosines**2
        neighbour_labels = np.append(self.labels, 0)[nearest]
        return (weights * neighbour_labels).sum(axis=1) / (weights.sum(axis=1) + 1)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, RaggedArray, RaggedArray]:
    """Return the batch's distinct terms, term IDs per distinct word, and word IDs per text.

    Terms are lowercase alphanumeric tokens and their stems.
    """
    vocabulary, words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+", " "
    )
    tokens, tokens_by_word = split_words(normalized)
    stems = (
        pc.utf8_replace_slice(tokens, length, 2**31, "-") for length in _STEM_LENGTHS
    )
    encoded = pa.concat_arrays([tokens, *stems]).dictionary_encode()
    is_valid = pc.utf8_length(tokens).to_numpy()[:, None] > (0, *_STEM_LENGTHS)
    term_ids = encoded.indices.to_numpy().reshape(is_valid.shape, order="F")
    terms_by_token = RaggedArray(
        term_ids[is_valid], lengths_to_offsets(is_valid.sum(axis=1))
    )
    return encoded.dictionary, tokens_by_word.substitute(terms_by_token), words


def _lookup_term_ids(texts: pa.Array, vocabulary: pa.Array) -> RaggedArray:
    """Map each text's term occurrences to vocabulary indices, dropping unknown terms."""
    terms, terms_by_word, words = _extract_terms(texts)
    term_ids = (
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[terms_by_word.values]
    )
    return words.substitute(
        RaggedArray(term_ids, terms_by_word.offsets).where(term_ids >= 0)
    )


def _tf_idf(occurrences: RaggedArray, idf: np.ndarray) -> SparseVectors:
    """Build L2-normalized TF-IDF vectors with weights (1 + log count) * idf."""
    n_texts = len(occurrences.lengths)
    n_terms = max(len(idf), 1)
    pair_keys = occurrences.owners() * n_terms + occurrences.values
    unique_keys, counts = np.unique(pair_keys, return_counts=True)
    row_ids, term_ids = np.divmod(unique_keys, n_terms)
    weights = (1 + np.log(counts)) * idf[term_ids]
    weights /= np.sqrt(np.bincount(row_ids, weights**2, n_texts))[row_ids]
    return SparseVectors(
        RaggedArray(
            term_ids, lengths_to_offsets(np.bincount(row_ids, minlength=n_texts))
        ),
        weights,
    )


def _select_terms_by_information_gain(sample: DataFrame, max_terms: int) -> pa.Array:
    """Return the sample's top `max_terms` terms in descending order of information gain."""

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, terms_by_word, words = _extract_terms(batch["text"])
        doc_terms = words.substitute(terms_by_word).distinct()
        toxic_terms = doc_terms.values[
            batch["label"].to_numpy()[doc_terms.owners()] == 1
        ]
        doc_freq, toxic_freq = (
            np.bincount(ids, minlength=len(terms))
            for ids in (doc_terms.values, toxic_terms)
        )
        counts = pa.record_batch(
            {"term": terms, "holders": doc_freq, "toxic": toxic_freq}
        )
        return counts.filter(doc_freq > 0)

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0)
            for n in (positives, total - positives)
        )

    totals = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    n_texts, n_toxic = map(F.lit, totals)
    doc_freq = F.sum("holders")
    toxic_freq = F.sum("toxic")
    gain = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    counts = map_texts(sample, count_terms, "term string, holders long, toxic long")
    gains = counts.groupBy("term").agg(gain.alias("gain"))
    sort_order = (F.desc("gain"), "term")
    # Materialize first: a direct collect would merge every partition's top terms on the driver.
    top_terms = materialize(gains.orderBy(*sort_order).limit(max_terms))
    return pa.array(
        [row.term for row in top_terms.orderBy(*sort_order).take(max_terms)],
        pa.string(),
    )


def _compute_idf(corpus: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over the whole corpus."""

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_terms = _lookup_term_ids(batch["text"], vocabulary).distinct()
        term_ids, doc_freq = np.unique(doc_terms.values, return_counts=True)
        return pa.record_batch({"term": term_ids, "holders": doc_freq})

    doc_freq = np.zeros(len(vocabulary))
    counts = (
        map_texts(corpus, count_terms, "term int, holders long")
        .groupBy("term")
        .sum("holders")
    )
    for term_id, total in counts.collect():
        doc_freq[term_id] = total
    return np.log((corpus.count() + 1) / (doc_freq + 1)) + 1
