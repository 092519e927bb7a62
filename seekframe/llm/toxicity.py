"""Detect toxic sentences from document-level labels using multiple-instance learning.

A logistic model scores each sentence from its words. A document is toxic if any of its sentences is, so its score is
their noisy-OR, ``1 - (1 - leak) * product(1 - sentence score)``; the leak accounts for labels that no sentence
explains. The loss uses only the document score, and its gradient propagates to individual sentences and words. Weights
are non-negative, so benign words cannot dilute a toxic one, and a sentence with no weighted words scores exactly zero,
so length alone never makes a document toxic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seekframe.llm.batches import (
    SLICE_SIZE,
    Columns,
    store,
    text_bytes,
    with_computed_columns,
)
from seekframe.llm.ragged import Ragged, factorize_keys
from seekframe.llm.words import ALPHANUMERIC, byte_class, in_byte_class, split_words
from seekframe.session import broadcast_if_small

# The sum of word weights at which a sentence's toxicity probability is about 0.5.
LOGIT_OFFSET = 4.0
_SENTENCE_ENDS = byte_class(rb"[.!?\n]")


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training uses at most ``max_documents`` labelled documents totalling at most ``max_bytes`` of text, sampled by a
    hash of their ids. A word is selected as a feature only if its documents have an above-average toxic rate, with a
    log-likelihood ratio of at least ``min_evidence``. The L1 coefficient on the summed log loss is ``penalty`` times
    the square root of the number of documents. Each step masks a ``dropout`` fraction of the words, so that toxic
    words that usually co-occur each become predictive on their own.
    """

    max_documents: int = 20_000
    max_bytes: int = 32 << 20
    min_evidence: float = 6.0
    penalty: float = 0.002
    dropout: float = 0.5
    steps: int = 200
    learning_rate: float = 0.3


@dataclass(frozen=True)
class _Sentences:
    """The sentences of a batch of texts. ``words`` holds each sentence's distinct words as ``vocabulary`` indices."""

    per_text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    words: Ragged
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: Ragged) -> _Sentences:
        """Split texts into sentences, each from its first word through the next ``.``, ``!``, ``?`` or line break."""
        words = split_words(texts, ALPHANUMERIC)
        bounds = np.sort(
            np.append(
                texts.offsets,
                np.flatnonzero(in_byte_class(texts.values, _SENTENCE_ENDS)) + 1,
            )
        )
        word_offsets = np.searchsorted(words.positions, bounds)
        non_empty = np.flatnonzero(np.diff(word_offsets))
        sentences = Ragged.of_lengths(
            words.ids.values, np.diff(word_offsets)[non_empty]
        )
        distinct = np.zeros(len(sentences.values), bool)
        distinct[
            factorize_keys(
                sentences.owners() * len(words.vocabulary) + sentences.values
            )[1]
        ] = True
        starts = words.positions[sentences.starts]
        per_text = Ragged(
            np.arange(len(starts)), np.searchsorted(starts, texts.offsets)
        )
        shift = texts.starts[per_text.owners()]
        return cls(
            per_text,
            starts - shift,
            bounds[non_empty + 1] - shift,
            sentences.where(distinct),
            words.vocabulary,
        )

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Map each entry of ``words`` to its index in the given vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.words.values]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: the ``weights`` of lowercase words and the document-level ``leak`` logit."""

    weights: dict[bytes, float]
    leak: float


def _hazard(logits: np.ndarray | float) -> np.ndarray:
    """Return ``-log(1 - p)``, where ``p`` is the sigmoid of the logit. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _sentence_hazard(weight_sums: np.ndarray) -> np.ndarray:
    return _hazard(weight_sums - LOGIT_OFFSET) - _hazard(-LOGIT_OFFSET)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def _collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect a size-limited sample of ``text`` and ``toxic`` to the driver, in deterministic order."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_sizes = docs.groupBy("doc_id").agg(
        F.max(F.octet_length(text_bytes())).alias("size")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sample = doc_labels.join(
        doc_sizes.where(F.col("size") <= config.max_bytes), "doc_id"
    ).orderBy(*sort_keys)
    sample = sample.limit(config.max_documents).withColumn(
        "so_far", F.sum("size").over(Window.orderBy(*sort_keys))
    )
    sample = broadcast_if_small(
        store(sample.where(F.col("so_far") <= config.max_bytes)), config.max_documents
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(sample, "doc_id")
    return (
        texts.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )


def _select_candidate_words(
    texts: Ragged, toxic: np.ndarray, min_evidence: float
) -> pa.Array:
    """Return the words whose documents have a significantly higher toxic rate than those of the average word."""
    counts, doc_offset = [], 0
    for batch in texts.slices(SLICE_SIZE):
        words = split_words(batch, ALPHANUMERIC)
        doc_indices = words.ids.owners()
        _, unique_indices = factorize_keys(
            doc_indices * len(words.vocabulary) + words.ids.values
        )
        doc_freq = partial(
            np.bincount,
            words.ids.values[unique_indices],
            minlength=len(words.vocabulary),
        )
        toxic_freq = doc_freq(
            weights=toxic[doc_offset + doc_indices[unique_indices]]
        ).astype(np.int64)
        counts.append(
            pa.table({"word": words.vocabulary, "all": doc_freq(), "toxic": toxic_freq})
        )
        doc_offset += len(batch)
    totals = (
        pa.concat_tables(counts)
        .group_by("word", use_threads=False)
        .aggregate([("all", "sum"), ("toxic", "sum")])
    )
    doc_freq = totals["all_sum"].to_numpy()
    toxic_freq = totals["toxic_sum"].to_numpy()
    base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    observed = np.stack([toxic_freq, doc_freq - toxic_freq])
    expected = np.outer([base_rate, 1 - base_rate], doc_freq)
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    return (
        totals["word"]
        .filter((log_likelihood_ratio >= min_evidence) & (toxic_freq > expected[0]))
        .combine_chunks()
    )


@dataclass(frozen=True)
class _SentenceBags:
    """Labelled documents as bags of sentences. Each sentence holds only its candidate words."""

    toxic: np.ndarray
    document_of: np.ndarray
    sentences: Ragged

    @classmethod
    def of(
        cls, texts: Ragged, toxic: np.ndarray, candidate_words: pa.Array
    ) -> _SentenceBags:
        parts = []
        for batch in texts.slices(SLICE_SIZE):
            sentences = _Sentences.of(batch)
            word_ids = sentences.numbers_in(candidate_words)
            lengths = sentences.words.sums(word_ids >= 0)
            parts.append(
                (
                    sentences.per_text.sums(lengths > 0),
                    word_ids[word_ids >= 0],
                    lengths[lengths > 0],
                )
            )
        counts, words, lengths = map(np.concatenate, zip(*parts, strict=True))
        return cls(
            toxic,
            np.repeat(np.arange(len(toxic)), counts),
            Ragged.of_lengths(words, lengths),
        )

    def thinned(self, dropout: float, rng: np.random.Generator) -> _SentenceBags:
        """Return a copy in which each word is dropped with probability ``dropout``."""
        return replace(
            self,
            sentences=self.sentences.where(
                rng.random(len(self.sentences.values)) >= dropout
            ),
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed log loss with respect to the word weights, followed by the leak."""
        weights, leak = parameters[:-1], parameters[-1]
        weight_sums = self.sentences.sums(weights[self.sentences.values])
        hazards = _hazard(leak) + np.bincount(
            self.document_of, _sentence_hazard(weight_sums), len(self.toxic)
        )
        doc_grad = 1 - self.toxic / _hazard_to_probability(hazards)
        sentence_grad = doc_grad[self.document_of] * _hazard_to_probability(
            _hazard(weight_sums - LOGIT_OFFSET)
        )
        word_grad = np.bincount(
            self.sentences.values,
            np.repeat(sentence_grad, self.sentences.lengths),
            len(weights),
        )
        return np.append(
            word_grad, doc_grad.sum() * _hazard_to_probability(_hazard(leak))
        )


def _fit(texts: Ragged, toxic: np.ndarray, config: TrainingConfig) -> ToxicityModel:
    """Minimise the L1-regularised log loss with Adam, clipping the weights to be non-negative."""
    prior = math.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
    if toxic.all() or not toxic.any():
        return ToxicityModel({}, prior)
    candidate_words = _select_candidate_words(texts, toxic, config.min_evidence)
    bags = _SentenceBags.of(texts, toxic, candidate_words)
    rng = np.random.default_rng(0)
    parameters = np.append(np.full(len(candidate_words), LOGIT_OFFSET / 2), prior - 1)
    grad_avg, grad_sq_avg = np.zeros((2, len(parameters)))
    for step in range(1, config.steps + 1):
        gradient = bags.thinned(config.dropout, rng).gradient(parameters)
        gradient[:-1] += config.penalty * math.sqrt(len(toxic))
        grad_avg = 0.9 * grad_avg + 0.1 * gradient
        grad_sq_avg = 0.95 * grad_sq_avg + 0.05 * gradient**2
        learning_rate = config.learning_rate * (1 - step / (config.steps + 1))
        parameters -= (
            learning_rate
            * grad_avg
            / (1 - 0.9**step)
            / (np.sqrt(grad_sq_avg / (1 - 0.95**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    *weights, leak = parameters.tolist()
    word_weights = zip(candidate_words.to_pylist(), weights, strict=True)
    return ToxicityModel(
        {word: weight for word, weight in word_weights if weight}, leak
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, toxic), using a sample limited by ``config``.

    Labels with a null or with no matching document are ignored. Each id contributes one text and is toxic if any of
    its labels is. If the sample lacks either class, the model scores every document with the smoothed toxic rate.
    """
    sample = _collect_labelled_sample(docs, labels, config)
    return _fit(Ragged.of_bytes(sample["text"]), sample["toxic"].to_numpy(), config)


def _score(model: ToxicityModel, offending_from: float, texts: Ragged) -> Columns:
    sentences = _Sentences.of(texts)
    word_ids = sentences.numbers_in(pa.array(list(model.weights), pa.large_binary()))
    hazards = _sentence_hazard(
        sentences.words.sums(np.array([*model.weights.values(), 0.0])[word_ids])
    )
    scores = _hazard_to_probability(hazards)
    offending = sentences.per_text.where(scores >= offending_from)
    spans = pa.StructArray.from_arrays(
        [sentences.starts, sentences.ends, scores], ["start", "end", "score"]
    )
    return {
        "score": _hazard_to_probability(
            _hazard(model.leak) + sentences.per_text.sums(hazards)
        ),
        "n_sentences": sentences.per_text.lengths,
        "offending": offending.with_values(spans.take(offending.values)).to_lists(),
    }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, offending_from: float = 0.5
) -> DataFrame:
    """Add each document's ``score`` from 0 to 1, ``n_sentences``, and its ``offending`` sentences.

    Offending sentences score at least ``offending_from`` and include their start and end as UTF-8 byte offsets. A text
    with no words has no sentences, and its score is the model's leak probability.
    """
    schema = "score double, n_sentences long, offending array<struct<start: long, end: long, score: double>>"
    return with_computed_columns(
        docs, text_bytes(), schema, lambda: partial(_score, model, offending_from)
    )
