"""Score every document with a corpus-wide n-gram language model, represented as a weighted backoff automaton.

The model is unpruned, so it grows with the corpus and is never collected on one machine. Each block of documents
fetches the global counts of its own n-grams, builds only the states and arcs that its texts can reach, and scores the
texts from left to right.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.llm.automaton import BackoffAutomaton, NGrams
from seekframe.llm.batches import Columns, store, temp_column_name
from seekframe.llm.blocks import Block, BlockStore, BlockResponses
from seekframe.llm.ngram_counts import CorpusCounts, count_ngrams
from seekframe.llm.parcels import PARCELS, PacketFormat, Records
from seekframe.session import broadcast_if_small

# Candidate smoothing strengths for the grid search.
STRENGTHS = tuple(2.0**power for power in range(-3, 7))

_SCORES = "n_tokens long, n_known long, base_score double, score double"
# Each block sends its draft scores only to itself, so one packet is enough regardless of the number of blocks.
_DRAFT = PacketFormat(
    [
        ("to", "i8"),
        ("n_tokens", "i8"),
        ("n_known", "i8"),
        ("base_score", "f8"),
        ("score", "f8"),
    ],
    ["to"],
    groups=1,
)


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation settings. A ``strength`` of 1 gives the standard form.

    A context followed by ``n`` distinct tokens in training reserves a mass of ``strength * n`` for backoff.
    ``strength`` can be a scalar or one value per context length. By default, the strengths are tuned to minimize the
    leave-one-out perplexity of the training tokens (Ney, Essen and Kneser, 1994).
    """

    order: int = 3
    strength: float | Sequence[float] | None = None

    def __post_init__(self):
        if self.order < 1 or (
            self.strength is not None and np.any(np.less_equal(self.strength, 0))
        ):
            raise ValueError("order and strength must be positive")

    def reserve(self, ngrams: NGrams, followers: np.ndarray) -> np.ndarray:
        """Return each context's backoff mass, given the number of distinct tokens that follow it."""
        level_sizes = [level.stop - level.start for level in ngrams.levels[:-1]]
        strengths = np.repeat(
            np.append(1.0, np.broadcast_to(self.strength, len(level_sizes))),
            [1, *level_sizes],
        )
        return strengths * np.maximum(followers[: len(strengths)], 1)


def _extract_ngrams(order: int, training_flag: str, block: Block) -> NGrams:
    return NGrams.of(block.texts, block.rows[training_flag].to_numpy(), order)


@dataclass(frozen=True)
class _LeaveOneOutLevel:
    """Leave-one-out statistics for a block's training n-grams of one order that occur more than once in the corpus.

    ``suffix`` indexes into the next lower order, and ``uses`` is the number of tokens that each n-gram scores.
    ``count`` and ``context_count`` are divided by the number of distinct tokens that follow the context.
    """

    suffix: np.ndarray
    uses: np.ndarray
    count: np.ndarray
    context_count: np.ndarray


def _log_likelihoods(
    lower_probs: np.ndarray,
    levels: Sequence[_LeaveOneOutLevel],
    choices: Sequence[Sequence[float]],
) -> np.ndarray:
    """Return the log likelihood from ``levels`` for each combination of ``choices``, given lower-order probabilities."""
    if not levels:
        return np.zeros(1)
    level, totals = levels[0], []
    backoff_probs = lower_probs[level.suffix]
    for strength in choices[0]:
        probs = (level.count + strength * backoff_probs) / (
            level.context_count + strength
        )
        level_total = (np.log(probs) * level.uses).sum(dtype=np.float64)
        totals.append(level_total + _log_likelihoods(probs, levels[1:], choices[1:]))
    return np.concatenate(totals)


def _log_backoffs(
    context_count: np.ndarray, backoff_counts: np.ndarray, strengths: Sequence[float]
) -> np.ndarray:
    """Return the total log backoff weight for each strength, given how many tokens back off from each context."""
    return np.array(
        [-np.log1p(context_count / strength) @ backoff_counts for strength in strengths]
    )


def _select_best_strengths(
    choices: Sequence[Sequence[float]], likelihoods: Sequence[float]
) -> tuple[float, ...]:
    """Return the combination of ``choices`` with the highest likelihood. Ties go to the strengths closest to 1."""
    max_score = max(likelihoods)
    tied = [
        combo
        for combo, score in zip(product(*choices), likelihoods, strict=True)
        if math.isclose(score, max_score)
    ]
    return min(tied, key=lambda strengths: np.abs(np.log2(strengths)).sum())


@dataclass(frozen=True)
class _ScoringModel:
    """The settings and corpus statistics needed to score a block, in addition to its n-gram count responses."""

    smoothing: Smoothing
    training_flag: str
    corpus: CorpusCounts

    def with_strengths(self, strengths: Sequence[float]) -> _ScoringModel:
        return replace(self, smoothing=replace(self.smoothing, strength=strengths))

    def scores(
        self, block: Block, responses: Records, draft: Records | None = None
    ) -> Columns:
        """Return the block's scores, reusing the precomputed ``draft`` scores if available."""
        return (
            draft
            if draft and len(draft["to"])
            else self._read(*self._counted(block, responses))
        )

    def trial(
        self,
        choices: Sequence[Sequence[float]],
        with_draft: bool,
        block: Block,
        responses: Records,
    ) -> list[pa.RecordBatch]:
        """Evaluate the candidate strengths on one block.

        Returns one row with the block's ``likelihoods``, its best strengths (``favourite``) and, if ``with_draft`` is
        set, its scores under those strengths.
        """
        ngram_stats = self._counted(block, responses)
        packet = pa.nulls(1, pa.binary())
        likelihoods = self._likelihoods(choices, *ngram_stats)
        local_best = _select_best_strengths(choices, likelihoods)
        if with_draft:
            scores = self.with_strengths(local_best)._read(*ngram_stats)
            packet = _DRAFT.pack(
                {"to": np.full(len(block.rows), block.number), **scores}
            )["parcel"]
        row = {
            "to": [block.number],
            "parcel": packet,
            "favourite": [local_best],
            "likelihoods": [likelihoods],
        }
        return [pa.record_batch(row)]

    def _counted(
        self, block: Block, responses: Records
    ) -> tuple[NGrams, np.ndarray, np.ndarray]:
        ngrams = _extract_ngrams(self.smoothing.order, self.training_flag, block)
        return ngrams, *self.corpus.of(ngrams, block, responses)

    def _read(
        self, ngrams: NGrams, counts: np.ndarray, followers: np.ndarray
    ) -> Columns:
        texts = ngrams.texts
        unigram_mass = self.corpus.tokens + self.corpus.types + 1
        automaton = BackoffAutomaton(
            ngrams, counts, unigram_mass, self.smoothing.reserve(ngrams, followers)
        )
        token_counts = counts[texts.values + 1]
        return {
            "n_tokens": texts.lengths,
            "n_known": texts.sums(token_counts > 0),
            "base_score": texts.sums(np.log10((token_counts + 1) / unigram_mass)),
            "score": texts.sums(automaton.traverse(texts.values)),
        }

    def _likelihoods(
        self,
        choices: Sequence[Sequence[float]],
        ngrams: NGrams,
        counts: np.ndarray,
        followers: np.ndarray,
    ) -> np.ndarray:
        """Return the leave-one-out log likelihood of the block's training tokens under the corpus-wide counts.

        There is one value per combination of ``choices`` across context lengths. A singleton n-gram is unseen once its
        token is held out, so it only backs off. The backoff weight depends on just its context and one strength, so
        only repeated n-grams are evaluated for every combination.
        """
        in_training = ngrams.counts > 0
        is_repeated = in_training & (counts > 1)
        is_repeated[ngrams.levels[0]] = in_training[ngrams.levels[0]]
        repeated_ids = []
        for level in reversed(ngrams.levels):
            repeated_ids.insert(0, level.start + np.flatnonzero(is_repeated[level]))
            # Suffixes of repeated n-grams are already marked, except in the case of a hash collision.
            is_repeated[ngrams.suffix[repeated_ids[0]]] = True

        # Each token is scored by the longest repeated n-gram that ends with it.
        local_idx = np.zeros(len(counts), np.int32)
        suffixes = []
        uses = [ngrams.counts[ids] for ids in repeated_ids]
        for length, (lower_ids, ids) in enumerate(pairwise(repeated_ids)):
            local_idx[lower_ids] = np.arange(len(lower_ids))
            suffixes.append(local_idx[ngrams.suffix[ids]].astype(np.int64))
            uses[length] = uses[length] - np.bincount(
                suffixes[-1], uses[length + 1], len(lower_ids)
            )

        unigram_counts = counts[repeated_ids[0]]
        levels = []
        probs = unigram_counts / (
            self.corpus.tokens + self.corpus.types - (unigram_counts == 1)
        )
        totals = np.log(probs) @ uses[0]
        for length, (level, ids) in enumerate(
            zip(ngrams.levels[1:], repeated_ids[1:], strict=True)
        ):
            context, count = ngrams.context[ids], counts[ids]
            num_types = np.maximum(followers[context] - (count == 1), 1)
            stats = np.array(
                [
                    uses[length + 1],
                    (count - 1) / num_types,
                    (counts[context] - 1) / num_types,
                ],
                np.float32,
            )
            levels.append(_LeaveOneOutLevel(suffixes[length], *stats))

            singletons = np.bincount(
                ngrams.context[level],
                ngrams.counts[level] * ~is_repeated[level],
                level.start,
            )
            context = np.flatnonzero((singletons > 0) & (counts[: level.start] > 1))
            context_count = (counts[context] - 1) / np.maximum(
                followers[context] - 1, 1
            )
            totals = np.add.outer(
                totals,
                _log_backoffs(context_count, singletons[context], choices[length]),
            )
        return np.ravel(totals) + _log_likelihoods(
            probs.astype(np.float32), levels, choices
        )


def _tune_smoothing(
    model: _ScoringModel, blocks: BlockStore, responses: BlockResponses
) -> tuple[_ScoringModel, *tuple[BlockResponses, ...]]:
    """Tune the strengths on all training tokens. Return the tuned model, followed by the responses needed for scoring.

    Each pass over the corpus runs a grid search over two context lengths, so a trigram model needs one pass. In the
    last pass, each block also computes draft scores with its locally best strengths while its n-grams are in memory.
    A draft is reused only if those strengths match the global best; other blocks are rescored from their responses.
    """
    best = (1.0,) * (model.smoothing.order - 1)
    if not best:
        return model.with_strengths(best), responses
    schema = f"{PARCELS}, favourite array<double>, likelihoods array<double>"
    for start in range(0, len(best), 2):
        choices = [
            STRENGTHS if length in (start, start + 1) else [strength]
            for length, strength in enumerate(best)
        ]
        trials_df = store(
            blocks.map(
                partial(model.trial, choices, start + 2 >= len(best)), schema, responses
            )
        )
        totals = dict(
            trials_df.select(F.posexplode("likelihoods"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        best = _select_best_strengths(
            choices, [totals.get(i, 0.0) for i in range(math.prod(map(len, choices)))]
        )
    drafts_df = trials_df.where(F.col("favourite") == F.lit(list(best))).select(
        "to", "parcel"
    )
    rescore_df = responses.parcels.join(
        broadcast_if_small(drafts_df.select("to"), blocks.count), "to", "left_anti"
    )
    return (
        model.with_strengths(best),
        replace(responses, parcels=rescore_df),
        BlockResponses(drafts_df, _DRAFT),
    )


def score_documents(
    docs: DataFrame, train_on: Column | None = None, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Train on the rows where ``train_on`` is true (all rows by default), and score every row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended, so an empty text has one token.
    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the text's log10
    probability), ``perplexity``, and ``base_score`` (the score under the add-one unigram model at the automaton's
    root). Duplicate rows are counted separately. With no training rows, all tokens are unknown and all scores are 0.
    """
    flag_col = temp_column_name()
    blocks = BlockStore(
        docs.withColumn(
            flag_col,
            F.lit(True) if train_on is None else F.coalesce(train_on, F.lit(False)),
        )
    )
    corpus, *responses = count_ngrams(
        blocks, partial(_extract_ngrams, smoothing.order, flag_col), smoothing.order
    )
    model = _ScoringModel(smoothing, flag_col, corpus)
    if smoothing.strength is None:
        model, *responses = _tune_smoothing(model, blocks, *responses)

    scored_df = blocks.with_columns(model.scores, _SCORES, *responses)
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    train_tokens = F.lit(corpus.tokens).cast("long")
    return scored_df.withColumns(
        {"train_tokens": train_tokens, "perplexity": perplexity}
    ).drop(flag_col)
