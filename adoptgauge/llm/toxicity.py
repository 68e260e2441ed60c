"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot product of their
vectors to its score. This captures interactions that a linear model cannot, such as an insult that is only toxic
when a group is also mentioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adoptgauge.llm import hashing
from adoptgauge.llm.batches import apply_sliced_udf
from adoptgauge.llm.corpus import sample_distinct_examples, text_sampling_key
from adoptgauge.llm.hashing import ALPHANUMERIC, Words

THRESHOLD = 0.5
MAX_EXAMPLES = 30_000
# Size of the feature hashing space. Every term is hashed to a slot, so none is dropped by a vocabulary limit.
SLOT_BITS = 20
N_SLOTS = 1 << SLOT_BITS
# Longer words also emit prefixes of these byte lengths, so that inflected forms share parameters.
STEM_BYTES = (4, 5, 6, 7)
# A term that occurs once per WORDS_PER_UNIT words has the value 1. Values are capped at MAX_TERM_VALUE.
WORDS_PER_UNIT = 100
MAX_TERM_VALUE = 2.0
# Log-odds floor: terms not associated with toxicity are heavily regularised but can still get a non-zero weight.
MIN_LOG_ODDS = 0.1
# The factor penalty scales with inverse frequency for terms below this share of a batch or this number of examples.
COMMON_SHARE = 0.1
COMMON_TEXTS = 10
# Minimum factor magnitude. If all factors reached zero, their gradients would vanish and they could not recover.
MIN_FACTOR = 1e-6
# RMSProp decay rate per step for the accumulated squared gradients.
DECAY = 0.999

PACKED_TERM = np.dtype([("slot", "<i4"), ("value", "<f2")])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the factorization machine.

    Training uses at most `max_examples` distinct texts, each taking six bytes per distinct term.
    """

    max_examples: int = MAX_EXAMPLES
    factors: int = 8
    steps: int = 3_000
    batch_rows: int = 128
    learning_rate: float = 0.05
    weight_penalty: float = 1e-4
    prior_strength: float = 0.1
    factor_penalty: float = 2e-2
    seed: int = 4


@dataclass(frozen=True)
class Terms:
    """Concatenated sparse term vectors for a batch of texts. Slots are unique within each text."""

    slots: np.ndarray
    values: np.ndarray
    counts: np.ndarray  # terms per text

    @classmethod
    def unpack(cls, packed: Sequence[pa.Buffer]) -> Terms:
        """Deserialise the per-text buffers produced by `pack`."""
        terms = np.frombuffer(b"".join(packed), PACKED_TERM)
        counts = np.array([len(buffer) // PACKED_TERM.itemsize for buffer in packed])
        return cls(
            terms["slot"].astype(np.int64), terms["value"].astype(np.float32), counts
        )

    def pack(self) -> pa.Array:
        """Serialise each text's terms to bytes, with values in half precision."""
        terms = np.empty(len(self.slots), PACKED_TERM)
        terms["slot"], terms["value"] = self.slots, self.values
        return pa.array(
            [chunk.tobytes() for chunk in np.split(terms, np.cumsum(self.counts))[:-1]],
            pa.binary(),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-term values by text."""
        sums = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values, hashing.group_offsets(self.counts)[non_empty]
        )
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with a linear weight and a latent factor vector per slot. Both are zero for slots unseen in training."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, packed: Sequence[pa.Buffer], labels: np.ndarray, config: TrainingConfig
    ) -> FactorizationMachine:
        """Minimise the logistic loss with RMSProp on class-balanced mini-batches.

        Weights get an L1 penalty, which leaves most at zero, and factors get an L2 penalty. Each weight also has a
        Gaussian prior scaled by its term's log odds (after Wang and Manning, 2010), so that many weak terms cannot
        displace one strong predictor. The prior weakens as the training set grows. Factors of rare terms are
        penalised more heavily to stop their interactions from overfitting individual texts.
        """
        if not len(labels):
            return cls(
                *(
                    np.zeros(shape, np.float32)
                    for shape in (1, N_SLOTS, (N_SLOTS, config.factors))
                )
            )
        rng = np.random.default_rng(config.seed)
        class_rows = {
            label: np.flatnonzero(labels == label) for label in np.unique(labels)
        }
        doc_freqs = _document_frequencies(packed, labels)
        rows_per_class = config.batch_rows // 2
        seen = np.flatnonzero(doc_freqs.any(axis=0))
        rel_freqs = [
            doc_freqs[label, seen] / len(rows) for label, rows in class_rows.items()
        ]
        batch_prob = 1 - np.prod(
            [(1 - freq) ** rows_per_class for freq in rel_freqs], axis=0
        )
        prior = (
            config.prior_strength
            / len(labels)
            / _log_odds(doc_freqs[:, seen], labels) ** 2
        )
        rarity = np.maximum(
            COMMON_SHARE / np.mean(rel_freqs, axis=0),
            COMMON_TEXTS / doc_freqs[:, seen].sum(axis=0),
        ).clip(1)
        penalties = [
            penalty / batch_prob
            for penalty in (
                config.weight_penalty,
                prior,
                config.factor_penalty * rarity,
            )
        ]
        optimiser = _SparseRMSProp(
            seen, penalties, rng.normal(0, 0.01, (len(seen), config.factors))
        )
        for step in range(1, config.steps + 1):
            batch = np.concatenate(
                [rng.choice(rows, rows_per_class) for rows in class_rows.values()]
            )
            learning_rate = config.learning_rate * (1 - step / config.steps)
            optimiser.step(
                Terms.unpack([packed[row] for row in batch]),
                labels[batch],
                learning_rate,
            )
        return optimiser.machine()

    def probabilities(self, terms: Terms) -> np.ndarray:
        """Predict each text's toxicity probability. Pairwise interactions take time linear in the number of terms."""
        return self._forward(terms)[0]

    @cached_property
    def _squared_lengths(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.factors, self.factors)

    def _forward(self, terms: Terms) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and each factor's weighted sum per text."""
        linear, *sums = (
            terms.per_text(coefs[terms.slots] * terms.values)
            for coefs in (self.weights, *self.factors.T)
        )
        pairwise = sum(s**2 for s in sums) - terms.per_text(
            self._squared_lengths[terms.slots] * terms.values**2
        )
        return 0.5 + 0.5 * np.tanh((self.bias + linear + pairwise / 2) / 2), sums

    def _gradients(
        self, terms: Terms, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the mean loss for the bias, the weights and the factors (one row per factor)."""

        def sum_by_slot(text_grads: np.ndarray, values: np.ndarray) -> np.ndarray:
            totals = np.zeros_like(self.weights)
            np.add.at(
                totals,
                terms.slots,
                np.repeat(text_grads.astype(totals.dtype), terms.counts) * values,
            )
            return totals

        probabilities, factor_sums = self._forward(terms)
        errors = (probabilities - labels) / len(labels)
        factor_grads = -sum_by_slot(errors, terms.values**2) * self.factors.T
        for factor_grad, factor_sum in zip(factor_grads, factor_sums, strict=True):
            factor_grad += sum_by_slot(errors * factor_sum, terms.values)
        return errors.sum(), sum_by_slot(errors, terms.values), factor_grads


class _SparseRMSProp:
    """RMSProp optimiser that updates only the slots present in a batch, with a gradient history per slot.

    `penalties` holds each slot's weight L1, weight L2 and factor L2 penalties, scaled to also cover the steps where
    the slot is absent. They are applied as a proximal update after the gradient step; adding them to the gradient
    would make a rare term overshoot zero.
    """

    def __init__(
        self, slots: np.ndarray, penalties: Sequence[np.ndarray], factors: np.ndarray
    ) -> None:
        self.slots = slots
        self.n_factors = factors.shape[1]
        self.bias = np.zeros(1, np.float32)
        self.bias_squares = 0.0
        self.bias_steps = 0.0
        self.rows = np.zeros(N_SLOTS, np.int32)
        self.places = np.zeros(len(slots), np.int32)
        self.rows[slots] = np.arange(len(slots))
        # Store each slot's state in a single row for cache locality. See `step` for the column layout.
        self.state = np.zeros((len(slots), 7 + self.n_factors), np.float32)
        self.state[:, :3], self.state[:, 7:] = np.column_stack(penalties), factors

    def step(self, terms: Terms, labels: np.ndarray, learning_rate: float) -> None:
        def compute_step_size(
            sq_grads: np.ndarray | float, steps: np.ndarray | float
        ) -> np.ndarray:
            return learning_rate / (np.sqrt(sq_grads / steps) + 1e-8)

        rows = self.rows[terms.slots]
        active_rows = hashing.distinct(rows).astype(np.int64)
        self.places[active_rows] = np.arange(len(active_rows), dtype=np.int32)
        state = np.ascontiguousarray(self.state.take(active_rows, axis=0).T)
        (
            weight_penalty,
            prior,
            factor_penalty,
            steps,
            weight_sq_grads,
            factor_sq_grads,
            weights,
        ) = state[:7]
        factors = state[7:]
        terms = replace(terms, slots=self.places.take(rows).astype(np.int64))
        bias_grad, weight_grads, factor_grads = FactorizationMachine(
            self.bias, weights, factors.T
        )._gradients(terms, labels)

        self.bias_squares, self.bias_steps = (
            DECAY * self.bias_squares + bias_grad**2,
            DECAY * self.bias_steps + 1,
        )
        self.bias -= compute_step_size(self.bias_squares, self.bias_steps) * bias_grad
        steps[:] = DECAY * steps + 1

        weight_sq_grads[:] = DECAY * weight_sq_grads + weight_grads**2
        step_size = compute_step_size(weight_sq_grads, steps)
        updated = weights - step_size * weight_grads
        shrunk = np.maximum(np.abs(updated) - step_size * weight_penalty, 0) / (
            1 + step_size * prior
        )
        np.copysign(shrunk, updated, out=weights)

        factor_sq_grads[:] = DECAY * factor_sq_grads + np.einsum(
            "ij,ij->j", factor_grads, factor_grads
        )
        step_size = compute_step_size(factor_sq_grads, steps * max(len(factors), 1))
        l2_scale = 1 / (1 + step_size * factor_penalty)
        for factor, factor_grad in zip(factors, factor_grads, strict=True):
            updated = (factor - step_size * factor_grad) * l2_scale
            np.copysign(np.maximum(np.abs(updated), MIN_FACTOR), updated, out=factor)
        self.state[active_rows] = state.T

    def machine(self) -> FactorizationMachine:
        weights = np.zeros(N_SLOTS, np.float32)
        factors = np.zeros((N_SLOTS, self.n_factors), np.float32, "F")
        weights[self.slots], factors[self.slots] = self.state[:, 6], self.state[:, 7:]
        return FactorizationMachine(self.bias, weights, factors)


def fit_toxicity(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on rows of `text` and `label` (1: toxic, 0: non-toxic); rows with any other label are ignored.

    Texts are deduplicated as described in `sample_distinct_examples`.
    """
    packed = apply_sliced_udf(
        lambda texts: term_values(texts).pack(), "binary", col("text")
    ).alias("packed")
    sample = (
        sample_distinct_examples(examples, config.max_examples)
        .select(text_sampling_key(), "label", packed)
        .toArrow()
    )
    order = np.argsort(sample["draw"].to_numpy())
    buffers = [scalar.as_buffer() for scalar in sample["packed"]]
    return FactorizationMachine.fit(
        [buffers[row] for row in order], sample["label"].to_numpy()[order], config
    )


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """Add a toxicity `score` between 0 and 1 that depends only on the row's full text.

    A text without terms, such as a null or empty one, is scored by the bias alone. A model trained on no
    examples returns 0.5.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(machine.probabilities(term_values(texts)))

    return docs.withColumn(
        "score", apply_sliced_udf(score_batch, "double", col("text"))
    )


def term_values(texts: pa.Array) -> Terms:
    """Hash each text's words and stems into features, weighted by the square root of normalised term frequency."""
    words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC)
    text_ids = words.owners().view(np.uint64) << SLOT_BITS
    keys = [text_ids | words.hashes() >> (64 - SLOT_BITS)]
    for size in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        stem_hashes = hashing.span_hashes(
            words.data, words.starts[long_words], words.starts[long_words] + size
        )
        keys.append(text_ids[long_words] | stem_hashes >> (64 - SLOT_BITS))
    sorted_keys = np.sort(np.concatenate(keys)).view(np.int64)
    starts = np.flatnonzero(hashing.run_starts(sorted_keys))
    text_ids = sorted_keys[starts] >> SLOT_BITS
    slots = sorted_keys[starts] & (N_SLOTS - 1)
    values = np.sqrt(
        WORDS_PER_UNIT
        * np.diff(starts, append=len(sorted_keys))
        / words.counts[text_ids]
    ).astype(np.float32)
    return Terms(
        slots,
        np.minimum(values, MAX_TERM_VALUE),
        np.bincount(text_ids, minlength=len(texts)),
    )


def _document_frequencies(
    packed: Sequence[pa.Buffer], labels: np.ndarray
) -> np.ndarray:
    """Count the texts that contain each slot, per label."""
    doc_freqs = np.zeros((2, N_SLOTS), np.int32)
    for buffer, label in zip(packed, labels, strict=True):
        doc_freqs[label, np.frombuffer(buffer, PACKED_TERM)["slot"]] += 1
    return doc_freqs


def _log_odds(doc_freqs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each term's log odds ratio for toxicity, smoothed with one pseudo-count at the base rate.

    Toxic counts are reduced by one (leave-one-out) so that a text's label does not leak into its own terms' priors.
    """
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    non_toxic = doc_freqs[0]
    toxic = np.maximum(doc_freqs[1] - 1, 0)
    odds_ratio = (
        (toxic + base_rate) / (non_toxic + 1 - base_rate) * (1 - base_rate) / base_rate
    )
    return np.maximum(np.log(odds_ratio), MIN_LOG_ODDS).astype(np.float32)
