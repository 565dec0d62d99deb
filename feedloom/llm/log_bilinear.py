"""A log-bilinear model of a symbol given its context, trained by noise-contrastive estimation (NCE).

Each context vector is multiplied by its position matrix, and the results are summed into a predicted vector. The
softmax is factored into a class and a symbol within that class, so normalization takes two small matrix products
instead of one over all symbols. A candidate's logit is the dot product of its vector and the predicted vector, plus
its log frequency. See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models"
(ICML 2012).
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from feedloom.llm.frames import iter_run_bounds
from feedloom.llm.words import segmented_arange

SYMBOLS_PER_CLASS = 128
CONTEXT_SIZE = 3

# Examples in a group share the same noise samples, so each step reduces to batched matrix multiplications.
_EXAMPLES_PER_GROUP = 32
_NOISE_SAMPLES = 6
_GROUPS_PER_BATCH = 192
_LEARNING_RATE = 0.15
_EXAMPLES_PER_MATMUL = 1024


@dataclass(frozen=True)
class LogBilinear:
    """A class-factored log-bilinear model.

    ``shares`` holds symbol frequencies, one row per class. ``state`` holds the weights, then the Adagrad accumulators.
    The last coordinate of every predicted vector is fixed at one, so an output vector's last coordinate is its bias.
    """

    shares: np.ndarray
    context_count: int
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, unigram_probs: np.ndarray, is_common_context: np.ndarray, dimensions: int
    ) -> Self:
        """Initialize a model equal to the unigram distribution. Uncommon contexts start at zero, so they add no noise."""
        by_class = np.pad(
            unigram_probs, (0, -len(unigram_probs) % SYMBOLS_PER_CLASS)
        ).reshape(-1, SYMBOLS_PER_CLASS)
        row_count = (
            len(by_class)
            + by_class.size
            + len(is_common_context)
            + CONTEXT_SIZE * dimensions
        )
        model = cls(
            by_class,
            len(is_common_context),
            dimensions,
            np.zeros((2, row_count, dimensions), np.float32),
        )
        rng, (*_, context_vectors, position_matrices) = np.random.default_rng(
            0
        ), model.parts(model.state[0])
        context_vectors[:] = (
            rng.normal(0, 0.2, context_vectors.shape) * is_common_context[:, None]
        )
        position_matrices[:] = rng.normal(0, 0.2, position_matrices.shape)
        model.state[1] = 1
        return model

    def parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split ``weights`` into views of the class, symbol and context vectors and the stacked position matrices."""
        return np.split(
            weights, np.cumsum([len(self.shares), self.shares.size, self.context_count])
        )

    def copy(self) -> Self:
        """Return a trainable copy. The cast matters: ``add.at`` is much slower on the dtype of an unpickled array."""
        return replace(self, state=self.state.astype(np.float32))

    def learn(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Update the weights in place with one Adagrad pass over the shuffled examples."""
        groups = _group_examples_by_class(symbols // SYMBOLS_PER_CLASS, rng)
        noise = self._draw_noise(symbols[groups[:, 0]] // SYMBOLS_PER_CLASS, rng)
        weights, sum_squared_grads = self.state
        for batch_start in range(0, len(groups), _GROUPS_PER_BATCH):
            group_slice = slice(batch_start, batch_start + _GROUPS_PER_BATCH)
            batch_idx = groups[group_slice].ravel()
            gradient = self.gradient(
                contexts.take(batch_idx, axis=0),
                symbols[batch_idx],
                noise[:, group_slice],
                batch_idx >= 0,
            )
            sum_squared_grads += gradient**2
            gradient /= np.sqrt(sum_squared_grads)
            gradient *= _LEARNING_RATE
            weights += gradient

    def gradient(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        noise: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the class and symbol NCE log-likelihood over the examples selected by ``mask``.

        ``noise[0]`` holds a row of noise classes for each group, and ``noise[1]`` a row of noise symbols.
        """
        history, predicted = self._predict(contexts)
        predicted *= mask[:, None]
        grouped = predicted.reshape(noise.shape[1], -1, self.dimensions)
        predicted_grad = np.zeros_like(predicted)
        gradient = np.zeros_like(self.state[0])
        *output_grads, context_grad, position_grad = self.parts(gradient)
        levels = zip(
            self.parts(self.state[0]),
            output_grads,
            (symbols // SYMBOLS_PER_CLASS, symbols),
            noise,
            strict=False,
        )
        for vectors, output_grad, target_ids, noise_ids in levels:
            target_vectors = vectors.take(target_ids, axis=0)
            noise_vectors = vectors.take(noise_ids, axis=0)
            target_errors = (
                1
                - _nce_data_probability(
                    np.einsum("ij,ij->i", predicted, target_vectors), noise.shape[2]
                )[:, None]
            )
            noise_errors = -_nce_data_probability(
                grouped @ noise_vectors.mT, noise.shape[2]
            )
            predicted_grad += target_errors * target_vectors + (
                noise_errors @ noise_vectors
            ).reshape(predicted.shape)
            _scatter_add_rows(output_grad, target_ids, target_errors * predicted)
            _scatter_add_rows(output_grad, noise_ids, noise_errors.mT @ grouped)

        predicted_grad *= mask[:, None]
        predicted_grad[:, -1] = 0
        _scatter_add_rows(
            context_grad, contexts, predicted_grad @ self.parts(self.state[0])[-1].T
        )
        position_grad += history.T @ predicted_grad
        return gradient

    def log_chances(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the natural log of each symbol's exactly normalized probability given its context."""
        class_vectors, symbol_vectors, *_ = self.parts(self.state[0])
        vectors_by_class = symbol_vectors.reshape(
            len(self.shares), SYMBOLS_PER_CLASS, -1
        )
        class_priors = self.shares.sum(axis=1)
        classes, offsets = np.divmod(symbols, SYMBOLS_PER_CLASS)
        sorted_idx = np.argsort(classes.astype(np.uint16), kind="stable")
        log_probs = np.empty(len(symbols))
        for start, end in iter_run_bounds(classes[sorted_idx]):
            class_id = classes[sorted_idx[start]]
            for batch_start in range(start, end, _EXAMPLES_PER_MATMUL):
                batch_idx = sorted_idx[
                    batch_start : min(batch_start + _EXAMPLES_PER_MATMUL, end)
                ]
                _, predicted = self._predict(contexts.take(batch_idx, axis=0))
                log_probs[batch_idx] = _log_softmax(
                    predicted @ class_vectors.T, class_priors, classes[batch_idx]
                )
                log_probs[batch_idx] += _log_softmax(
                    predicted @ vectors_by_class[class_id].T,
                    self.shares[class_id],
                    offsets[batch_idx],
                )
        return log_probs

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context vectors and the predicted vector for each example."""
        *_, context_vectors, position_matrices = self.parts(self.state[0])
        history = context_vectors.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = history @ position_matrices
        predicted[:, -1] = 1
        return history, predicted

    def _draw_noise(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample noise by frequency: classes from the full distribution, and symbols from within each of ``classes``."""
        cdf, (class_draws, symbol_draws) = np.append(
            0, self.shares.cumsum()
        ), rng.random((2, len(classes), _NOISE_SAMPLES))
        low, high = (
            cdf[(classes[:, None] + step) * SYMBOLS_PER_CLASS] for step in (0, 1)
        )
        samples = np.searchsorted(
            cdf[1:-1],
            [class_draws * cdf[-1], low + symbol_draws * (high - low)],
            side="right",
        )
        samples[0] //= SYMBOLS_PER_CLASS
        return samples


def _group_examples_by_class(
    classes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return shuffled fixed-size groups of same-class example indices. Each class's last group is padded with -1."""
    shuffled_idx = rng.permutation(len(classes))
    sizes = np.bincount(classes)
    padded_sizes = sizes + -sizes % _EXAMPLES_PER_GROUP
    slots = np.full(padded_sizes.sum(), -1)
    sorted_idx = shuffled_idx[
        np.argsort(classes[shuffled_idx].astype(np.uint16), kind="stable")
    ]
    slots[
        np.repeat(padded_sizes.cumsum() - padded_sizes, sizes) + segmented_arange(sizes)
    ] = sorted_idx
    return rng.permutation(slots.reshape(-1, _EXAMPLES_PER_GROUP))


def _log_softmax(
    logits: np.ndarray, priors: np.ndarray, target_ids: np.ndarray
) -> np.ndarray:
    """Return the log probability of each row's target column under a softmax weighted by ``priors``."""
    np.clip(logits, -60, 60, out=logits)
    target_logits = logits[np.arange(len(target_ids)), target_ids] + np.log(
        priors[target_ids]
    )
    return target_logits - np.log(
        np.exp(logits, out=logits) @ priors.astype(np.float32)
    )


def _nce_data_probability(log_ratios: np.ndarray, noise_samples: int) -> np.ndarray:
    """Return the probability that a sample is data rather than noise, given its model-to-noise log-likelihood ratio."""
    return 1 / (1 + noise_samples * np.exp(np.minimum(-log_ratios, 50)))


def _scatter_add_rows(
    matrix: np.ndarray, row_idx: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` in place to the rows at ``row_idx``, which may repeat. ``add.at`` is much faster on a flat array."""
    width = matrix.shape[1]
    np.add.at(
        matrix.reshape(-1),
        (row_idx.reshape(-1, 1) * width + np.arange(width)).ravel(),
        values.ravel(),
    )
