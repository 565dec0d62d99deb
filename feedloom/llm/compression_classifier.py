"""Score text quality by comparing compressed sizes under dictionaries trained on good and on bad text.

Half of a labelled sample is used to train the two zstandard dictionaries. The held-out half is used to select their
size and to fit the logistic curve that maps bytes saved per input byte to a probability (Platt scaling).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.sql import exprs
from feedloom.llm.frames import (
    select_id_and_text,
    map_text_batches,
    matrix_to_list_array,
    to_utf8_bytes,
)
from feedloom.workspace import stage, unstage

# Approximate compression chunk size. In longer chunks, matches within the text itself would outweigh the dictionary.
_CHUNK_BYTES = 256
# Short texts give noisy estimates, so smooth each one with a prior worth this many bytes of average text.
_PRIOR_BYTES = 128
_COMPRESSION_LEVEL = 1


@dataclass(frozen=True)
class CompressionClassifier:
    bad_dictionary: bytes
    good_dictionary: bytes
    typical_saving: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's smoothed per-byte saving from using the good dictionary instead of the bad one."""
        bytes_saved = _bytes_saved(texts, self.bad_dictionary, self.good_dictionary)
        return _smoothed_savings_per_byte(
            bytes_saved, np.array([len(text) for text in texts]), self.typical_saving
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, the ``saving`` on its full text, and ``score``, the probability it is good.

        Null or empty texts are scored with a saving of zero. Rows are scored independently on their text alone, so
        null or duplicate ids have no effect. Other columns are ignored. Empty input produces empty output.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            savings = self.savings(to_utf8_bytes(batch["text"]))
            scores = _logistic(self.slope * savings + self.intercept)
            return {"doc_id": batch["doc_id"], "saving": savings, "score": scores}

        return map_text_batches(
            select_id_and_text(documents),
            score_batch,
            "doc_id BIGINT, saving DOUBLE, score DOUBLE",
        )


def fit_compression_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 2000,
    dictionary_sizes: Sequence[int] = (1 << 10, 1 << 13, 1 << 16),
) -> CompressionClassifier:
    """Train on the ``documents`` (``doc_id``, ``text``) whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Up to ``examples_per_class`` documents per class are sampled by id hash. Their full texts are used and stay on the
    executors. Calibration is weighted to restore the true class proportions. Null ids, other label values and ids with
    conflicting labels are excluded, and duplicate rows count once. If either class has fewer than two examples,
    the classifier scores every text with the smoothed proportion of good labels.
    """
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*exprs("avg(quality) AS label"))
    )
    labelled = mean_labels.where("label IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    class_sizes = np.array(
        labelled.agg(*exprs("count_if(label = 0)", "count_if(label = 1)")).first()
    )
    if class_sizes.min() < 2:
        return CompressionClassifier(
            b"", b"", intercept=math.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
        )

    sample = stage(
        _sample_examples(documents, labelled, examples_per_class), "labelled_sample"
    )
    dictionary_pairs = _train_dictionary_pairs(
        sample.where("place % 2 = 1"), dictionary_sizes
    )
    is_good, lengths, savings = _evaluate_dictionary_pairs(
        sample.where("place % 2 = 0"), dictionary_pairs
    )
    unstage(sample)
    weights = (class_sizes / class_sizes.sum() / np.bincount(is_good) * len(is_good))[
        is_good
    ]
    candidates = []
    for dictionaries, bytes_saved in zip(dictionary_pairs, savings.T, strict=True):
        mean_saving = float(weights @ bytes_saved / max(weights @ lengths, 1))
        loss, slope, intercept = _calibrate(
            _smoothed_savings_per_byte(bytes_saved, lengths, mean_saving),
            is_good,
            weights,
        )
        candidates.append(
            (loss, CompressionClassifier(*dictionaries, mean_saving, slope, intercept))
        )
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _sample_examples(
    documents: DataFrame, labelled: DataFrame, per_class: int
) -> DataFrame:
    """Sample examples as ``label``, ``text`` and ``place`` (rank within the class), independently of storage layout."""
    bad, good = (
        labelled.where(f"label = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY label ORDER BY xxhash64(doc_id)) AS place"
    )
    sampled_ids = F.broadcast(
        bad.union(good).selectExpr("doc_id", "int(label) AS label", rank_expr)
    )
    texts = documents.selectExpr("doc_id", "string(text) AS text").join(
        sampled_ids, "doc_id"
    )
    return texts.groupBy("label", "place").agg(*exprs("min(text) AS text"))


def _train_dictionary_pairs(
    examples: DataFrame, sizes: Sequence[int]
) -> list[tuple[bytes, bytes]]:
    """Train a (bad, good) dictionary pair for each size."""

    def train_class(group: pa.Table) -> pa.Table:
        texts = to_utf8_bytes(group.sort_by("place")["text"])
        return pa.table(
            {
                "label": group["label"][:1],
                "dictionaries": [[_train_dictionary(texts, size) for size in sizes]],
            }
        )

    bad, good = sorted(
        examples.groupBy("label")
        .applyInArrow(train_class, "label INT, dictionaries ARRAY<BINARY>")
        .collect()
    )
    return list(
        zip(map(bytes, bad.dictionaries), map(bytes, good.dictionaries), strict=True)
    )


def _evaluate_dictionary_pairs(
    examples: DataFrame, dictionary_pairs: Sequence[tuple[bytes, bytes]]
) -> list[np.ndarray]:
    """Return arrays of each example's label, length, and bytes saved with each dictionary pair."""

    def evaluate_batch(batch: pa.RecordBatch) -> dict:
        texts = to_utf8_bytes(batch["text"])
        bytes_saved = matrix_to_list_array(
            np.column_stack([_bytes_saved(texts, *pair) for pair in dictionary_pairs])
        )
        return {
            "label": batch["label"],
            "place": batch["place"],
            "length": list(map(len, texts)),
            "saved": bytes_saved,
        }

    results = sorted(
        map_text_batches(
            examples,
            evaluate_batch,
            "label INT, place INT, length BIGINT, saved ARRAY<BIGINT>",
        ).collect()
    )
    return [
        np.array([row[column] for row in results])
        for column in ("label", "length", "saved")
    ]


def _split_into_chunks(text: bytes) -> list[bytes]:
    num_chunks = math.ceil(len(text) / _CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=128, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few chunks. The text is then small enough to use as a raw-content dictionary.
        return b" ".join([b"", *chunks])[:size]


def _bytes_saved(
    texts: Sequence[bytes], bad_dictionary: bytes, good_dictionary: bytes
) -> np.ndarray:
    chunked_texts = [_split_into_chunks(text) for text in texts]
    return _compressed_sizes(chunked_texts, bad_dictionary) - _compressed_sizes(
        chunked_texts, good_dictionary
    )


def _smoothed_savings_per_byte(
    bytes_saved: np.ndarray, lengths: np.ndarray, mean_saving: float
) -> np.ndarray:
    return np.where(
        lengths > 0,
        (bytes_saved + _PRIOR_BYTES * mean_saving) / (lengths + _PRIOR_BYTES),
        0.0,
    )


def _compressed_sizes(
    chunked_texts: Sequence[Sequence[bytes]], dictionary: bytes
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(chunk)) for chunk in chunks) for chunks in chunked_texts]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _calibrate(
    savings: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return a logistic fit's log loss, slope and intercept. A small L2 penalty keeps it finite on separable data."""
    scale, l2_penalty = savings.std() or 1.0, 0.01
    features = np.column_stack([savings / scale, np.ones(len(savings))])
    beta = np.zeros(2)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - is_good * logits)
            + l2_penalty * coefficients @ coefficients / 2
        )

    while True:
        probabilities = _logistic(features @ beta)
        hessian = features.T * (
            weights * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (weights * (is_good - probabilities)) - l2_penalty * beta,
        )
        while loss(beta + step) > loss(beta):
            step /= 2
        if loss(beta) - loss(beta + step) < 1e-9:
            return float(loss(beta)), float(beta[0] / scale), float(beta[1])
        beta += step
