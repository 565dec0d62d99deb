"""Train a log-bilinear language model on a full corpus and use it to score texts.

Tokens are ASCII-lowercased words, identified by their 64-bit hashes, plus one end-of-text token per text. Each word
maps to a symbol, which has a context embedding and an output embedding. The most common words get dedicated symbols;
the rest are hashed into shared ones. The network predicts a class and then a symbol within it. A shared symbol's
probability is split among its words by their add-one smoothed counts over the full training corpus, with one extra
count reserved for unseen words, so all probabilities sum to one.

The word count table grows with the corpus and stays distributed. Only frequent words are shipped to the tasks; the
rest are looked up with a join, so no word seen in training can be a hot join key.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.sql import exprs
from feedloom.llm.frames import (
    SEGMENT_SCHEMA,
    select_id_and_text,
    to_list_array,
    map_text_batches,
    split_into_segments,
    sum_segments,
    slice_text_batches,
    to_utf8_bytes,
)
from feedloom.llm.log_bilinear import LogBilinear
from feedloom.llm.words import TokenizedTexts, split_words
from feedloom.workspace import eager_shuffle_cleanup, stage, stage_with_metrics

# In contexts, the end-of-text symbol also serves as the start-of-text symbol.
_END, _FIRST_WORD = 0, 1
# A token's context is the previous two words plus the previous word's last byte, which captures suffixes and punctuation.
_BYTE_CONTEXTS = 256
_COMMON_CONTEXTS = 1024

# A word is frequent if it accounts for at least one in this many tokens, which also caps the number of frequent words.
MAX_FREQUENT_WORDS = 1 << 22
_WORDS_PER_PARTIAL_COUNT = 1 << 21
# Rounds per epoch. Replicas are averaged after each round.
_TRAINING_ROUNDS = 4
_TOKENS_PER_REPLICA = 1 << 21


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts; text n spans ``bounds[n]:bounds[n + 1]``.

    ``counts`` holds training corpus counts. Infrequent words have a count of 0 and are listed in ``rare_words``.
    """

    bounds: np.ndarray
    contexts: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    rare_words: pa.ListArray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


@dataclass(frozen=True)
class Vocabulary:
    """Frequent ``words`` in descending count order, of which the first ``own_symbols`` have dedicated symbols.

    ``hashed_totals`` holds each hashed symbol's sum of add-one smoothed word counts, plus one for unseen words.
    """

    words: pd.Index
    counts: np.ndarray
    own_symbols: int
    hashed_totals: np.ndarray
    text_count: int
    word_count: int
    distinct_words: int

    @property
    def token_count(self) -> int:
        return self.word_count + self.text_count

    @property
    def add_one_total(self) -> int:
        """The add-one smoothing denominator: the token count, plus one per distinct token and one for unseen tokens."""
        return self.token_count + self.distinct_words + min(self.text_count, 1) + 1

    def symbol_totals(self) -> np.ndarray:
        return np.concatenate(
            [
                [self.text_count + 1],
                self.counts[: self.own_symbols] + 1,
                self.hashed_totals,
            ]
        )

    def tokenize(self, texts: Sequence[bytes]) -> Tokens:
        words = _split_lowercase_words(texts)
        hashes = words.hashes().view(np.int64)
        ranks = self.words.get_indexer(hashes)
        is_frequent = ranks >= 0
        rare_idx = np.flatnonzero(ranks < 0)
        counts = np.zeros(len(ranks), np.int64)
        counts[is_frequent] = self.counts[ranks[is_frequent]]
        hashed_ids = self.own_symbols + hashes % len(self.hashed_totals)
        symbols = _FIRST_WORD + np.where(
            is_frequent & (ranks < self.own_symbols), ranks, hashed_ids
        )

        bounds = words.bounds + np.arange(len(words.bounds))
        lag1_symbols = np.insert(symbols, words.bounds[:-1], _END)
        lag2_symbols = np.roll(lag1_symbols, 1)
        lag2_symbols[bounds[:-1]] = _END
        last_bytes = np.insert(words.data[words.ends - 1], words.bounds[:-1], ord(" "))
        return Tokens(
            bounds=bounds,
            contexts=np.column_stack(
                [
                    _BYTE_CONTEXTS + lag2_symbols,
                    _BYTE_CONTEXTS + lag1_symbols,
                    last_bytes,
                ]
            ),
            symbols=np.insert(symbols, words.bounds[1:], _END),
            counts=np.insert(counts, words.bounds[1:], self.text_count),
            rare_words=to_list_array(
                hashes[rare_idx], np.searchsorted(rare_idx, words.bounds)
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``word_counts`` holds the ``count`` of every ``word`` in the training corpus."""

    vocabulary: Vocabulary
    network: LogBilinear
    word_counts: DataFrame

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of each row (``doc_id``, ``text``).

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and two log10 probabilities of the
        text: ``base_score`` from add-one smoothed unigram counts, and ``score`` from the model. Null or empty text has
        only the end-of-text token. Rows are scored independently, so null or duplicate ids have no effect. Other
        columns are ignored, and empty input produces empty output.
        """
        vocabulary = self.vocabulary
        network = self.network
        log_totals = np.log10(self.vocabulary.symbol_totals())

        def score_frequent(batch: pa.RecordBatch) -> dict:
            tokens = vocabulary.tokenize(to_utf8_bytes(batch["text"]))
            log_counts = np.log10(tokens.counts + 1)
            log_probs = network.log_chances(tokens.contexts, tokens.symbols) / math.log(
                10
            )
            log_probs += log_counts - log_totals[tokens.symbols]
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": tokens.sum_per_text(np.sign(tokens.counts)),
                "base_score": tokens.sum_per_text(
                    log_counts - math.log10(vocabulary.add_one_total)
                ),
                "score": tokens.sum_per_text(log_probs),
                "rare_words": tokens.rare_words,
            }

        schema = """doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE,
            rare_words ARRAY<BIGINT>"""
        partial_scores = map_text_batches(
            select_id_and_text(documents), score_frequent, schema
        )
        scored_df = stage(
            partial_scores.selectExpr("*", "monotonically_increasing_id() AS row_no"),
            "partial_scores",
        )

        # Partial scores treat every rare word as unseen. A training count of c multiplies its probability by c + 1.
        known_rare_words = scored_df.selectExpr(
            "row_no", "explode(rare_words) AS word"
        ).join(self.word_counts, "word")
        corrections = known_rare_words.groupBy("row_no").agg(
            *exprs("count(*) AS n_seen", "sum(log10(count + 1)) AS gain")
        )
        return scored_df.join(corrections, "row_no", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(n_seen, 0) AS n_known",
            "base_score + coalesce(gain, 0) AS base_score",
            "score + coalesce(gain, 0) AS score",
        )


def train_language_model(
    documents: DataFrame,
    *,
    own_symbols: int = 8191,
    hashed_symbols: int = 8192,
    dimensions: int = 16,
    epochs: int = 1,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> LanguageModel:
    """Count all tokens in ``documents`` (``doc_id``, ``text``) and train on them for ``epochs`` full passes.

    ``own_symbols`` and ``hashed_symbols`` set the size of the network, which every training task holds in memory. Null
    text is treated as empty, duplicate rows are all counted, and ties in word count are broken by hash. Empty input
    produces an empty vocabulary. Counts and weights are independent of input partitioning and cluster size.
    """
    texts = select_id_and_text(documents)
    with eager_shuffle_cleanup(documents.sparkSession):
        word_counts, (word_count, distinct_words) = stage_with_metrics(
            _count_words(texts), "word_counts", "coalesce(sum(count), 0)", "count(*)"
        )
        frequent_words = word_counts.where(
            f"count >= {math.ceil(word_count / max_frequent_words)}"
        ).toArrow()
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        top_words = frequent_words.slice(0, own_symbols)
        # Each hashed symbol reserves probability mass for unseen words, which would outweigh seen words in a small corpus.
        hashed_symbols = min(hashed_symbols, (distinct_words - len(top_words)) // 8 + 1)
        vocabulary = Vocabulary(
            words=pd.Index(frequent_words["word"].to_numpy()),
            counts=frequent_words["count"].to_numpy(),
            own_symbols=len(top_words),
            hashed_totals=_hashed_totals(word_counts, top_words, hashed_symbols),
            text_count=texts.count(),
            word_count=word_count,
            distinct_words=distinct_words,
        )
        totals = vocabulary.symbol_totals()
        is_common = np.arange(_BYTE_CONTEXTS + len(totals)) < _COMMON_CONTEXTS
        network = LogBilinear.untrained(totals / totals.sum(), is_common, dimensions)
        for round_idx in range(epochs * _TRAINING_ROUNDS):
            shard_df = texts.where(
                f"pmod(xxhash64(doc_id), {_TRAINING_ROUNDS}) = {round_idx % _TRAINING_ROUNDS}"
            )
            network = _train_replicas(
                shard_df,
                vocabulary.token_count / _TRAINING_ROUNDS,
                vocabulary,
                network,
                seed=round_idx,
            )
    return LanguageModel(vocabulary, network, word_counts)


def _hashed_totals(
    word_counts: DataFrame, top_words: pa.Table, symbol_count: int
) -> np.ndarray:
    """Sum smoothed counts per hashed symbol on the executors, then subtract ``top_words``, which have dedicated symbols."""
    by_symbol = word_counts.groupBy(*exprs(f"pmod(word, {symbol_count}) AS symbol"))
    sums = by_symbol.agg(*exprs("sum(count + 1) AS total")).toArrow()
    totals = np.ones(symbol_count, np.int64)
    totals[sums["symbol"].to_numpy()] += sums["total"].to_numpy()
    np.subtract.at(
        totals,
        top_words["word"].to_numpy() % symbol_count,
        top_words["count"].to_numpy() + 1,
    )
    return totals


def _split_lowercase_words(texts: Sequence[bytes]) -> TokenizedTexts:
    return split_words([text.lower() for text in texts])


def _count_words(texts: DataFrame) -> DataFrame:
    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []
        for batch in slice_text_batches(batches):
            pending.append(
                _split_lowercase_words(to_utf8_bytes(batch["text"])).hashes()
            )
            if sum(map(len, pending)) >= _WORDS_PER_PARTIAL_COUNT:
                yield count_hashes(pending)
                pending = []
        if pending:
            yield count_hashes(pending)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("word").agg(*exprs("sum(count) AS count"))


def _train_replicas(
    texts: DataFrame,
    token_estimate: float,
    vocabulary: Vocabulary,
    network: LogBilinear,
    seed: int,
) -> LogBilinear:
    """Train replicas of ``network`` in parallel and average them, weighted by the number of tokens each processed.

    The replica count is derived from the token estimate. A text's hash determines its replica and training order.
    """
    replica_count = math.floor(token_estimate / _TOKENS_PER_REPLICA) + 1

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, token_count = network.copy(), 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in slice_text_batches(batches):
            tokens = vocabulary.tokenize(to_utf8_bytes(batch["text"]))
            replica.learn(tokens.contexts, tokens.symbols, rng)
            token_count += len(tokens.symbols)
        if token_count:
            # Round to integers so the sum does not depend on aggregation order.
            yield split_into_segments(
                np.rint(
                    np.append(replica.state, 1.0)
                    * (2**24 * token_count * replica_count / token_estimate)
                )
            )

    hashed_df = texts.selectExpr("text", f"xxhash64({seed}, doc_id, text) AS turn")
    replica_id = F.expr(f"int(pmod(turn, {replica_count}))")
    partitioned_df = (
        hashed_df.repartitionById(replica_count, replica_id)
        .sortWithinPartitions("turn")
        .select("text")
    )
    sums = sum_segments(
        partitioned_df.mapInArrow(train_partition, SEGMENT_SCHEMA),
        network.state.size + 1,
    )
    if not sums[-1]:
        return network
    return replace(
        network,
        state=(sums[:-1] / sums[-1]).astype(np.float32).reshape(network.state.shape),
    )
