"""Mine the top bigram and trigram collocations per language using best-first branch and bound.

A phrase with count ``a``, split into parts with counts ``l`` and ``r``, scores ``a * a / (l * r)`` in millionths,
taking the minimum over its splits. For the split after the first word, ``a / r`` is at most one, so a prefix's count
divided by its first word's count is an upper bound (``bound``) on the score of the prefix and all its extensions.

Unigrams have the highest possible bound, so all frequent words are expanded to bigrams up front. These bigrams form the
search frontier. Each wave expands those with the highest bounds in one corpus scan. The scores computed so far set each
language's top-k threshold (``bar``). The search stops once no remaining bound reaches it, so ties are also evaluated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs
from feedloom.llm.phrase_counts import (
    MAX_FILTER_WORDS,
    count_phrases,
    build_phrase_filter,
)
from feedloom.operators.joins import join_lookup
from feedloom.workspace import eager_shuffle_cleanup, stage, stage_with_metrics, unstage

_PHRASE_KEY = ["lang", "phrase"]
_SCORED_COLUMNS = [*_PHRASE_KEY, "a", "l", "r", "score"]
_RANKING_TASKS = 256


@dataclass(frozen=True)
class ExpansionSchedule:
    """Frontier expansion settings. These affect performance only, not the result.

    For each language, the first wave expands ``first_width`` bigrams per requested phrase. Each later wave expands
    ``growth`` times as many as the previous one.
    """

    first_width: int = 8
    growth: int = 32
    max_filter_words: int = MAX_FILTER_WORDS


def mine_collocations(
    documents: DataFrame,
    *,
    top: int = 2000,
    min_count: int = 10,
    enclosed_percent: int = 50,
    waves: ExpansionSchedule = ExpansionSchedule(),
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` among those that occur at least ``min_count`` times in ``text``.

    A bigram is dropped if one frequent trigram covers at least ``enclosed_percent`` of its occurrences. The output has
    ``lang``, ``rank``, ``phrase``, the counts ``a``, ``l`` and ``r``, the language's word count ``n``, and ``score``.
    If splits tie, the first is used. Score ties are broken by descending count, then by the phrase's byte order.

    Null languages default to ``und`` and null texts are treated as empty. Texts are not truncated, and duplicate rows
    are all counted. Other columns are ignored. Empty input and languages without candidates produce no rows.
    """
    if min(top, min_count, waves.first_width, waves.growth) < 1:
        raise ValueError(
            "The numbers of phrases, occurrences and pairs per wave must be positive."
        )
    texts = documents.selectExpr(
        "coalesce(string(lang), 'und') AS lang", "string(text) AS text"
    )
    is_frequent = f"count >= {min_count}"
    with eager_shuffle_cleanup(documents.sparkSession):
        word_counts = stage(count_phrases(texts, 1), "word_counts")
        language_sizes = stage(
            word_counts.groupBy("lang").agg(*exprs("sum(count) AS n")), "language_sizes"
        )
        word_filter = build_phrase_filter(
            word_counts.where(is_frequent), 1, waves.max_filter_words
        )
        bigram_counts = count_phrases(texts, 2, both_parts=word_filter).where(
            is_frequent
        )
        bigrams = stage(
            _score_bigrams(bigram_counts, word_counts.where(is_frequent)), "pairs"
        )
        unstage(word_counts)
        bigram_filter = build_phrase_filter(bigrams, 2, waves.max_filter_words)

        frontier, scored, wave_size = (
            bigrams,
            bigrams.select(*_SCORED_COLUMNS).limit(0),
            top * waves.first_width,
        )
        while True:
            frontier, (frontier_size,) = stage_with_metrics(
                _add_top_k_threshold(frontier, "bound", wave_size),
                "frontier",
                "count(*)",
            )
            if not frontier_size:
                break
            wave = frontier.where("bound >= bar")
            wave_filter = build_phrase_filter(wave, 2, waves.max_filter_words)
            trigrams = count_phrases(
                texts, 3, both_parts=bigram_filter, either_part=wave_filter
            ).where(is_frequent)
            trigrams = stage(trigrams, "triples")
            combined = scored.union(
                _drop_subsumed_bigrams(wave, trigrams, enclosed_percent)
            ).union(_score_trigrams(trigrams, bigrams))
            scored = stage(combined.distinct(), "settled_phrases")
            unstage(trigrams)
            pending = frontier.where("bound < bar").drop("bar")
            frontier = (
                _add_top_k_threshold(pending, "score", top, among=scored)
                .where("bound >= bar")
                .drop("bar")
            )
            wave_size *= waves.growth

    top_phrases = _rank_phrases(
        _add_top_k_threshold(scored, "score", top).where("score >= bar"), top
    )
    return join_lookup(top_phrases, language_sizes, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def cohesion_score(a: str, left: str, right: str) -> str:
    """Return a SQL expression for the score of one split. It is exact for counts of up to sixteen digits."""
    phrase_count, left_count, right_count = (
        f"CAST({count} AS DECIMAL(19, 0))" for count in (a, left, right)
    )
    return f"(1000000 * {phrase_count} * {phrase_count}) DIV ({left_count} * {right_count})"


def _slice_phrase(words: int) -> str:
    """Return a SQL expression for the first ``words`` words of ``phrase``, or the last ones if negative."""
    return f"substring_index(phrase, ' ', {words})"


def _score_bigrams(bigrams: DataFrame, words: DataFrame) -> DataFrame:
    df = bigrams.selectExpr(
        *_PHRASE_KEY,
        "count AS a",
        f"{_slice_phrase(1)} AS head",
        f"{_slice_phrase(-1)} AS tail",
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        df = join_lookup(
            df, words.toDF("lang", part_col, count_col), ["lang", part_col]
        )
    return df.selectExpr(
        *_PHRASE_KEY,
        "a",
        "l",
        "r",
        f"{cohesion_score('a', 'l', 'r')} AS score",
        f"{cohesion_score('a', 'l', 'a')} AS bound",
    )


def _score_trigrams(trigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Score each trigram. Its bigrams are at least as frequent as it is, so ``bigrams`` has all the counts needed."""
    df = trigrams.selectExpr(
        *_PHRASE_KEY,
        "count AS a",
        f"{_slice_phrase(2)} AS head",
        f"{_slice_phrase(-2)} AS tail",
    )
    for part_col in ("head", "tail"):
        counts = bigrams.selectExpr(
            "lang", f"phrase AS {part_col}", f"struct(a, l, r) AS of_{part_col}"
        )
        df = join_lookup(df, counts, ["lang", part_col])
    split_exprs = [
        f"struct({cohesion_score('a', left, right)} AS score, {position} AS place, {left} AS l, {right} AS r)"
        for position, (left, right) in enumerate(
            [("of_head.l", "of_tail.a"), ("of_head.a", "of_tail.r")]
        )
    ]
    min_splits = df.selectExpr(
        *_PHRASE_KEY, "a", f"least({', '.join(split_exprs)}) AS cut"
    )
    return min_splits.select(*_PHRASE_KEY, "a", "cut.l", "cut.r", "cut.score")


def _drop_subsumed_bigrams(
    bigrams: DataFrame, trigrams: DataFrame, enclosed_percent: int
) -> DataFrame:
    """Drop bigrams subsumed by one trigram. A wave expands bigrams in both directions, so it has all their trigrams."""
    contained_bigrams = trigrams.selectExpr(
        "lang",
        f"explode(array({_slice_phrase(2)}, {_slice_phrase(-2)})) AS phrase",
        "count",
    )
    max_trigram_counts = contained_bigrams.groupBy(*_PHRASE_KEY).agg(
        *exprs("max(count) AS longer")
    )
    not_subsumed = f"longer IS NULL OR 100 * longer < {enclosed_percent} * a"
    return (
        bigrams.join(max_trigram_counts, _PHRASE_KEY, "left")
        .where(not_subsumed)
        .select(*_SCORED_COLUMNS)
    )


def _add_top_k_threshold(
    rows: DataFrame, value: str, place: int, among: DataFrame | None = None
) -> DataFrame:
    """Add ``bar``, the ``place``-th largest ``value`` per language in ``among`` (default ``rows``), or 0 if none.

    Values are integer millionths, so each language's histogram has a bounded size regardless of its phrase count.
    """
    histogram = (rows if among is None else among).groupBy("lang", value).count()
    cumulative = histogram.selectExpr(
        "*", f"sum(count) OVER (PARTITION BY lang ORDER BY {value} DESC) AS reached"
    )
    thresholds = (
        cumulative.where(f"reached >= {place}")
        .groupBy("lang")
        .agg(*exprs(f"max({value}) AS bar"))
    )
    return join_lookup(rows, thresholds, ["lang"]).fillna(0, ["bar"])


def _rank_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """Rank the top phrases per language. Ties at the threshold are unbounded, so prefilter within hash buckets."""
    order_by = "ORDER BY score DESC, a DESC, phrase"
    bucket_rank = f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), {_RANKING_TASKS}) {order_by})"
    candidates = phrases.selectExpr(
        "*", f"{bucket_rank} <= {top} AS is_finalist"
    ).where("is_finalist")
    ranked = candidates.selectExpr(
        "*", f"bigint(row_number() OVER (PARTITION BY lang {order_by})) AS rank"
    )
    return ranked.where(f"rank <= {top}")
