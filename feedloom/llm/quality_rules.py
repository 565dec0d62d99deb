"""Heuristic quality filters as a short-circuiting cascade, in pure Spark SQL and without shuffling any text.

A rule is a predicate on text metrics. The cascade stops at the first rule that rejects a document, and computes each
metric lazily, when a rule first needs it. Profiling a sample gives the cost of each metric and which rules reject
which documents; rules are then ordered greedily by new rejections per marginal cost.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs, let, literal, struct
from feedloom.llm.words import words_expr


def _repeated_trigram_words_expr() -> str:
    """Build SQL that counts the ``words`` covered by a trigram that occurs more than once in the text.

    Each trigram is packed into one integer (hash in the high bits, position in the low bits) so that a cheap sort
    makes duplicates adjacent. Only trigrams whose hash matches a neighbour's are then sorted and compared as strings.
    """
    trigram = "words[place], words[place + 1], words[place + 2]"
    keys = f"sort_array(transform(sequence(0, size(words) - 3), place -> shiftleft(xxhash64({trigram}), 32) | place))"
    same_hash = " OR ".join(
        f"shiftright(key ^ get(keys, n {sign} 1), 32) = 0" for sign in "-+"
    )
    positions = let(
        "keys",
        keys,
        f"transform(filter(keys, (key, n) -> {same_hash}), key -> int(key & 2147483647))",
    )
    windows = f"sort_array(transform({positions}, place -> struct(concat_ws(' ', {trigram}) AS phrase, place AS place)))"
    same_words = " OR ".join(
        f"one.phrase = get(windows, n {sign} 1).phrase" for sign in "-+"
    )
    starts = let(
        "windows",
        windows,
        f"sort_array(filter(windows, (one, n) -> {same_words}).place)",
    )
    newly_covered = let(
        "starts",
        starts,
        "transform(starts, (place, n) -> least(3, place - get(starts, n - 1)))",
    )
    return f"IF(size(words) < 4, 0L, aggregate({newly_covered}, 0L, (total, more) -> total + more))"


# Each SQL expression may reference ``body`` (the text, with null coalesced to empty) and any metric defined above it.
METRICS = {
    "words": words_expr("body"),
    "lines": r"filter(split(body, '\n'), line -> line RLIKE r'\S')",
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(concat_ws('', words)))",
    "n_symbols": "bigint(regexp_count(body, '[#*$%&|<>]'))",
    "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
    "n_repeat_words": _repeated_trigram_words_expr(),
    "n_letterless_words": r"bigint(regexp_count(concat(' ', body), r'\s[^\s\p{L}]++(?!\S)'))",
    "n_capitals": r"bigint(regexp_count(body, r'\p{Lu}'))",
}

# Maps each rule name to the predicate that rejects a document.
BASE_RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
}
RULES = BASE_RULES | {
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30L * size(lines)",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
}

_NANO_TIME_EXPR = "bigint(reflect('java.lang.System', 'nanoTime'))"


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: ``nanoseconds`` spent per metric, and document counts per exact set of failed rules."""

    nanoseconds: Mapping[str, int]
    rejections: Mapping[frozenset[str], int]

    def best_order(
        self, rules: Mapping[str, str], paid_for: Sequence[str] = ()
    ) -> dict[str, str]:
        """Order ``rules`` greedily by new rejections per marginal cost, treating ``paid_for`` metrics as computed."""
        ordered: dict[str, str] = {}

        def score_rule(name: str) -> float:
            rejected = sum(
                n
                for names, n in self.rejections.items()
                if name in names and names.isdisjoint(ordered)
            )
            known = _required_metrics(*paid_for, *ordered.values())
            new_metrics = [
                metric
                for metric in _required_metrics(rules[name])
                if metric not in known
            ]
            # Smooth by 0.5 so that rules that never fired on the sample are still ordered by cost.
            return (rejected + 0.5) / (
                1 + sum(self.nanoseconds[metric] for metric in new_metrics)
            )

        while len(ordered) < len(rules):
            best = max((name for name in rules if name not in ordered), key=score_rule)
            ordered[best] = rules[best]
        return ordered


def profile_rules(
    documents: DataFrame, rules: Mapping[str, str] = RULES, sample_size: int = 1000
) -> RuleProfile:
    """Evaluate every rule on about ``sample_size`` documents, timing each metric on the executors."""
    metrics = _required_metrics(*rules.values())
    durations = ", ".join(f"clock_{n + 1} - clock_{n}" for n in range(len(metrics)))
    failed_rules = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    result = struct(
        rejecting=f"filter(array({failed_rules}), name -> name IS NOT NULL)",
        laps=f"array({durations})",
    )
    for n, name in reversed(list(enumerate(metrics, 1))):
        result = f"zip_with(array({METRICS[name]}), array({_NANO_TIME_EXPR}), ({name}, clock_{n}) -> {result})[0]"

    sample = documents.select("text").sample(
        min(1.0, sample_size / max(documents.count(), 1)), seed=0
    )
    results = sample.selectExpr(
        f"{_bind_body(let('clock_0', _NANO_TIME_EXPR, result))} AS outcome"
    ).select("outcome.*")
    agg_exprs = exprs(
        "count(*) AS texts",
        *(f"sum(laps[{n}]) AS {name}" for n, name in enumerate(metrics)),
    )
    stats = results.groupBy("rejecting").agg(*agg_exprs).collect()
    return RuleProfile(
        nanoseconds={name: sum(row[name] for row in stats) for name in metrics},
        rejections={frozenset(row.rejecting): row.texts for row in stats},
    )


def evaluate_documents(
    documents: DataFrame, rules: Mapping[str, str] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``report``, ``failed_rule`` (null if none) and ``kept`` for each row.

    Rule order depends on timings, so ``failed_rule`` is nondeterministic for a document that fails several rules;
    ``kept`` is unaffected. Null text is treated as empty, and text is never truncated. Rows are evaluated
    independently, so null or duplicate ids have no effect. Other columns are ignored; empty input gives empty output.
    """
    ordered = profile_rules(documents, rules).best_order(rules, paid_for=report)
    known = _required_metrics(*report)
    result = _bind_metrics(
        known,
        struct(
            **{name: name for name in report},
            failed_rule=_rule_cascade_expr(ordered, known),
        ),
    )
    evaluated = documents.select("doc_id", "text").selectExpr(
        "doc_id", f"inline(array({_bind_body(result)}))"
    )
    return evaluated.selectExpr("*", "failed_rule IS NULL AS kept")


def drop_low_quality(
    documents: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Filter to the rows that :func:`evaluate_documents` would keep, preserving all columns and duplicate rows."""
    return documents.where(
        f"{first_failed_rule(profile_rules(documents, rules).best_order(rules))} IS NULL"
    )


def first_failed_rule(rules: Mapping[str, str]) -> str:
    """Build SQL for the name of the first rule, in the given order, that the ``text`` column fails, or null."""
    return _bind_body(_rule_cascade_expr(rules, known=[]))


def _required_metrics(*expressions: str) -> list[str]:
    """Return the metrics that the expressions depend on, directly or transitively, in dependency order."""
    referenced = set(re.findall(r"\w+", " ".join(expressions)))
    for name in reversed(METRICS):
        if name in referenced:
            referenced.update(re.findall(r"\w+", METRICS[name]))
    return [name for name in METRICS if name in referenced]


def _rule_cascade_expr(rules: Mapping[str, str], known: Sequence[str]) -> str:
    if not rules:
        return "CAST(NULL AS STRING)"
    (name, condition), *rest = rules.items()
    new_metrics = [
        metric for metric in _required_metrics(condition) if metric not in known
    ]
    return _bind_metrics(
        new_metrics,
        f"IF({condition}, {literal(name)}, {_rule_cascade_expr(dict(rest), [*known, *new_metrics])})",
    )


def _bind_metrics(names: Sequence[str], expression: str) -> str:
    for name in reversed(names):
        expression = let(name, METRICS[name], expression)
    return expression


def _bind_body(expression: str) -> str:
    return let("body", "coalesce(text, '')", expression)
