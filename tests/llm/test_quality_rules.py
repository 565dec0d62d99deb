import random
from collections import Counter

from feedloom.llm.jobs import document_quality
from feedloom.llm.quality_rules import (
    RULES,
    RuleProfile,
    drop_low_quality,
    first_failed_rule,
    evaluate_documents,
    profile_rules,
)
from tests.llm.support import run_reference_sql, documents, prose, words_in
from tests.support import collect_multiset

WORDS = prose(1, 200).split()
SINGLE_RULE_VIOLATIONS = {
    "too_few_words": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:40] * 2),
    "many_symbols": "# ".join(WORDS),
    "repeated_lines": " ".join(WORDS) + "\nread more" * 5,
    "odd_word_length": " ".join(word * 4 for word in WORDS),
    "few_letters": " ".join(f"{word} {1000 + n}" for n, word in enumerate(WORDS)),
    "shouting": " ".join(WORDS).upper(),
}


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    is_rejected = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        is_rejected,
    )


def test_job_matches_brute_force(spark, tmp_path):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "é😀",
        "#",
        "<",
        "\xa0",
        " ",
        " ",
        " ",
        "\t",
        "\n",
        "\r\n",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=length)) for length in range(0, 900, 3)),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    metrics_df = document_quality(spark, str(tmp_path)).drop("kept")
    assert sorted(metrics_df.collect()) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_metrics_match_hand_computed_values(spark):
    long_text = (
        " ".join(f"w{n:06}" for n in range(200_000)) + " w000000 w000001 w000002"
    )
    cases = [
        (None, (0, 0, 0, 0, 0)),
        ("", (0, 0, 0, 0, 0)),
        (" \n \n \n", (0, 0, 0, 0, 0)),
        ("a a a", (3, 3, 0, 0, 0)),
        ("a a a a", (4, 4, 0, 0, 4)),
        ("a b c x a\tb\nc y A b c", (11, 11, 0, 0, 6)),
        ("ab c d a bc d", (6, 8, 0, 0, 0)),
        ("<é😀>\n\n<é😀>\n<é😀> \n\n<é😀>\x0bx\xa0y", (5, 19, 8, 1, 4)),
        (long_text, (200_003, 1_400_021, 0, 0, 6)),
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_documents(
        documents(spark, [(None, text) for text, _ in cases]), report=metric_columns
    )
    assert collect_multiset(evaluated_df.select(*metric_columns)) == Counter(
        metrics for _, metrics in cases
    )


def test_each_rule_rejects_its_violation_and_keeps_clean_text(spark):
    clean = [
        (100, " ".join(WORDS[:50])),
        (100, " ".join(WORDS[:50])),
        (None, " ".join(WORDS)),
    ]
    docs_df = documents(spark, [*enumerate(SINGLE_RULE_VIOLATIONS.values()), *clean])
    rejected = [(n, name, False) for n, name in enumerate(SINGLE_RULE_VIOLATIONS)]
    assert collect_multiset(evaluate_documents(docs_df)) == Counter(
        rejected + [(doc_id, None, True) for doc_id, _ in clean]
    )
    assert collect_multiset(drop_low_quality(docs_df)) == collect_multiset(
        documents(spark, clean)
    )

    profile = profile_rules(docs_df)
    assert profile.rejections == {frozenset(): 3} | {
        frozenset([name]): 1 for name in RULES
    }
    assert min(profile.nanoseconds.values()) > 0


def test_rules_are_ordered_by_new_rejections_per_marginal_cost():
    rules = dict(
        dear="n_repeat_words > 9",
        shadowed="n_capitals > 9",
        cheap="n_symbols > 9",
        free="n_words < 9",
    )
    costs = {
        "words": 100,
        "n_words": 1,
        "n_repeat_words": 400,
        "n_symbols": 10,
        "n_capitals": 20,
    }
    profile = RuleProfile(
        costs,
        {
            frozenset(["cheap", "shadowed"]): 30,
            frozenset(["dear"]): 60,
            frozenset(["free"]): 2,
        },
    )
    assert list(profile.best_order(rules)) == ["cheap", "dear", "free", "shadowed"]
    assert list(profile.best_order(rules, paid_for=["n_repeat_words"])) == [
        "dear",
        "cheap",
        "free",
        "shadowed",
    ]


def test_rules_short_circuit_on_first_failure(spark):
    failed_rule_expr = first_failed_rule(
        {"short": "n_words < 50", "fatal": "raise_error(body) IS NULL"}
    )
    assert collect_multiset(
        documents(spark, [(1, "too short")]).selectExpr(failed_rule_expr)
    ) == Counter([("short",)])


def test_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(spark, samples):
    result_df = document_quality(spark, str(samples / "sf0.01"))
    assert (result_df.columns, collect_multiset(result_df)) == run_reference_sql(
        "document_quality", samples / "sf0.01"
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
