from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from feedloom.llm.bpe import decode_documents
from tests.llm.support import replace_random_words, prose, with_conflicting_columns
from tests.support import collect_multiset, make_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_every_stage_takes_effect(spark, tmp_path):
    original = prose(1, 400)
    shared_passage = prose(2, 100)
    unique_passage = prose(3, 100)
    texts = [
        f"{original} {shared_passage}",
        f"{replace_random_words(original, 1, 2)} {shared_passage}",
        f"{shared_passage} {unique_passage}",
        "too short",
        shared_passage,
    ]
    rows = [(n, text, "en", "a", len(text)) for n, text in enumerate(texts)] + [
        (9, prose(4, 600), "en", "b", 0)
    ]
    make_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    # Each source has 600 words before mixing. The higher-weighted one hits its cap at 1,200 of the 1,800 output words.
    expected = {
        (0, texts[0].encode()): 2,
        (2, unique_passage.encode()): 2,
        (9, prose(4, 600).encode()): 1,
    }
    assert collect_multiset(decode_documents(run(spark, str(tmp_path)))) == expected


CLEAN, LONG = prose(5, 60), prose(6, 100_000)
EDGE_CASE_ROWS = {
    "all null": (None, None, None, None, None),
    "no id": (None, CLEAN, "en", "a", 1),
    "empty": (1, "", "en", "a", 0),
    "twice": (2, CLEAN, None, "a", None),
    "copy": (3, CLEAN, "en", "a", 1),
    "long": (4, f"{CLEAN} {LONG}", "en", None, 1),
    "long, cut": (4, LONG, "en", None, len(LONG)),
}
INPUT_CASES = ["all null", "no id", "empty", "twice", "twice", "copy", "long"]
RETAINED_CASES_BY_STAGE = {
    "quality_rules": ["no id", "twice", "twice", "copy", "long"],
    "minhash_dedup": ["all null", "no id", "empty", "twice", "long"],
    "substring_dedup": ["all null", "no id", "empty", "twice", "twice", "long, cut"],
    "source_mixing": [*2 * ["no id", "twice", "twice", "copy"], "long"],
}


@pytest.mark.parametrize(("name", "apply"), STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, apply):
    def make_cases_df(cases):
        return with_conflicting_columns(
            make_df(spark, [EDGE_CASE_ROWS[case] for case in cases], SCHEMA)
        )

    result_df = apply(spark, make_cases_df(INPUT_CASES), "")
    if name in RETAINED_CASES_BY_STAGE:
        assert (result_df.dtypes, collect_multiset(result_df)) == (
            make_cases_df(INPUT_CASES).dtypes,
            collect_multiset(make_cases_df(RETAINED_CASES_BY_STAGE[name])),
        )
    else:
        expected = Counter(
            (EDGE_CASE_ROWS[case][0], (EDGE_CASE_ROWS[case][1] or "").encode())
            for case in INPUT_CASES
        )
        assert collect_multiset(decode_documents(result_df)) == expected
    assert apply(spark, make_cases_df([]), "").collect() == []


def test_substring_dedup_without_n_chars_column(spark):
    df = make_df(
        spark,
        [(1, CLEAN, "a"), (2, f"{CLEAN} more", "a")],
        "doc_id BIGINT, text STRING, source STRING",
    )
    assert sorted(dict(STAGES)["substring_dedup"](spark, df, "").collect()) == [
        (1, CLEAN, "a"),
        (2, "more", "a"),
    ]
