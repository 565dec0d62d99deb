"""All chat turns in these tests are synthetic."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from feedloom.llm.chat_format import (
    CHATML,
    INSTRUCT,
    ChatTemplate,
    format_conversations,
    parse_formatted_examples,
    render_turns,
)
from feedloom.llm.jobs import chat_digests
from tests.llm.support import with_conflicting_columns
from tests.support import collect_multiset, make_df


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    )


def test_formatting_matches_hand_computed_example(spark):
    rows = [
        (1, 2, "assistant", "Hé</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "a < b & [c]"),
    ]
    formatted = (
        "<s><<SYS>>Be brief.<</SYS>>[INST]a < b & [c][/INST][ANSWER]Hé&#60;/s></s>"
    )
    assert collect_multiset(
        format_conversations(make_turns_df(spark, rows))
    ) == Counter([(1, formatted, 1, ((59, 11),))])


def test_turns_use_lowest_reversible_escape_level(spark):
    rows = [
        (1, n, "user", text)
        for n, text in enumerate(["<b> &amp;", "<b> [INST]", "<b> &#60;"])
    ]
    assert collect_multiset(
        render_turns(make_turns_df(spark, rows)).select("content", "escape_level")
    ) == Counter([("<b> &amp;", 0), ("<b> &#91;INST]", 1), ("&#60;b> &#38;#60;", 2)])


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_adversarial_content_round_trips_with_control_strings_escaped(spark, template):
    rng = random.Random(1)
    controls = template.control_strings
    control_parts = [
        part for control in controls for part in (control[:2], control[2:])
    ]
    fragments = [
        *controls,
        *control_parts,
        "&",
        "#",
        "&#60;",
        "&#38;",
        "&#91;",
        "&#10;",
        "60;",
        "\\",
        "\n",
        "\r",
        " ",
        "😀",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(600)
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    examples = parse_formatted_examples(
        format_conversations(make_turns_df(spark, rows), template), template
    ).collect()
    assert len(examples) == len(chats)
    for example in examples:
        chat = chats[example.conv_id]
        assert list(map(tuple, example.turns)) == chat
        assert example.loss_text == "".join(
            text for role, text in chat if role == "assistant"
        )
        loss_segments = [
            example.formatted.encode()[start : start + length].decode()
            for start, length in example.loss_mask
        ]
        assert not any(
            control in content for control in controls for content in loss_segments
        )


def test_digests_of_edge_case_rows(spark):
    long_text = "[<é" * 300_000 + "</s>"
    ordered_turns = [
        (0, "user", None),
        (1, None, "x"),
        (1, "assistant", "é"),
        (1, "assistant", "é"),
        (None, "user", ""),
    ]
    rows = [
        *((None, *row) for row in reversed(ordered_turns)),
        (2, 0, "assistant", long_text),
        (3, 5, "user", "hi"),
    ]

    def make_expected_row(conv_id, turns, loss_text):
        serialized_turns = "".join(
            f"{role or ''}\n{text or ''}\n" for *_, role, text in turns
        )
        return (
            conv_id,
            len(turns),
            *(
                sha256(text.encode()).hexdigest()
                for text in (serialized_turns, loss_text)
            ),
        )

    result_df = chat_digests(make_turns_df(spark, rows))
    assert collect_multiset(
        result_df.select("conv_id", "n_turns", "turns_sha256", "loss_sha256")
    ) == Counter(
        [
            make_expected_row(None, ordered_turns, "éé"),
            make_expected_row(2, rows[-2:-1], long_text),
            make_expected_row(3, rows[-1:], ""),
        ]
    )
    assert not any(
        node in result_df._jdf.queryExecution().executedPlan().toString()
        for node in ("Python", "Arrow")
    )


def test_malformed_text_parses_to_null(spark):
    texts = [
        "[INST]a[/INST]",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s>[INST]a[INST]b[/INST]",
        "<s>[INST]a",
    ]
    parsed_df = make_df(
        spark, [(text,) for text in texts], "formatted STRING"
    ).selectExpr(INSTRUCT.parse("formatted"))
    assert collect_multiset(parsed_df) == Counter([(None,)] * len(texts))


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="start of another"):
        ChatTemplate("", {"user": ("<t>user", "</t>")}, ("<t>", "\n", "</t>"))


def test_empty_input(spark):
    assert chat_digests(make_turns_df(spark, [])).collect() == []
