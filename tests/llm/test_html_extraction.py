"""All pages in these tests are synthetic."""

import html
import re
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    find_content_span,
)
from feedloom.llm.jobs import page_texts
from tests.llm.support import prose, with_conflicting_columns
from tests.support import collect_multiset, make_df

BLOCKS = ["A headline", prose(1, 60), "Short.", prose(2, 80), prose(3, 40), "End."]
PARTS = {
    "headline": f"<h1>{BLOCKS[0]}</h1>",
    "upper": "".join(f"<p>{block}</p>" for block in BLOCKS[1:3]),
    "lower": "".join(f"<p>{block}</p>" for block in BLOCKS[3:]),
    "unclosed": "".join(f"<P><B>{block}" for block in BLOCKS[1:]),
    "in_divs": "".join(f"<div><div>{block}</div></div>" for block in BLOCKS[1:]),
    "with_breaks": "<br><br>".join(BLOCKS[1:]),
    "links": "".join(f"<li><a href='/{n}'>{prose(n, 6)}</a>" for n in range(30)),
    "note": prose(4, 20),
    "remarks": "".join(
        f"<div><p>Reader {n}</p><p>{prose(n, 25)}</p></div>" for n in range(12)
    ),
    "essay": f"<p>{prose(5, 900)}</p>",
}
LAYOUTS = [
    "<header><h1>Site</h1></header><nav>{links}</nav><main><article><header>{headline}</header>{upper}"
    "<aside>{note}</aside><div class='ad-slot'>{note}</div>{lower}<footer>{note}</footer></article>"
    "<section id=comments><article>{essay}</article></section></main><form>{note}</form><footer>{essay}</footer>",
    "<div class='cookieNotice'>{note}</div><div class='page has-sidebar'><div id=content>{headline}<div>{upper}{lower}"
    "</div></div><div role=complementary>{essay}</div></div><div style='display: none'>{essay}</div>",
    "<div>{note}</div><ul>{links}</ul><div>{headline}{upper}<div><a href=/x>{note}</a></div>{lower}</div>"
    "<div>{remarks}</div><div>{note}</div>",
    "<div>{note}</div><div><div>{headline}{upper}</div><div>{lower}</div></div><div>{note}</div>",
    "<table><tr><td>{note}<tr><td><ul>{links}</ul><td>{headline}{with_breaks}<td>{note}</table>",
    "<form><div>{note}</div><div>{headline}{in_divs}</div><div>{note}</div></form>",
    "<title>Title</title><script>let a = '</p><p>{note}'</script><!-- <p>{note}</p> -->{headline}{unclosed}<a hre",
    "{essay}<article>{headline}{upper}{lower}</article>{remarks}",
    "<header><h1>Site</h1></header><article class='post comments-open'>{headline}{upper}{lower}</article>",
    "<header><h1>Site</h1></header><div class='layout sidebar-right'><article>{headline}{upper}{lower}</article></div>",
    "<header><h1>Site</h1></header><div class='layout sidebar-right'>{headline}{upper}{lower}</div>",
    "<article><section id=binary-search>{headline}</section><div id=side-effects>{upper}</div>"
    "<section id=legal-status>{lower}</section><div class=share-buttons>{note}</div></article>",
    "<main>{headline}<div>{upper}</div><div>{lower}</div></main><div>{remarks}</div>",
    "<article>{headline}{upper}{lower}</article><div><h3>3 Comments</h3>{essay}{essay}{essay}</div>",
    "<div>{headline}{upper}{lower}</div><div><h3>3 Comments</h3>{essay}</div>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{layout.format(**PARTS)}").split(
            "\n"
        )
        == BLOCKS
    )


@pytest.mark.parametrize(
    ("body", "lines"),
    [
        ("<p>Take the <span class='side'>left</span> road</p>", ["Take the left road"]),
        ("<ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul>", ["One", "Two"]),
        (
            f"<div><p>a<p>b</div><div><p>{BLOCKS[1]}<p>c</div><div><p>d<p>e</div>",
            ["a", "b", BLOCKS[1], "c", "d", "e"],
        ),
    ],
    ids=[
        "a class on inline text",
        "a list of links",
        "short sections beside a long one",
    ],
)
@pytest.mark.parametrize("tag", ["article", "main"])
def test_preserves_all_article_content(tag, body, lines):
    assert extract_page_text(
        f"<p>Welcome</p><{tag}><h1>Title</h1>{body}</{tag}><p>Bye</p>"
    ).split("\n") == ["Title", *lines]


def test_handles_entities_inline_markup_and_whitespace():
    page = "<p title='a > b'> x\n\t&amp;lt; <b>bo</b>ld&nbsp;&#x1F600; &lt;p&gt; 1 < 2 </p><p><a href=/>a link</a></p>"
    assert extract_page_text(page) == "x &lt; bold 😀 <p> 1 < 2\na link"


def test_content_span_covers_first_through_last_dense_region():
    lengths = [9, 0, 0, 0, 4, 80, 2, 0, 0, 0, 70, 0, 3, 0, 0, 0, 20]
    assert (
        lengths[find_content_span(lengths, window_lines=3, surge_share=0.5)]
        == lengths[4:13]
    )
    assert lengths[find_content_span(lengths, window_lines=3, surge_share=1)] == [
        4,
        80,
        2,
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 7, 40, 90]), max_size=30), st.integers(1, 4)
)
def test_content_span_matches_reference_loop(lengths, window_size):
    def sum_window(start: int) -> int:
        return sum(lengths[max(start, 0) : max(start + window_size, 0)])

    starts = range(-window_size, len(lengths) + 1)
    expected = []
    if dense_starts := [
        start
        for start in starts
        if 2 * sum_window(start) >= max(map(sum_window, starts)) > 0
    ]:
        left, right = dense_starts[0], dense_starts[-1]
        while sum_window(left):
            left -= 1
        while sum_window(right):
            right += 1
        expected = list(range(left + window_size, right))
    assert (
        list(range(len(lengths)))[
            find_content_span(lengths, window_size, surge_share=0.5)
        ]
        == expected
    )


TAG_NAMES = ("p", "a href", "b", "div", "li", "td", "article", "h1", "nav")
TAGS = [f"<{slash}{name}>" for name in TAG_NAMES for slash in ("", "/")]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*TAGS, "<", ">", "<!--", "<script>", "='", "&#", "word", " ", "\n"]
        ),
        max_size=40,
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(spark):
    long_page = "<div>" * 20_000 + "<p>line &#" + "9" * 5000 + "<p>line" * 50_000
    long_text = "line �" + "\nline" * 50_000
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("é😀", "é😀"),
        ("é😀", "é😀"),
        (long_page, long_text),
    ]
    rows = [(None, None, page, "") for page, _ in cases]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id INT, url STRING, html STRING, text STRING")
    )
    assert collect_multiset(extract_main_text(pages_df)) == Counter(
        (None, None, text, len(text)) for _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_text_blocks_from_sample_articles(spark, samples):
    expected = Counter()
    for page in pd.read_parquet(samples / "sf0.1" / "pages.parquet").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page.page_id, page.url, text, len(text)] += 1
    assert collect_multiset(page_texts(spark, str(samples / "sf0.1"))) == expected
