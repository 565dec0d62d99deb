"""Extract the main text of an HTML page using line-block text density.

After stripping the markup, line lengths are summed over a sliding window. An article appears as a surge in that
density curve and ends where the curve drops back to zero. Class names and links only affect a line's weight, so
suspected boilerplate is still kept if the page has no better content.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.frames import map_text_batches, to_utf8_bytes
from feedloom.llm.markup import Line, extract_text_lines

_BLANK_LINE = Line("", weight=0, doubts=0, after_break=False)


def extract_main_text(
    pages: DataFrame, *, window_lines: int = 3, surge_share: float = 0.5
) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Null, empty or boilerplate-only pages produce empty text; unclosed and truncated markup is tolerated.
    Rows are processed independently, so null or duplicate ids and URLs have no effect. Other columns are ignored, and
    empty input produces empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = [
            extract_page_text(html.decode(errors="replace"), window_lines, surge_share)
            for html in to_utf8_bytes(batch["text"])
        ]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    html_df = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "CAST(url AS STRING) AS url",
        "CAST(html AS STRING) AS text",
    )
    return map_text_batches(
        html_df,
        extract_batch,
        "page_id BIGINT, url STRING, text STRING, n_chars BIGINT",
    )


def extract_page_text(
    html: str, window_lines: int = 3, surge_share: float = 0.5
) -> str:
    lines = []
    for line in extract_text_lines(html):
        lines += [_BLANK_LINE] * (window_lines * line.after_break) + [line]
    content_lines = lines[
        find_content_span([line.weight for line in lines], window_lines, surge_share)
    ]
    # Lines with more boilerplate signals than the highest-weighted line are treated as embedded content, such as ads.
    peak_line = max(content_lines, key=lambda line: line.weight, default=_BLANK_LINE)
    return "\n".join(
        line.text
        for line in content_lines
        if line.text and line.doubts <= peak_line.doubts
    )


def find_content_span(
    lengths: list[float], window_lines: int, surge_share: float
) -> slice:
    """Return the slice of lines from the first density surge to the last, extended to the nearest empty blocks.

    A surge is a block with at least ``surge_share`` of the maximum block length, so equal peaks are both kept.
    Extending the span to the nearest empty blocks preserves a leading headline and a short final paragraph.
    """
    # Block n is the sum of the window ending at line n - 1, so the first and last blocks are empty.
    blocks = np.convolve([0, *lengths, 0], np.ones(window_lines))
    if not blocks.any():
        return slice(0, 0)
    surge_idx = np.flatnonzero(blocks >= surge_share * blocks.max())
    empty_idx = np.flatnonzero(blocks == 0)
    return slice(
        empty_idx[empty_idx < surge_idx[0]][-1],
        empty_idx[empty_idx > surge_idx[-1]][0] - window_lines,
    )
