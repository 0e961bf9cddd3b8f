"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles consist of long lines with few tags. Per-line ratios are smoothed, so that short lines
benefit from their neighbours, and split into a high and a low cluster. Containers with high-ratio
lines form the content regions. Markup adjusts the ratios: boilerplate such as menus and adverts
gets zero weight, and blocks with ambiguous names are penalised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.llm.corpus import sanitize_text
from rentframe.llm.kernels.html_lines import HEADING_TAGS, Line, parse_lines
from rentframe.llm.kernels.page_furniture import find_boilerplate
from rentframe.llm.kernels.page_regions import PageDensity
from rentframe.llm.kernels.words import bounded_batches

SMOOTHING_LINES = 1.0
BATCH_BYTES = 4 << 20

# Per-line penalty in ambiguously named blocks: enough to cancel out a notice, but not a paragraph.
AMBIGUOUS_BLOCK_CHARS = 200

# Links longer than this count as paragraphs rather than menu entries.
_MAX_MENU_ENTRY_CHARS = 120


def extract_main_text(
    pages: DataFrame, smoothing_lines: float = SMOOTHING_LINES
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with boilerplate removed.

    Character references are decoded, whitespace is collapsed and blocks are joined with a space.
    ``smoothing_lines`` is the standard deviation of the Gaussian kernel. Pages that are null, empty
    or have no article produce an empty string. Regions that tie in size are all kept. Malformed
    HTML is parsed on a best-effort basis, pages are never truncated, duplicate rows are preserved,
    and empty input produces an empty DataFrame.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES, "html"):
            texts = [
                extract_page_text(html, smoothing_lines)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    sanitized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    return sanitized_pages.mapInArrow(
        extract_partition, "page_id bigint, url string, text string"
    )


def extract_page_text(html: str, smoothing_lines: float = SMOOTHING_LINES) -> str:
    """Extract the main text of a single HTML page."""
    lines, blocks = parse_lines(html)
    prose_chars = np.array([_count_prose_chars(line) for line in lines], int)
    is_boilerplate, ambiguous_blocks = find_boilerplate(lines, blocks, prose_chars)
    adjusted_chars = prose_chars * ~is_boilerplate
    for block in ambiguous_blocks:
        adjusted_chars[block.start : block.stop] -= AMBIGUOUS_BLOCK_CHARS
    if not (adjusted_chars > 0).any():
        return ""

    tags = np.array([line.tags for line in lines])
    is_dense = dense_lines(adjusted_chars.clip(0), tags, smoothing_lines)
    dense_chars = adjusted_chars.clip(0) * is_dense
    # Keep an ambiguous block if it is dense and inside a region. It can only form a region itself
    # within an article or main element.
    for block in ambiguous_blocks:
        block_slice = slice(block.start, block.stop)
        is_boilerplate[block_slice] |= not dense_chars[block_slice].any()
        dense_chars[block_slice] *= bool(block.article or block.main)
    if not dense_chars.any():
        dense_chars = prose_chars * (is_dense & ~is_boilerplate)
    if not dense_chars.any():
        return ""

    is_menu = _flag_menu_entries(lines, is_dense)
    is_content = np.zeros(len(lines), bool)
    for start, stop in PageDensity(
        lines, blocks, dense_chars, is_boilerplate, is_menu
    ).regions():
        is_content[start:stop] = True
    content = [
        lines[i] for i in np.flatnonzero(is_content & ~is_boilerplate & ~is_menu)
    ]
    text = " ".join(line.text for line in content)
    # If other lines were filtered out, treat short text without article markup as a notice.
    has_article_markup = any(
        line.block.article or line.block.main or line.block.tag in HEADING_TAGS
        for line in content
    )
    return (
        text
        if has_article_markup
        or len(text) > AMBIGUOUS_BLOCK_CHARS
        or len(content) == len(lines)
        else ""
    )


def dense_lines(
    char_counts: np.ndarray, tags: np.ndarray, smoothing_lines: float
) -> np.ndarray:
    """Flag lines whose smoothed text-to-tag ratio falls in the higher of two clusters.

    Clusters are found by k-means on a log scale, with the lower centroid fixed at zero.
    """
    radius = int(np.ceil(3 * smoothing_lines))
    gaussian = np.exp(-0.5 * (np.arange(-radius, radius + 1) / smoothing_lines) ** 2)
    smoothed = np.convolve(char_counts / np.maximum(tags, 1), gaussian / gaussian.sum())
    log_ratios = np.log1p(smoothed[radius : radius + len(tags)])
    is_high = log_ratios >= log_ratios.max() / 2
    while (
        next_is_high := log_ratios >= log_ratios[is_high].mean() / 2
    ).sum() > is_high.sum():
        is_high = next_is_high
    return is_high


def _is_paragraph(line: Line) -> bool:
    return line.block.tag == "p" and len(line.text) > _MAX_MENU_ENTRY_CHARS


def _count_prose_chars(line: Line) -> int:
    return (
        len(line.text)
        if _is_paragraph(line)
        else max(len(line.text) - line.link_chars, 0)
    )


def _flag_menu_entries(lines: list[Line], is_dense: np.ndarray) -> np.ndarray:
    """Flag navigation lines by link density.

    Within dense prose or an article, a line must be almost entirely link text, and must either be
    adjacent to another such line or sit directly inside a ``div``.
    """
    link_density = np.array(
        [1 - _count_prose_chars(line) / len(line.text) for line in lines]
    )
    link_density[[line.block.tag in HEADING_TAGS for line in lines]] = 0
    in_content = is_dense | [line.block.article is not None for line in lines]
    is_link = np.pad(link_density > np.where(in_content, 0.8, 0.5), 1)
    in_div = [line.block.tag == "div" for line in lines]
    return is_link[1:-1] & (~in_content | is_link[:-2] | is_link[2:] | in_div)
