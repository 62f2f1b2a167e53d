"""Extract the main text of web pages using line-block text density.

With markup removed, a page is a list of mostly blank or short lines. The character count over a sliding window of
lines rises sharply where prose begins and drops to zero where it ends. The text between those points is extracted.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from strikesieve.llm.batches import ColumnBatch, with_computed_columns
from strikesieve.llm.markup import Element, Line, extract_page_lines


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extract main text based on the character counts of blocks of `window` consecutive lines.

    A segment is a run of non-empty blocks. It is dense if any of its blocks reaches `surge_chars` characters, or the
    page's maximum block size if that is lower.

    The longest dense segment is kept, along with all dense segments in the same content container and the short
    segments between them. Dense segments outside that container are kept if their length is at least `min_share` of
    the longest. An article element counts as a content container, and its short prose is also kept before the first
    dense segment and after the last.
    """

    window: int = 3
    surge_chars: int = 200
    min_share: float = 0.25

    def main_text(self, page: str) -> str:
        lines = extract_page_lines(page, article_gap=self.window)
        article = self._main_article(lines)
        prefix_sums = [
            0,
            *accumulate(
                len(line.text) if line.article is article else 0 for line in lines
            ),
        ]
        block_sizes = [
            prefix_sums[min(i + self.window, len(lines))] - prefix_sums[i]
            for i in range(len(lines))
        ]
        density_threshold = min(self.surge_chars, max(block_sizes, default=0))

        segments = [
            list(group)
            for has_text, group in groupby(
                range(len(lines)), lambda i: block_sizes[i] > 0
            )
            if has_text
        ]
        lengths = [
            prefix_sums[segment[-1] + 1] - prefix_sums[segment[0]]
            for segment in segments
        ]
        dense_lengths = [
            length * any(block_sizes[i] >= density_threshold for i in segment)
            for segment, length in zip(segments, lengths)
        ]
        min_length = self.min_share * max(dense_lengths, default=0)
        selected_indices = [
            segment_idx
            for segment_idx, length in enumerate(dense_lengths)
            if length and length >= min_length
        ]
        if article:
            prose_lines = {
                i
                for i, line in enumerate(lines)
                if line.article is article and not line.element.is_loose
            }
            content_indices = [
                segment_idx
                for segment_idx, segment in enumerate(segments)
                if dense_lengths[segment_idx] or not prose_lines.isdisjoint(segment)
            ]
            selected_indices = list(range(content_indices[0], content_indices[-1] + 1))
        elif selected_indices:
            start_elements = [
                next(
                    lines[i].element
                    for i in segment
                    if prefix_sums[i + 1] > prefix_sums[i]
                )
                for segment in segments
            ]
            content_indices = _select_main_segments(start_elements, dense_lengths)
            selected_indices = sorted(
                {
                    *selected_indices,
                    *range(min(content_indices), max(content_indices) + 1),
                }
            )
        # A headline is too short to reach the density threshold when markup separates it from the body text.
        headline_lines = (
            [i for i in segments[selected_indices[0] - 1] if lines[i].is_headline]
            if selected_indices and selected_indices[0]
            else []
        )
        output_lines = [
            *headline_lines,
            *(i for segment_idx in selected_indices for i in segments[segment_idx]),
        ]
        return " ".join(
            lines[i].text for i in output_lines if prefix_sums[i + 1] > prefix_sums[i]
        )

    def _main_article(self, lines: list[Line]) -> Element | None:
        """Return the main article element, or None if the main text is outside any article, as on a page of teasers."""
        chars_by_article = Counter()
        for line in lines:
            chars_by_article[line.article] += len(line.text)
        min_chars = self.min_share * chars_by_article.total()
        candidates = [
            article
            for article, n_chars in chars_by_article.items()
            if article and (article.has_headline or n_chars >= min_chars)
        ]
        longest = max(chars_by_article, key=chars_by_article.get, default=None)
        return max(
            candidates,
            key=lambda article: (article.has_headline, chars_by_article[article]),
            default=longest,
        )


def _select_main_segments(
    start_elements: list[Element], dense_lengths: list[int]
) -> list[int]:
    """Return the indices of the dense segments in the same content container as the longest one.

    `start_elements` holds the element in which each segment starts. The container is the page's main landmark, if it
    encloses the longest segment. Otherwise, it is the nearest ancestor that contains another dense segment and is
    above every section enclosing the longest one, since a section is only part of a document.
    """
    longest_idx = dense_lengths.index(max(dense_lengths))
    other_indices = [
        segment_idx
        for segment_idx, length in enumerate(dense_lengths)
        if length and segment_idx != longest_idx
    ]
    if not other_indices:
        return [longest_idx]
    path_to_root = [start_elements[longest_idx]]
    while path_to_root[-1].parent:
        path_to_root.append(path_to_root[-1].parent)

    # For each element, the height along that path of its lowest common ancestor with the longest segment.
    heights = {element: height for height, element in enumerate(path_to_root)}
    for segment_idx in other_indices:
        visited = [start_elements[segment_idx]]
        while visited[-1] not in heights:
            visited.append(visited[-1].parent)
        heights |= dict.fromkeys(visited, heights[visited[-1]])

    landmark_heights = [
        heights[element]
        for element in path_to_root
        if element.kind == "landmark" and element.tag != "h1"
    ]
    section_parent_heights = [
        heights[element.parent] for element in path_to_root if element.tag == "section"
    ]
    container_height = max(
        landmark_heights
        or [
            min(heights[start_elements[segment_idx]] for segment_idx in other_indices),
            *section_parent_heights,
        ]
    )
    return [
        longest_idx,
        *(
            segment_idx
            for segment_idx in other_indices
            if heights[start_elements[segment_idx]] <= container_height
        ),
    ]


def with_main_text(
    pages: DataFrame,
    extractor: LineBlockExtractor = LineBlockExtractor(),
    *,
    html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with `text`: the main content in document order, with whitespace collapsed.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed. Null, empty and textless
    pages produce an empty string. Long and malformed pages are parsed in full. Rows are processed independently, so
    duplicate rows and empty DataFrames need no special handling. Other columns are preserved, except an existing
    `text` column.
    """

    def compute_batch(html_pages: pa.Array) -> ColumnBatch:
        return [[extractor.main_text(page) for page in html_pages.to_pylist()]]

    return with_computed_columns(
        pages, [html_column], compute_batch, "text string", consume=True
    )
