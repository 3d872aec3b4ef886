"""Extract a page's main text with a two-pass block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently by length, stop-word density and link density.
The second reclassifies each ambiguous block from its nearest good or bad neighbours.

Markup overrides the classifier in two ways. First, boilerplate, teaser cards and an isolated
paragraph next to the article are dropped. Second, inside the article's containers only link density
counts against a block: container boundaries act as good neighbours, and one good neighbour is
enough. All other blocks are labelled by the two passes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from lastfive.llm.batches import map_slices
from lastfive.llm.columns import text_or_empty
from lastfive.llm.extraction.blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    Block,
    Element,
    split_page,
)
from lastfive.llm.extraction.stop_words import STOP_WORDS

# To be kept, a near-good block needs one good neighbour and a short block needs two.
GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINERS = {"article", "center", "div", "main", "section", "td"}
_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 150
    low_stop_word_density: float = 0.1
    high_stop_word_density: float = 0.18
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


def main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Extract each page's main text: its good blocks in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. A null or empty
    page, or one with no good blocks, produces an empty string. Pages are processed independently
    and never truncated, so duplicate rows get the same result and empty input produces no rows.
    No shuffle is required.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, rules) for page in pages.to_pylist()], pa.string()
        )

    return map_slices(text_or_empty(html), extract_batch, "string")


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks, elements = split_page(html)
    labels = [classify_block(block, rules) for block in blocks]
    layout = _PageLayout(blocks, labels, elements, rules)
    if article := layout.article():
        layout.exclude_around(article)
        good_indices = set()
        for part in layout.parts(article):
            part_labels = reclassify_by_context(
                [_classify_in_article(blocks[i], labels[i], rules) for i in part],
                edge=GOOD,
            )
            good_indices.update(
                i for i, label in zip(part, part_labels) if label == GOOD
            )
        included_indices = [
            i for i, is_excluded in enumerate(layout.excluded) if not is_excluded
        ]
        blocks = [blocks[i] for i in included_indices]
        labels = [GOOD if i in good_indices else labels[i] for i in included_indices]
    else:
        labels = [
            BAD if is_excluded else label
            for label, is_excluded in zip(labels, layout.excluded)
        ]
    labels = reclassify_by_context(labels, edge=BAD)
    return "\n\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def classify_block(block: Block, rules: BlockRules) -> str:
    """Classify a block independently of its neighbours (first pass)."""
    if _is_boilerplate(block, rules):
        return BAD
    if block.tag in _HEADINGS:
        return NEAR_GOOD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    density = sum(word.strip(_PUNCTUATION) in rules.stop_words for word in words) / len(
        words
    )
    if density >= rules.high_stop_word_density and len(block.text) >= rules.long_length:
        return GOOD
    return NEAR_GOOD if density >= rules.low_stop_word_density else BAD


def reclassify_by_context(labels: list[str], edge: str) -> list[str]:
    """Resolve near-good blocks, then short blocks using the updated labels (second pass)."""
    for ambiguous_label, predicate in ((NEAR_GOOD, any), (SHORT, all)):
        prev_labels, next_labels = (
            _previous_decided_labels(labels, edge),
            _previous_decided_labels(labels[::-1], edge)[::-1],
        )
        labels = [
            (
                (GOOD if predicate((left == GOOD, right == GOOD)) else BAD)
                if label == ambiguous_label
                else label
            )
            for left, label, right in zip(prev_labels, labels, next_labels)
        ]
    return labels


def _previous_decided_labels(labels: list[str], edge: str) -> list[str]:
    """Return the nearest preceding good or bad label for each block, defaulting to `edge`."""
    forward_filled = accumulate(
        [edge, *labels], lambda prev, label: label if label in (GOOD, BAD) else prev
    )
    return list(forward_filled)[:-1]


def _is_boilerplate(block: Block, rules: BlockRules) -> bool:
    return block.link_density > rules.max_link_density or "©" in block.text


def _classify_in_article(block: Block, label: str, rules: BlockRules) -> str:
    """Reject blocks only by link density, as articles can contain tables, verse or other languages."""
    if block.link_density > rules.max_link_density_in_article and block.tag != "h1":
        return BAD
    return GOOD if label == GOOD else NEAR_GOOD


class _PageLayout:
    """Locate the boilerplate and article regions of a page."""

    def __init__(
        self,
        blocks: list[Block],
        labels: list[str],
        elements: list[Element],
        rules: BlockRules,
    ) -> None:
        self._blocks = blocks
        self._labels = labels
        self._elements = elements
        self._rules = rules
        self.excluded = [False] * len(blocks)
        self._measure()
        semantic_elements = [
            elem for elem in elements if elem.tag in ("article", "main")
        ]
        with_headline = [
            elem for elem in semantic_elements if _element_total(self._headlines, elem)
        ]
        self._core = max(
            with_headline, key=partial(_element_total, self._text), default=None
        )
        boilerplate = [
            elem
            for elem in elements
            if elem.kind == FURNITURE and not self._wraps_page(elem)
        ]
        self._exclude(self._covered(boilerplate))

    def article(self) -> list[Element]:
        """Return the elements identified as the article, if any. Its text may extend beyond them."""
        non_empty = [
            elem for elem in self._elements if _element_total(self._text, elem)
        ]
        articles = [elem for elem in non_empty if elem.tag == "article"]
        articles = [
            elem for elem in articles if _element_total(self._headlines, elem)
        ] or articles
        if not articles:
            return self._untagged_article(non_empty)
        for elem in self._apart(non_empty, articles):
            if (
                elem.tag == "main"
                and _element_total(self._headlines, elem)
                and _element_total(self._prose, elem)
            ):
                return [elem]
        if (
            max(
                _share_of_total(self._prose, articles),
                _share_of_total(self._text, articles),
            )
            > 1 / 2
        ):
            return articles
        fallback = self._untagged_article(
            [elem for elem in non_empty if elem.tag != "article"]
        )
        prefer_main = any(
            elem.tag == "main" for elem in fallback
        ) and not _share_of_total(self._headlines, articles)
        return (
            fallback
            if prefer_main or _share_of_total(self._headlines, fallback)
            else fallback + articles
        )

    def exclude_around(self, article: list[Element]) -> None:
        """Exclude teaser cards and any region before or after the article that does not continue it."""
        extended_article = article + self._declared_with(article)
        article_length = sum(_element_total(self._text, elem) for elem in article)
        other_articles = self._apart(
            [elem for elem in self._elements if elem.tag == "article"], extended_article
        )
        shorter_articles = [
            elem
            for elem in other_articles
            if 0 < _element_total(self._text, elem) < article_length
        ]
        self._exclude(
            self._covered(
                [elem for elem in shorter_articles if len(self._paragraphs(elem)) < 2]
            )
        )

        article_indices = self._places(extended_article)
        before = Element("body", None, 0, article_indices[0])
        after = Element("body", None, article_indices[-1] + 1, len(self._blocks))
        unrelated_regions = [
            region for region in (before, after) if not self._goes_on(article, region)
        ]
        self._exclude(self._covered(unrelated_regions))

    def parts(self, article: list[Element]) -> list[list[int]]:
        """Return the block indices of the article and of each container that continues it."""
        parts = [self._places(article)]
        # If the first pass found no good block in the article, any paragraph counts as a continuation.
        has_good_block = any(self._labels[i] == GOOD for i in parts[0])
        if semantic_elements := self._declared_with(article):
            parts.append(self._places(semantic_elements))
        for container in self._boxes(article):
            if any(
                self._labels[i] == GOOD or not has_good_block
                for i in self._paragraphs(container)
            ):
                parts.append(self._free(container))
        return parts

    def _untagged_article(self, elements: list[Element]) -> list[Element]:
        article_elements = [elem for elem in elements if elem.kind == ARTICLE]
        main_elements = [elem for elem in elements if elem.kind == MAIN]
        containers = [
            elem
            for elem in elements
            if elem.tag in _CONTAINERS
            and elem.end - elem.start > 1
            and self._holds_much([elem])
        ]
        with_headline = [
            elem for elem in containers if _element_total(self._headlines, elem)
        ]
        innermost_main = [elem for elem in main_elements if self._holds_much([elem])][
            :1
        ]
        for candidate in (
            article_elements,
            with_headline[:1],
            innermost_main,
            containers[:1],
        ):
            if candidate and self._holds_much(candidate):
                return candidate
        return []

    def _declared_with(self, article: list[Element]) -> list[Element]:
        """Return the `main` ancestor of an untagged article and, for a section, its peer sections."""
        semantic_elements = [
            elem for elem in self._parents(article) if elem.tag == "main"
        ]
        if any(elem.tag == "section" for elem in article):
            semantic_elements += [
                elem for elem in self._boxes(article) if elem.tag == "section"
            ]
        return semantic_elements

    def _goes_on(self, article: list[Element], region: Element) -> bool:
        """Return whether `region` continues the article.

        Any paragraph counts, except a single one with no heading in an unrelated container.
        """
        paragraph_indices = self._paragraphs(region)
        if len(paragraph_indices) != 1:
            return bool(paragraph_indices)
        [paragraph_index] = paragraph_indices
        return (
            any(
                self._blocks[i].tag in _HEADINGS
                for i in self._free(region)
                if i < paragraph_index
            )
            or any(
                elem.start <= paragraph_index < elem.end
                for elem in self._parents(article)
            )
            or not any(
                elem.start <= paragraph_index < elem.end
                for elem in self._boxes(article)
            )
        )

    def _parents(self, article: list[Element]) -> list[Element]:
        """Return the containers enclosing the article, unless `article` tags already delimit it."""
        if all(elem.tag == "article" for elem in article):
            return []
        start = min(elem.start for elem in article)
        end = max(elem.end for elem in article)
        containers = (elem for elem in self._elements if elem.tag in _CONTAINERS)
        return [elem for elem in containers if elem.start <= start and end <= elem.end]

    def _boxes(self, article: list[Element]) -> list[Element]:
        """Return the outermost containers that do not overlap the article, in reverse order."""
        containers = [elem for elem in self._elements if elem.tag in _CONTAINERS]
        outermost = []
        for elem in reversed(self._apart(containers, article)):
            if not outermost or elem.end <= outermost[-1].start:
                outermost.append(elem)
        return outermost

    def _apart(self, elements: list[Element], others: list[Element]) -> list[Element]:
        coverage_totals = [0, *accumulate(self._covered(others))]
        return [elem for elem in elements if not _element_total(coverage_totals, elem)]

    def _free(self, element: Element) -> list[int]:
        return [i for i in range(element.start, element.end) if not self.excluded[i]]

    def _paragraphs(self, element: Element) -> list[int]:
        """Return the block indices of an element's body text, regardless of language."""
        return [
            i
            for i in self._free(element)
            if self._labels[i] != SHORT
            and self._blocks[i].tag not in _HEADINGS
            and not _is_boilerplate(self._blocks[i], self._rules)
        ]

    def _exclude(self, mask: list[bool]) -> None:
        excluded = [old or new for old, new in zip(self.excluded, mask)]
        if excluded != self.excluded:
            self.excluded = excluded
            self._measure()

    def _measure(self) -> None:
        """Compute running totals of non-link text, prose and headlines, ignoring excluded blocks."""
        self._text, self._prose, self._headlines = [0.0], [0.0], [0]
        for block, label, is_excluded in zip(self._blocks, self._labels, self.excluded):
            text_length = (
                0 if is_excluded else len(block.text) * (1 - block.link_density)
            )
            is_prose = label in (GOOD, NEAR_GOOD) and block.tag not in _HEADINGS
            self._text.append(self._text[-1] + text_length)
            self._prose.append(self._prose[-1] + text_length * is_prose)
            self._headlines.append(
                self._headlines[-1] + (block.tag == "h1" and not is_excluded)
            )

    def _holds_much(self, elements: list[Element]) -> bool:
        """Return whether the elements contain over a third of the page's prose (or text, if none)."""
        totals = self._prose if self._prose[-1] else self._text
        return 3 * sum(_element_total(totals, elem) for elem in elements) > totals[-1]

    def _wraps_page(self, element: Element) -> bool:
        """Return whether an element marked as boilerplate actually wraps the main content.

        Some sites wrap whole pages in forms, name layouts after sidebars, or leave menus unclosed.
        """
        if (
            self._core
            and element.start <= self._core.start
            and self._core.end <= element.end
        ):
            return True
        contains_all_prose = _element_total(self._prose, element) == self._prose[-1] > 0
        return (
            contains_all_prose
            and _element_total(self._headlines, element) == self._headlines[-1] > 0
        )

    def _covered(self, elements: list[Element]) -> list[bool]:
        depth_deltas = [0] * (len(self._blocks) + 1)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def _places(self, elements: list[Element]) -> list[int]:
        """Return the elements' non-excluded block indices, plus any immediately preceding `h1`."""
        covered = self._covered(elements)
        included_indices = [
            i for i, is_excluded in enumerate(self.excluded) if not is_excluded
        ]
        return [
            i
            for i, next_index in zip(
                included_indices, [*included_indices[1:], included_indices[-1]]
            )
            if covered[i] or covered[next_index] and self._blocks[i].tag == "h1"
        ]


def _element_total(running_totals: list[float], element: Element) -> float:
    return running_totals[element.end] - running_totals[element.start]


def _share_of_total(running_totals: list[float], elements: list[Element]) -> float:
    return sum(_element_total(running_totals, elem) for elem in elements) / (
        running_totals[-1] or 1
    )
