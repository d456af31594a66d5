"""Classify a page's blocks as article content or boilerplate, given how many of the host's pages contain each block.

The main run is the family of sibling blocks with the highest weighted word count, where a word on k pages has weight
1/k. Markup only adjusts that score: any ancestor of the main run is treated as a wrapper, regardless of its name. The
result does not depend on the host's total page count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, takewhile
from typing import NamedTuple

from starledger.llm.html_blocks import (
    ARTICLE,
    COMMENTS,
    FURNITURE,
    HEADLINE,
    MAIN,
    NAMED_FURNITURE,
    PROSE,
    SUSPECT,
)

KEPT, REPEATED, DECLARED = range(3)

# Score multiplier, applied once for a run inside an article and once for a run under a headline.
_BONUS = 2
# Boilerplate and link-only runs score only the words beyond the length of a typical notice, at a reduced weight.
_NOTICE_WORDS, _FURNITURE_WEIGHT = 25, 1 / 8


class Block(NamedTuple):
    element: int
    family: int
    is_links: bool
    words: int
    pages: int


def classify_blocks(
    blocks: Sequence[Block], parents: Sequence[int], hints: Sequence[int]
) -> list[int]:
    """Label each block as `KEPT` or with the reason it is dropped (`REPEATED` or `DECLARED`)."""
    tree = _ElementTree(parents, hints)
    runs = tree.main_runs(blocks)
    if not runs:
        return [REPEATED if block.pages > 1 else DECLARED for block in blocks]
    first_elements = [run[0].element for run in runs]
    median_pages = _median_page_count(runs[0])
    wrappers = {element for first in first_elements for element in tree.upwards(first)}
    wrappers |= {
        block.element
        for run in runs
        for block in run
        if hints[block.element] == hints[run[0].element]
    }
    in_body = tree.below({tree.body_around(first) for first in first_elements})
    scopes = {tree.scope_around(first) for first in first_elements}
    in_scope = tree.below(scopes)
    in_declared_scope = tree.below(scopes - {0})
    in_boilerplate = tree.below(
        tree.hinted(NAMED_FURNITURE, FURNITURE, COMMENTS) - wrappers
    )
    is_suspect, in_teaser = (
        tree.below(tree.hinted(hint) - wrappers) for hint in (SUSPECT, ARTICLE)
    )
    min_pages_by_family = {
        run[0].family: min(block.pages for block in run) for run in runs
    }

    def classify_block(block: Block) -> int:
        element = block.element
        is_article = tree.in_article[block.element]
        if not in_body[element]:
            max_pages = median_pages if hints[element] == HEADLINE else 1
        elif (
            hints[element] in (PROSE, HEADLINE)
            or is_article
            and block.family in min_pages_by_family
        ):
            # Articles are reposted, revised and quoted, so their prose may appear on any number of pages.
            max_pages = block.pages
        else:
            max_pages = min_pages_by_family.get(block.family, median_pages)
        if block.pages > max_pages:
            return REPEATED
        is_aside = (
            in_teaser[element] or is_suspect[element] and not in_declared_scope[element]
        )
        is_menu = block.is_links and not (
            is_article or all(other.is_links for other in runs[0]) and in_body[element]
        )
        is_outside = not in_scope[element] or is_aside and not in_body[element]
        return DECLARED if in_boilerplate[element] or is_menu or is_outside else KEPT

    labels = list(map(classify_block, blocks))
    # Without article markup the body has no explicit boundary, so trim edge blocks that are on more pages than it is.
    body_indices = [
        i
        for i, block in enumerate(blocks)
        if in_body[block.element] and labels[i] == KEPT
    ]
    non_article_indices = [
        i for i in body_indices if not tree.in_article[blocks[i].element]
    ]
    for scan_order in (non_article_indices, non_article_indices[::-1]):
        for i in takewhile(
            lambda i: blocks[i].pages > median_pages
            and hints[blocks[i].element] != HEADLINE,
            scan_order,
        ):
            labels[i] = REPEATED
    return labels


class _ElementTree:
    """A page's element tree, indexed so that parents precede their children."""

    def __init__(self, parents: Sequence[int], hints: Sequence[int]):
        self._parents, self._hints = parents, hints
        self.in_article = self.below(self.hinted(ARTICLE))

    def main_runs(self, blocks: Sequence[Block]) -> list[list[Block]]:
        """Return the top-scoring family (first on ties) and any others at least as rare with over half its score."""
        main_ancestors, article_ancestors = (
            self._around(self.hinted(hint)) for hint in (MAIN, ARTICLE)
        )
        in_comments = self.below(self.hinted(COMMENTS) - main_ancestors)
        boilerplate = (
            self.hinted(FURNITURE) | self.hinted(NAMED_FURNITURE) - article_ancestors
        )
        in_boilerplate = self.below(boilerplate - main_ancestors)
        headline_parents = {
            self._parents[headline] for headline in self.hinted(HEADLINE)
        }
        has_headline = self.below(
            {
                self._parents[parent] if self._hints[parent] == SUSPECT else parent
                for parent in headline_parents
            }
        )

        def score_run(run: list[Block]) -> float:
            element = run[0].element
            word_count = sum(block.words for block in run)
            weighted_words = sum(block.words / block.pages for block in run)
            if (
                in_boilerplate[element]
                or all(block.is_links for block in run)
                and not self.in_article[element]
            ):
                return (
                    weighted_words
                    * (1 - _NOTICE_WORDS / word_count)
                    * _FURNITURE_WEIGHT
                )
            return weighted_words * _BONUS ** (
                self.in_article[element] + has_headline[element]
            )

        families = defaultdict(list)
        for block in blocks:
            if not in_comments[block.element]:
                families[block.family, in_boilerplate[block.element]].append(block)
        ranked = sorted(
            ((score_run(run), run) for run in families.values()),
            key=lambda entry: -entry[0],
        )
        candidates = [run for score, run in ranked if score > max(ranked[0][0] / 2, 0)]
        page_counts = list(map(_median_page_count, candidates))
        return [
            run
            for run, page_count in zip(candidates, page_counts)
            if page_count <= page_counts[0]
        ]

    def body_around(self, element: int) -> int:
        """Return the outermost article containing the element, or the element's parent if there is none."""
        return (
            self.scope_around(element)
            if self.in_article[element]
            else self._parents[element]
        )

    def scope_around(self, element: int) -> int:
        """Return the outermost enclosing article, falling back to the outermost main element and then the root."""
        scope_hint = ARTICLE if self.in_article[element] else MAIN
        return min(
            (
                ancestor
                for ancestor in self.upwards(element)
                if self._hints[ancestor] == scope_hint
            ),
            default=0,
        )

    def hinted(self, *hints: int) -> set[int]:
        return {element for element, hint in enumerate(self._hints) if hint in hints}

    def below(self, elements: set[int]) -> list[bool]:
        """Return a mask of the given elements and their descendants."""
        mask = [False] * len(self._parents)
        for element in range(min(elements, default=len(mask)), len(mask)):
            mask[element] = element in elements or mask[self._parents[element]]
        return mask

    def upwards(self, element: int) -> Iterator[int]:
        while element:
            yield element
            element = self._parents[element]

    def _around(self, elements: set[int]) -> set[int]:
        ancestors = set()
        for element in elements:
            ancestors.update(
                takewhile(
                    lambda ancestor: ancestor not in ancestors, self.upwards(element)
                )
            )
        return ancestors


def _median_page_count(run: Sequence[Block]) -> int:
    """Return the median page count of a run's blocks, weighted by word count."""
    sorted_blocks = sorted(run, key=lambda block: block.pages)
    cumulative_words = list(accumulate(block.words for block in sorted_blocks))
    return next(
        block.pages
        for block, words in zip(sorted_blocks, cumulative_words)
        if 2 * words >= cumulative_words[-1]
    )
