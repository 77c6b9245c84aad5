"""Features for classifying DOM nodes, vectorized over a batch of pages."""

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tickloom.llm.arrays import sizes_to_offsets, segment_ids
from tickloom.llm.dom import HEADING_TAGS, TEXT_TAG, Node, Page

# Tags grouped by their role in a page.
_TAGS_BY_CATEGORY = {
    "text": {TEXT_TAG},
    "paragraph": {"p"},
    "headline": {"h1"},
    "heading": HEADING_TAGS - {"h1"},
    "list": {"ul", "ol", "dl", "li", "dt", "dd"},
    "table": {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"},
    "quotation": {"blockquote", "pre", "figure", "figcaption"},
    "article": {"article"},
    "main": {"main"},
    "header": {"header"},
    "margin": {"nav", "aside", "footer", "menu", "dialog", "address"},
    "form": {"form", "fieldset"},
    "whole": {"#page", "html", "body"},
}
_CATEGORY_BY_TAG = {
    tag: index for index, tags in enumerate(_TAGS_BY_CATEGORY.values()) for tag in tags
}

# Common keywords in class names, ids and roles, grouped by the type of element they indicate.
NAME_WORDS = {
    "content": "article blog body content entry main news post prose story text",
    "header": "brand branding header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adv advert advertisement advertising banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion feedback replies reply respond responses thread",
    "byline": "author byline dateline meta share sharing social tags",
}
_NAME_BITS = {
    word: 1 << bit
    for bit, words in enumerate(NAME_WORDS.values())
    for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keywords that also match as a prefix or suffix, as in "commentlist" or "subnav".
_STEMS = (
    "advert|banner|comment|content|cookie|footer|menu|nav|promo|sidebar|sponsor|widget"
)
_STEM = re.compile(rf"\A(?:{_STEMS})|(?:{_STEMS})\Z")


class Forest:
    """The nodes of a batch of pages, indexed in preorder so each subtree is a contiguous range."""

    def __init__(self, pages: Sequence[Page]) -> None:
        self.nodes = [node for page in pages for node in page.nodes]
        self.bounds = sizes_to_offsets(np.array([len(page.nodes) for page in pages]))
        self.number, self.page = np.arange(len(self.nodes)), segment_ids(self.bounds)
        self.root = self.bounds[self.page]
        self.parent = self.root + self._each("parent")
        self.end = self.number + self._each("size")
        self._title_share = np.array(
            [_title_share(n, page) for page in pages for n in page.nodes]
        )

        categories = np.array(
            [_CATEGORY_BY_TAG.get(node.tag, -1) for node in self.nodes]
        )
        self.is_a = {
            category: categories == index
            for index, category in enumerate(_TAGS_BY_CATEGORY)
        }
        bitmasks = np.array(
            [
                _encode_name_bitmask(node.names) if node.names else 0
                for node in self.nodes
            ]
        )
        self.named = {
            group: bitmasks >> bit & 1 == 1 for bit, group in enumerate(NAME_WORDS)
        }
        self.own_chars = np.array([len(node.text) for node in self.nodes])
        self.chars = self.within(self.own_chars)
        # Generic wrappers around a single element add no information, however deeply nested.
        first_child = np.minimum(self.number + 1, len(self.nodes) - 1)
        has_one_child = self.end[first_child] == self.end
        self.is_shell = (
            (categories < 0) & has_one_child & ~self.is_a["text"][first_child]
        )
        self._is_box = (categories < 0) & ~self.is_shell
        self._content = self.is_a["article"] | self.is_a["main"] | self.named["content"]
        self._clutter = self._declared_clutter()
        self.fenced = self.above(self._clutter) > 0

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
        features = [
            *self._markup(),
            *self._density(),
            *self._siblings(),
            *self._position(),
        ]
        return np.array(features, np.float32)

    def _each(self, field: str) -> np.ndarray:
        return np.array([getattr(node, field) for node in self.nodes])

    def _declared_clutter(self) -> np.ndarray:
        """Flag elements whose markup indicates boilerplate, excluding page-level wrappers."""
        is_a = self.is_a
        named = self.named
        is_content = self._content
        has_heading = self.within(is_a["headline"] | is_a["heading"]) > 0
        is_titled_content = is_content & (self.within(self._title_share > 0.5) > 0)
        is_article_header = has_heading & (
            (self.above(is_content)[self.parent] > 0) | is_titled_content
        )
        is_site_header = (is_a["header"] | named["header"]) & ~is_article_header
        keyword_masks = [
            mask for group, mask in named.items() if group not in ("content", "header")
        ]
        text_ratio = _safe_ratio(self.chars, self.chars[self.root])
        has_main_content = self.within(is_a["headline"] | is_a["main"]) > 0
        min_text_ratio = np.select([is_site_header, is_content], [0.9, 0.0], 0.3)
        is_page_wrapper = is_a["whole"] | (
            has_main_content & (text_ratio > min_text_ratio)
        )
        return (
            np.any(
                [is_a["margin"], is_a["form"], is_site_header, *keyword_masks], axis=0
            )
            & ~is_page_wrapper
        )

    def _markup(self) -> list[np.ndarray]:
        """Compute tag and attribute token features for each node, its ancestors and its page."""
        content_masks = self.is_a["article"], self.is_a["main"], self.named["content"]
        tag_masks = [mask for category, mask in self.is_a.items() if category != "form"]
        # These signals are uninformative on page-level wrappers, e.g. class="has-sidebar".
        boilerplate_masks = [
            mask & self._clutter for mask in (self.is_a["form"], *self.named.values())
        ]
        masks = [*tag_masks, self.named["content"], *boilerplate_masks]
        return [
            *masks,
            *map(self.above, masks),
            *(self.within(mask & ~self.fenced)[self.root] for mask in content_masks),
            self._title_share[self.end - 1],
            self.fenced,
            _safe_ratio(self.within(self.own_chars * self.fenced), self.chars),
        ]

    def _density(self) -> list[np.ndarray]:
        """Compute subtree text statistics for each node, its parent and its grandparent."""
        n_runs = self.within(self.is_a["text"])
        subtree_features = [
            self.chars,
            _safe_ratio(self.chars, n_runs),
            _safe_ratio(self.chars, self.within(~self.is_shell)),
            _safe_ratio(self.within(self._each("link_chars")), self.chars),
            _safe_ratio(self.within(self.is_a["text"] & (self.own_chars < 40)), n_runs),
            self.within(self._each("n_controls")),
            self.within(np.array(["©" in node.text for node in self.nodes])),
        ]
        ancestor_indices = self.number, self.parent, self.parent[self.parent]
        return [
            values[indices]
            for indices in ancestor_indices
            for values in subtree_features
        ]

    def _siblings(self) -> list[np.ndarray]:
        """Compute features comparing each node and its parent with their siblings."""
        signatures = pd.factorize(
            np.array([f"{n.tag} {n.names}" for n in self.nodes], object)
        )[0]
        group_ids = pd.factorize(self.parent * len(signatures) + signatures)[0]
        n_siblings = np.bincount(self.parent)[self.parent]
        group_sizes = np.bincount(group_ids)[group_ids]
        features = [
            n_siblings,
            group_sizes,
            _safe_ratio(
                np.bincount(self.parent, self.is_a["paragraph"])[self.parent],
                n_siblings,
            ),
            _safe_ratio(self.chars, self.chars[self.parent]),
            _safe_ratio(
                np.bincount(group_ids, self.chars)[group_ids], self.chars[self.parent]
            ),
            _safe_ratio(self.number - self.parent, self.end[self.parent] - self.parent),
        ]
        # Comments and teasers appear as siblings with the same markup and several text runs each.
        is_repeated_item = (
            (group_sizes > 1)
            & (self.within(self.is_a["text"]) > 1)
            & ~self.is_a["table"]
        )
        return [
            *features,
            *(values[self.parent] for values in features),
            self.above(is_repeated_item),
        ]

    def _position(self) -> list[np.ndarray]:
        """Compute each node's depth and its position relative to the headline and main body."""
        is_a = self.is_a
        depth = self.above(~self.is_shell)
        in_heading = self.above(is_a["headline"] | is_a["heading"]) > 0
        prose_chars = (self.own_chars - self._each("link_chars")) * ~(
            self.fenced | in_heading
        )
        subtree_prose = self.within(prose_chars)
        prose_offsets = sizes_to_offsets(prose_chars)
        headline = self._best_of_page(self._headline_merit())
        lead_paragraph = self._best_of_page(
            (prose_chars >= 60) & (self.number > headline)
        )
        grandchild_prose = np.bincount(
            self.parent[self.parent], prose_chars, len(prose_chars)
        )
        main_body = self._best_of_page(
            grandchild_prose
            + 0.9 * np.bincount(self.parent, prose_chars, len(prose_chars))
        )

        features = [depth, _safe_ratio(subtree_prose, subtree_prose[self.root])]
        container_depth = self.above(self._is_box)
        # The more boilerplate a page marks up, the likelier other nodes near the article are content.
        n_boilerplate = self.within(self._clutter & ~is_a["form"])[self.root]
        features.append(n_boilerplate)
        for landmark in (headline, lead_paragraph, main_body):
            contains_landmark = (self.number <= landmark) & (landmark < self.end)
            shared_depth = self.above(contains_landmark)
            content_depth_gap = self.above(self._content)[landmark] - self.above(
                self._content & contains_landmark
            )
            in_same_article = (content_depth_gap == 0) & (
                self.within(is_a["text"] & ~self.fenced) > 0
            )
            features += [
                content_depth_gap,
                in_same_article * n_boilerplate,
                in_same_article * self.above(is_a["article"] & contains_landmark),
                in_same_article * self.above(self._content & contains_landmark),
                depth[landmark] - shared_depth,
                depth - shared_depth,
                container_depth - container_depth[landmark],
                prose_offsets[self.number] - prose_offsets[landmark],
                np.sign(self.number - landmark),
            ]
        return features

    def _headline_merit(self) -> np.ndarray:
        """Score each node as a headline candidate, using its markup and its last text run."""
        is_a, last_run = self.is_a, self.end - 1
        title_overlap = self._title_share[last_run]
        has_no_links = self._each("link_chars")[last_run] == 0
        matches_title = (self.number == self.parent[last_run]) & (title_overlap > 0.5)
        markup_scores = 3 * ~self.fenced + 2 * is_a["headline"] + has_no_links
        scores = 1 + markup_scores + np.ceil(title_overlap) + title_overlap
        return scores * (is_a["headline"] | is_a["heading"] | matches_title)

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of its page's top-scoring node, or the first if tied."""
        return np.lexsort((-scores.astype(float), self.page))[self.root]


def _title_share(node: Node, page: Page) -> float:
    return (
        len(node.text) / len(page.title)
        if node.text and node.text in page.title
        else 0.0
    )


def _encode_name_bitmask(names: str) -> int:
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    stems = [
        stem for word in words if word not in _NAME_BITS for stem in _STEM.findall(word)
    ]
    return sum({_NAME_BITS.get(word, 0) for word in words + stems})


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
