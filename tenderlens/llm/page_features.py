"""Per-node markup, text and position features for the content extraction model.

The keyword lists only define features. Their weights are learned from labelled pages.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np

from tenderlens.llm.batches import find_run_starts, mix64
from tenderlens.llm.html_tree import TEXT, parse
from tenderlens.llm.tree_model import Forest

NUM_FEATURES = 1 << 16
NUM_EDGE_KINDS = 2

# Tags with the same role share a group; unlisted tags are treated as "div".
_TAG_GROUPS = [
    TEXT,
    "div center",
    "body",
    "p",
    "h1",
    "h2 h3 h4 h5 h6 hgroup summary",
    "ul ol dl",
    "li dt dd",
    "table tr",
    "td th caption",
    "blockquote pre figure figcaption details",
    "section",
    "article",
    "main",
    "header",
    "nav menu aside footer dialog search address",
    "form fieldset legend",
]
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}

# Keywords in an element's class, id or role, by boilerplate category. The first matching category is used.
_HINTS = {
    "hidden": "hidden|offscreen",
    "comments": r"comments?\w{0,5}|disqus|repl(y|ies)|respond|responses|discussion|thread|reactions|feedback",
    "advert": r"ads?|ad(box|slot|unit|sense|sbygoogle)|advert\w*|sponsor\w*|promo\w*|banner|affiliate",
    "notice": r"cookie\w*|consent|gdpr|notice|notification|alert|popup|modal|overlay|dialog|disclaimer|paywall",
    "form": "newsletter|subscri(be|ption)|signup|login|search|form",
    "menu": r"\w{0,6}(nav|menu)\w{0,7}|(bread)?crumbs?|pagination|pager|toolbar|skip|links|toc",
    "links": "shar(e|ing)|social|related|recommend(ed|ations)|popular|trending|tags|teasers?|more",
    "sidebar": r"side(bar|box|col)?|aside|widgets?|rail|complementary|secondary",
    "footer": r"\w{0,6}footer|foot|contentinfo|copyright|colophon|legal|bottom",
    "header": r"\w{0,6}header|head|masthead|top|topbar|logo|brand(ing)?",
}
_HINT_PATTERNS = [re.compile(rf"\b({keywords})\b") for keywords in _HINTS.values()]
_CONTENT_HINT = re.compile(
    r"\b(article\w*|\w{0,6}content|post|entry|story|main|text|body|prose|blog)\b"
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?:^|[\s"'])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
# Modifier classes, which describe an element's state or topic rather than its role.
_MODIFIER = re.compile(
    r"(?<![\w-])((has|no|with|category|tag)-[\w-]+|\w++-(open|closed|enabled|disabled)\b)"
)
_NAME_SEPARATOR = re.compile(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+")
# Phrases typical of notices, adverts, footers and comments. Only matched against short blocks.
_BOILERPLATE_CUE = re.compile(
    "©|cookie|rights reserved|privacy|terms of|advertis|sponsored|subscribe|newsletter|sign (up|in)|log ?in|"
    "comments?\\b|reply|says:|wrote:|share (this|on)|follow us|read more|powered by"
)
_MAX_CUE_BLOCK_LENGTH = 200
# Whole-block captions for reader comments, adverts or related articles, in English, German, French and Spanish.
_CAPTION = re.compile(
    r"(\d+ |reader |leave a )?(comments?|repl(y|ies)|kommentare?|commentaires?|comentarios?|advertisement|sponsored|"
    r"anzeige|werbung|publicité|publicidad|related (posts|articles|stories))[ :(\d)]*",
    re.IGNORECASE,
)


def extract_features(pages: Sequence[str]) -> tuple[Forest, list[str | None]]:
    """Return the concatenated page trees with their features, and each node's text (None for elements)."""
    parsed = [parse(html) for html in pages]
    node_counts = [len(nodes) for nodes, _ in parsed]
    roots = np.cumsum([0, *node_counts[:-1]])
    local_parents, depths, tags, details, link_chars = zip(
        *(node for nodes, _ in parsed for node in nodes)
    )
    root = roots.repeat(node_counts)
    position = np.arange(len(tags))
    parents = root + local_parents
    depth_order = np.argsort(depths, kind="stable")
    levels = np.split(depth_order, find_run_starts(np.array(depths)[depth_order])[1:])

    def sum_subtree(
        values: np.ndarray, propagate: np.ndarray | None = None
    ) -> np.ndarray:
        totals = values.astype(np.int64)
        for nodes in reversed(levels[1:]):
            np.add.at(
                totals,
                parents[nodes],
                (
                    totals[nodes]
                    if propagate is None
                    else totals[nodes] * propagate[nodes]
                ),
            )
        return totals

    def has_ancestor(mask: np.ndarray) -> np.ndarray:
        is_descendant = np.zeros(len(mask), bool)
        for nodes in levels[1:]:
            is_descendant[nodes] = is_descendant[parents[nodes]] | mask[parents[nodes]]
        return is_descendant

    def reduce_per_page(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reduction.reduceat(values, roots).repeat(node_counts)

    def normalize_and_bin(values: np.ndarray) -> np.ndarray:
        return np.digitize(
            values / reduce_per_page(np.maximum, values).clip(1),
            [0.001, 0.05, 0.2, 0.5, 0.9, 1],
        )

    texts = [detail if tag == TEXT else None for tag, detail in zip(tags, details)]
    tag_group = np.array([_TAG_TO_GROUP.get(tag, _TAG_TO_GROUP["div"]) for tag in tags])
    is_text = tag_group == _TAG_TO_GROUP[TEXT]
    # Treat a custom element's tag name as an id, since it is equally informative.
    attributes = [
        "" if tag == TEXT else f"id={tag} " * ("-" in tag) + detail
        for tag, detail in zip(tags, details)
    ]
    hint, content_hint = _map_distinct(_extract_hints, attributes).T
    node_chars = np.array([len(text or "") for text in texts])
    node_has_cue = np.array(
        [
            bool(
                text
                and len(text) <= _MAX_CUE_BLOCK_LENGTH
                and _BOILERPLATE_CUE.search(text.lower())
            )
            for text in texts
        ]
    )
    node_has_control = np.isin(
        position,
        [offset + i for offset, (_, controls) in zip(roots, parsed) for i in controls],
    )

    char_count = sum_subtree(node_chars)
    block_count = sum_subtree(is_text)
    non_link_chars = node_chars - link_chars
    size_bin = np.digitize(char_count, [1, 20, 60, 200, 600])
    block_count_bin = np.digitize(block_count, [2, 3, 6])
    link_density_bin = np.digitize(
        sum_subtree(np.array(link_chars)) / char_count.clip(1), [0.001, 0.25, 0.5, 0.8]
    )
    cue_density_bin = np.digitize(
        sum_subtree(node_has_cue) / block_count.clip(1), [0.001, 0.25, 0.6]
    )
    has_controls = sum_subtree(node_has_control) > 0
    is_flagged = (hint > 0) | (tag_group >= _TAG_TO_GROUP["header"])
    in_flagged = has_ancestor(is_flagged)
    is_article = (
        (tag_group == _TAG_TO_GROUP["article"])
        | (tag_group == _TAG_TO_GROUP["main"])
        | (content_hint > 0)
    )
    in_article = np.where(
        has_ancestor(tag_group == _TAG_TO_GROUP["article"]), 2, has_ancestor(is_article)
    )
    article_count = sum_subtree(is_article & ~is_flagged)
    article_relation = np.select([article_count > 0, article_count[root] > 0], [2, 1])

    # Prose is a subtree's non-link text, excluding descendants flagged as likely boilerplate. A node's
    # paragraph text is the text directly under it or under its children.
    prose_chars = sum_subtree(non_link_chars, ~is_flagged)
    direct_chars = np.bincount(parents, non_link_chars, len(tags))
    paragraph_bin = normalize_and_bin(
        direct_chars * (tag_group != _TAG_TO_GROUP["p"])
        + np.bincount(parents, direct_chars * ~is_flagged, len(tags))
    )
    in_top_container = has_ancestor((paragraph_bin == paragraph_bin.max()) & ~is_text)

    is_headline = (
        (tag_group == _TAG_TO_GROUP["h1"])
        & (link_density_bin < 3)
        & (~in_flagged | (in_article > 0))
    )
    headline_pos = reduce_per_page(
        np.minimum, np.where(is_headline, position, len(tags))
    )
    has_headline = sum_subtree(position == headline_pos) > 0
    headline_relation = np.select(
        [headline_pos == len(tags), has_headline, position < headline_pos], [1, 2, 3]
    )
    in_boilerplate = has_ancestor(is_flagged & ~has_headline & (article_count == 0))
    linked_heading_bin = np.digitize(
        sum_subtree((tag_group == _TAG_TO_GROUP["h2"]) & (link_density_bin > 2))
        / block_count.clip(1),
        [0.001, 0.25],
    )
    is_headline_sibling = parents == np.append(parents, -1)[headline_pos]
    is_caption = np.array([bool(text and _CAPTION.fullmatch(text)) for text in texts])
    first_block = np.minimum.accumulate(
        np.where(is_text, position, position[-1])[::-1]
    )[::-1]
    has_caption = (
        is_caption[first_block] & (block_count > 0) & ~has_headline & (position != root)
    )

    templates = [
        (tag_group,),
        (tag_group, in_article),
        (tag_group, tag_group[parents]),
        (tag_group, link_density_bin),
        (tag_group, block_count_bin, hint > 0),
        (tag_group, headline_relation, is_headline_sibling),
        (hint,),
        (hint, content_hint, in_article),
        (hint, has_headline, article_relation),
        (is_flagged, has_headline, paragraph_bin),
        (is_text, link_density_bin, size_bin),
        (is_text, link_density_bin, block_count_bin),
        (is_text, cue_density_bin, in_article, tag_group == _TAG_TO_GROUP["p"]),
        (is_text, normalize_and_bin(prose_chars), in_flagged),
        (is_text, paragraph_bin, in_top_container),
        (is_text, headline_relation, article_relation, in_article),
        (is_text, in_boilerplate),
        (has_controls, size_bin, has_headline),
        (linked_heading_bin, has_headline),
        (has_caption, has_ancestor(has_caption), block_count > 1),
    ]
    # Feature hashing: pack the template ID and its values into five bits each, then hash to a weight row.
    codes = [
        template_id + sum(value << 5 * i for i, value in enumerate(values, 1))
        for template_id, values in enumerate(templates)
    ]
    features = (mix64(np.column_stack(codes).astype(np.uint64)) % NUM_FEATURES).astype(
        np.int32
    )
    return Forest(parents, levels, features, is_text.astype(np.int8)), texts


def _extract_hints(attributes: str) -> tuple[int, int]:
    """Return the 1-based index of the first matching ``_HINTS`` group (0 if none) and whether a content hint matches."""
    names = _NAME_SEPARATOR.sub(
        " ", _MODIFIER.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
    ).lower()
    if _HIDDEN_ATTRIBUTE.search(attributes):
        names += " hidden"
    group = next(
        (
            index
            for index, pattern in enumerate(_HINT_PATTERNS, 1)
            if pattern.search(names)
        ),
        0,
    )
    return group, bool(_CONTENT_HINT.search(names))


def _map_distinct(func: Callable, values: list[str]) -> np.ndarray:
    value_to_index = {value: index for index, value in enumerate(set(values))}
    return np.array([func(value) for value in value_to_index])[
        [value_to_index[value] for value in values]
    ]
