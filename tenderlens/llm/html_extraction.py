"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Every node has one of three states: ``CONTENT`` for the article element and its descendants that contain main
text, ``FRAME`` for the article's ancestors, and ``BOILERPLATE`` for everything else. Parent-child potentials
propagate evidence, so context can cause a one-word paragraph to be kept or a long comment to be dropped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm import tree_model
from tenderlens.llm.batches import map_columns
from tenderlens.llm.page_features import NUM_EDGE_KINDS, NUM_FEATURES, extract_features
from tenderlens.llm.rows import select_documents
from tenderlens.llm.tree_model import Forest, TreeModel

BOILERPLATE, FRAME, CONTENT = STATES = range(3)
_PAGES_PER_BATCH = 50


def train_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> TreeModel:
    """Fit the model on ``(html, text)`` rows, where ``text`` holds the page's main text blocks, one per line.

    Rows with nulls are dropped, and at most ``max_pages`` rows are sampled by hash.
    """
    sample = (
        labelled_df.select("html", "text")
        .dropna()
        .orderBy(F.xxhash64("html", "text"))
        .limit(max_pages)
        .collect()
    )
    if not sample:
        raise ValueError("Training needs at least one labelled page")
    batches = []
    for start in range(0, len(sample), _PAGES_PER_BATCH):
        pages, main_texts = zip(*sample[start : start + _PAGES_PER_BATCH])
        forest, texts = extract_features(pages)
        batches.append((forest, _label_nodes(forest, texts, main_texts)))
    return tree_model.fit(batches, NUM_FEATURES, NUM_EDGE_KINDS, len(STATES))


def extract_main_text(
    pages_df: DataFrame,
    model: TreeModel,
    min_probability: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ``url`` and main ``text``: the blocks with content probability above ``min_probability``.

    Blocks are in document order, one per line, with character references decoded and whitespace collapsed.
    ``n_blocks`` counts all blocks, and ``confidence`` is the mean probability of their keep/drop decisions, which
    helps identify pages worth labelling. A null, empty or textless page yields empty text and a null confidence.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        forest, texts = extract_features(html_batch.to_pylist())
        content_probs = model.marginals(forest)[0][:, CONTENT]
        roots = forest.levels[0]
        is_block = forest.edge_kinds > 0
        is_content = content_probs > min_probability
        content_nodes = np.flatnonzero(is_block & is_content)
        nodes_by_page = np.split(
            content_nodes, np.searchsorted(content_nodes, roots[1:])
        )
        block_counts = np.add.reduceat(is_block, roots, dtype=np.int64)
        confidence_sums = np.add.reduceat(
            np.where(is_content, content_probs, 1 - content_probs) * is_block, roots
        )
        return [
            pa.array(
                [
                    "\n".join([texts[node] for node in nodes.tolist()])
                    for nodes in nodes_by_page
                ],
                pa.string(),
            ),
            pa.array(block_counts),
            pa.array(
                (confidence_sums / block_counts.clip(1)).round(6),
                mask=block_counts == 0,
            ),
        ]

    html_df = select_documents(pages_df, id_column, html_column, url=url_column)
    html_df = html_df.selectExpr(
        "doc_id AS page_id", "url", "make_valid_utf8(text) AS html"
    )
    return map_columns(
        html_df,
        ["html"],
        "text string, n_blocks long, confidence double",
        extract_batch,
    )


def _label_nodes(
    forest: Forest, texts: list[str | None], main_texts: tuple[str, ...]
) -> np.ndarray:
    """Derive each node's state label from the main text of its page."""
    main_lines = [
        {" ".join(line.split()) for line in text.split("\n")} for text in main_texts
    ]
    page_indices = (
        np.searchsorted(forest.levels[0], np.arange(len(texts)), side="right") - 1
    )
    match_counts = np.array(
        [text in main_lines[page] for text, page in zip(texts, page_indices)], np.int64
    )
    height = np.zeros_like(match_counts)
    for nodes in reversed(forest.levels[1:]):
        np.add.at(match_counts, forest.parents[nodes], match_counts[nodes])
        np.maximum.at(
            height,
            forest.parents[nodes],
            (height[nodes] + 1) * (match_counts[nodes] > 0),
        )
    # The article is the deepest node that contains all main text and is not just a single block's own element.
    has_all_text = (match_counts == match_counts[forest.levels[0]][page_indices]) & (
        (height > 1) | (match_counts > 1)
    )
    has_all_text[forest.levels[0]] = False
    states = np.where(match_counts > 0, CONTENT, BOILERPLATE)
    states[forest.parents[has_all_text]] = FRAME
    return states
