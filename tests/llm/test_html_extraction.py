import html
import re
from itertools import product

import numpy as np
import pytest

from tenderlens.llm import html_extraction, html_tree, queries
from tenderlens.llm.example_pages import draw_page, generate_example_pages
from tenderlens.llm.tree_model import Forest, TreeModel
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, read_table_rows, table

COLUMNS = ("page_id", "url", "html")
A, B, C, NOISE = (generate_text(seed, 45) for seed in range(4))
NAV_LINKS = "<a href=/a>Home</a> <a href=/b>World</a> <a href=/c>Sport</a>"
# Handwritten pages with custom layouts, mapped to their expected main text blocks.
EXTRACTION_CASES = {
    f"<header><h1>Site</h1><nav>{NAV_LINKS}</nav></header><main><article><h1>Title</h1><p>{A}<aside>{NOISE}</aside><p>Yes."
    "<ul><li>one<li>two</ul></article>"
    f"<section id=comments><article><p>{NOISE} {NOISE} {NOISE}</article></section></main>"
    f"<footer><p>{NOISE}</footer>": ["Title", A, "Yes.", "one", "two"],
    f"<div id=topNav>{NAV_LINKS}</div><div class=cookieBar>We use cookies. {NOISE}</div><div class=postBody><h2>Title</h2>"
    f"<p>{A}</p><div class='ad-unit'>{NOISE}</div><p>{B} <a href=/x>source</a></p><p>All rights reserved.</p></div>"
    f"<div class=user-comments><div><p>{NOISE}</p></div></div><div id=pageFooter>{NOISE}</div>": [
        "Title",
        A,
        f"{B} source",
        "All rights reserved.",
    ],
    f"<table><tr><td>{NAV_LINKS}<td><h1>Title</h1><p>{A}<p>{B}<p>{C}</table><div>© 2001 Somebody</div>": [
        "Title",
        A,
        B,
        C,
    ],
    f"<form id=all><div class=menu>{NAV_LINKS}</div><div><h1>Title</h1>{A}<br><br>{B}</div><input></form>": [
        "Title",
        A,
        B,
    ],
    f"<article><h1>Title</h1><p>{A}</p><form><p>Join us</p><input></form>"
    f"<div hidden>{NOISE}</div></article>": ["Title", A],
    f"<nav><ul><li><a href=/a>Home<li><a href=/b>World</ul></nav><article><h1>Title</h1><p>{A}": [
        "Title",
        A,
    ],
    f"<article><h1>Title</h1><p>{A}</p><ins class=adsbygoogle>{NOISE}</ins><p><span class=top>Yes</span>, {B}</p>"
    "<button>Print</button></article>": ["Title", A, f"Yes, {B}"],
    f"<article><h1>Title</h1><p>{A}<section><h2>Kommentare (2)</h2><article><p>{NOISE}</article>"
    f"<article><p>{C}</article></section></article>": ["Title", A],
    f"<nav>{NAV_LINKS}</nav><div class='post tag-ads comments-open'><h1>Title</h1><p>Short.</div>": [
        "Title",
        "Short.",
    ],
    f"<p>{A}</p><p>{B}</p>": [A, B],
    "<html><body><p>Only this.</p></body></html>": ["Only this."],
    "plain text": ["plain text"],
    f"<nav>{NAV_LINKS}</nav><div class=ad>{NOISE}</div><article></article><footer>{NOISE}</footer>": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return html_extraction.train_extractor(generate_example_pages(spark))


def extract_texts(spark, model, pages):
    pages_df = table(spark, [(i, None, page) for i, page in enumerate(pages)], COLUMNS)
    return [
        row.text
        for row in html_extraction.extract_main_text(pages_df, model)
        .orderBy("page_id")
        .collect()
    ]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    edge_types = np.array([0, 0, 1, 1, 1, 0, 1])
    levels = [np.array(nodes) for nodes in ([0, 5], [1, 4, 6], [2, 3])]
    model = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(2, 3, 3)))
    expected = np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_scores = model.edge_weights[edge_types, states[parents], states][
            [1, 2, 3, 4, 6]
        ]
        expected[range(7), states] += np.exp(
            model.node_weights[range(7), states].sum() + edge_scores.sum()
        )
    marginals, _ = model.marginals(
        Forest(parents, levels, np.arange(7)[:, None], edge_types)
    )
    assert marginals == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a <b>b</b>c\n\t d<p>e &amp;lt; &#233;&euro;", ["a bc d", "e &lt; é€"]),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT ><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<div title='a > b'>1 < 2</span></div></div>3<br>4<div class=\"cut",
            ["1 < 2", "3", "4"],
        ),
        ("<svg/>a<video>b<script>never ended<p>c", ["ab"]),
        ("\ufeff<!DOCTYPE html><p>a", ["a"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000};",
            ["\ufffdA\ufffd"],
            id="long references",
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [
        node[3] for node in html_tree.parse(page)[0] if node[2] == html_tree.TEXT
    ] == blocks


def test_inline_element_becomes_node_only_when_wrapping_entire_block():
    page = "<div> <span id=a>x</span> </div><div><span id=b>x</span>y</div><div><span id=c></span>x<p><span id=d>x"
    assert [node[3] for node in html_tree.parse(page)[0] if node[2] == "span"] == [
        " id=a"
    ]


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    assert [
        text.splitlines() for text in extract_texts(spark, model, EXTRACTION_CASES)
    ] == list(EXTRACTION_CASES.values())


def test_precision_and_recall_on_held_out_pages(spark, model):
    pages, expected_texts = zip(*map(draw_page, range(10_000, 10_400)))
    actual_texts = extract_texts(spark, model, pages)
    pairs = [
        (set(actual.splitlines()), set(expected.splitlines()))
        for actual, expected in zip(actual_texts, expected_texts)
    ]
    true_positives = sum(len(actual & expected) for actual, expected in pairs)
    assert true_positives / sum(len(actual) for actual, _ in pairs) > 0.98
    assert true_positives / sum(len(expected) for _, expected in pairs) > 0.98


def test_handles_edge_case_long_and_deeply_nested_pages(spark, model):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p> </p>"),
        *[(3, "u", f"<article><p>{A}")] * 2,
    ]
    rows += [
        (4, "u", "<article>" + f"<p>{A}" * 10_000),
        (5, "u", "<div>" * 3000 + f"<article><p>{A}"),
    ]
    result_df = html_extraction.extract_main_text(table(spark, rows, COLUMNS), model)
    expected_texts = ["", "", "", A, A, "\n".join([A] * 10_000), A]
    assert_rows(
        result_df.select("page_id", "url", "text"),
        [(*row[:2], text) for row, text in zip(rows, expected_texts)],
    )
    assert html_extraction.extract_main_text(table(spark, [], COLUMNS), model).isEmpty()


def test_page_main_texts_query_returns_exact_article_text(spark, tables):
    expected = []
    for page_id, url, page in read_table_rows(tables, "pages", COLUMNS):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_main_texts(spark, tables).drop("confidence"), expected)
