"""Tests for main-content extraction on hand-written synthetic pages not seen during training."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from tablecast.llm.extraction import ExtractionModel
from tablecast.llm.extraction.dom import DomForest
from tablecast.llm.extraction.model import select_content_nodes
from tablecast.llm.extraction.trees import TreeEnsemble
from tablecast.llm.queries import page_texts, read_table
from tests.helpers import make_df
from tests.llm.corpus import generate_words

ONE, TWO, THREE, OTHER = (" ".join(generate_words(seed, 45)) for seed in range(4))
LINKS = "<ul>" + "<li><a href='/x'>Section name</a>" * 5 + "</ul>"
ARTICLE = f"<h1>The headline</h1><p>{ONE}</p><p>{TWO}</p><h2>More</h2><p>{THREE}</p><p>End.</p>"
ARTICLE_TEXT = f"The headline {ONE} {TWO} More {THREE} End."
COMMENT = f"<div><div><a href='/u'>Reader</a> wrote</div><p>{OTHER}</p><a href='#'>Reply</a></div>"

LAYOUTS = {
    "landmarks": f"""
        <header><h1><a href="/">Site</a></h1><p>A tagline</p></header><nav>{LINKS}</nav>
        <main><article>{ARTICLE}</article><section id="comments">{COMMENT * 9}</section></main>
        <aside><p>{OTHER}</p><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "class names": f"""
        <div id="cookieBanner">{OTHER}<button>OK</button></div><div class="top-nav">{LINKS}</div>
        <div class="layout has-sidebar"><div class="post-body">{ARTICLE}</div>
        <div class="sidebar"><h3>About</h3><p>{OTHER}</p></div></div>
        <div id="foot">{OTHER}</div>""",
    "no hints": f"""
        <div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>Responses</h3>{COMMENT * 4}</div></div>
        <div>Imprint <a href="/a">Terms</a> <a href="/b">Privacy</a></div>""",
    "furniture within the article": f"""
        <article><h1>The headline</h1><p>{ONE}</p><div class="ad-slot">{OTHER}</div><p>{TWO}</p>
        <aside><p>{OTHER}</p></aside><h2>More</h2><p class="sponsored">{OTHER}</p><p>{THREE}</p>
        <form><p>Get our newsletter</p><input></form><p>End.</p><p hidden>{OTHER}</p>
        <footer>Filed under things</footer><div class="comments"><p>{OTHER}</p></div></article>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}</table><div class='copyright'>{OTHER}</div>",
    "form around the page": f"<form><nav>{LINKS}</nav><div id='content'>{ARTICLE}</div></form>",
    "bare": ARTICLE,
}

# Articles with no boilerplate, so all of their text should be extracted.
SECTION = f"<section><h2>A part</h2><p>{TWO}</p></section>"
WHOLE_ARTICLES = [
    f"<article><h1>Title</h1><p>{ONE}</p>{SECTION * 2}</article>",
    f"<article><p>{ONE}</p>{SECTION}<p>{THREE}</p></article>",
    f"<article><h1>Title</h1><p>{ONE}</p><section><p>{TWO}</p></section><p>{THREE}</p></article>",
    f"<article><h1>Title</h1><p>{ONE}<p><a href='/r'>The report says so too.</a><p>{TWO}</article>",
    f"<article><h1>One</h1><p>{ONE}</p></article><article><h1>Two</h1><p>{TWO}</p></article>",
    f"<main><h1>Title</h1>{SECTION}<section><h2>Outer</h2><p>{ONE}</p>{SECTION}</section></main>",
    f"<article><h1>Title</h1><p>{ONE}</p><dl><dt>Term<dd>{TWO}</dl><pre>x = 1</pre></article>",
]


@pytest.fixture(scope="module")
def model(spark, small_data):
    return ExtractionModel.fit(read_table(spark, small_data, "pages"))


def run_extraction(spark, model, pages):
    pages_df = make_df(spark, "html string", *zip(pages)).coalesce(1)
    return [row[0] for row in pages_df.select(model.extract("html")).collect()]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(spark, model, layout):
    assert run_extraction(spark, model, [LAYOUTS[layout]]) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    "page", ["{}", f"<nav>{LINKS}</nav>{{}}<footer><p>{OTHER}</p></footer>"]
)
def test_preserves_all_article_text(spark, model, page):
    expected = [
        " ".join(re.sub("<[^>]*>", " ", article).split()) for article in WHOLE_ARTICLES
    ]
    actual = run_extraction(spark, model, map(page.format, WHOLE_ARTICLES))
    assert [i for i, text in enumerate(actual) if text != expected[i]] == []


def test_page_texts_returns_text_and_length_for_every_page(spark, small_data):
    rows = page_texts(spark, small_data).collect()
    assert len(rows) == read_table(spark, small_data, "pages").count()
    assert all(row.n_chars == len(row.text) > 0 for row in rows)


def test_extracts_articles_from_unseen_sample_pages(spark, model, medium_data):
    pages_df = read_table(spark, medium_data, "pages")
    for page, text in pages_df.select("html", model.extract("html")).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        assert text == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_handles_edge_case_pages(spark, model):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>Imprint</footer>": "",
        ONE: ONE,
        "<div>" * 20_000 + f"<article>{ARTICLE}": ARTICLE_TEXT,
        "<article>" + f"<p>{ONE}" * 10_000: " ".join([ONE] * 10_000),
    }
    assert run_extraction(spark, model, expected_by_page) == list(
        expected_by_page.values()
    )
    assert make_df(spark, "html string").select(model.extract("html")).collect() == []


def test_fit_on_empty_table_returns_usable_model(spark):
    model = ExtractionModel.fit(
        make_df(spark, "html string"), composed_pages=200, n_trees=3
    )
    assert run_extraction(spark, model, [LAYOUTS["bare"]]) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a<b>b</B> &amp;lt; &#233;&nbsp;\n c<br>d<p>e", ["ab &lt; é c d", "e"]),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<div title=\"a > b\" data-x='<'>1 < 2</div></span></div>tail<p",
            ["1 < 2", "tail"],
        ),
        ("<div>a<ul><li>b<li>c<ol><li>d</ol></ul>e</div>", ["a", "b", "c", "d", "e"]),
        (
            "<p>a<svg/>b<select><option>x</select><span style='display: none'>y</span>c",
            ["abc"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ('<p>un<span class="search-hit">believ</span>able', ["unbelievable"]),
        ('<p>a</p><span class="ad">b</span><p>c', ["a", "b", "c"]),
        (
            '<p>a<b hidden>x<b>y</b>z</b>b<strong style="display:none">ADVERT</strong>',
            ["ab"],
        ),
    ],
)
def test_parser_tolerates_malformed_html(page, blocks):
    assert [text for text in DomForest.parse([page]).texts if text] == blocks


def test_selected_nodes_include_their_ancestors():
    forest = DomForest.parse(["<div><p>a<p>b</div><div><p>c<p>d</div>"])
    log_odds = np.array([0.0, -1, 3, -2, -5, 1, 1])
    assert np.flatnonzero(select_content_nodes(forest, log_odds)).tolist() == [0, 1, 2]


def test_node_selection_matches_brute_force_optimum():
    forest = DomForest.parse(["<div><p>a<div><p>b<p>c</div></div><ul><li>d<li>e</ul>"])
    masks = np.array(list(product([False, True], repeat=len(forest))))
    valid_masks = masks[(masks <= masks[:, forest.parents]).all(axis=1)]
    for log_odds in (
        np.random.default_rng(1).integers(-3, 4, (200, len(forest))).astype(float)
    ):
        best_mask = max(
            valid_masks.tolist(), key=lambda mask: (log_odds @ mask, -sum(mask))
        )
        assert select_content_nodes(forest, log_odds).tolist() == best_mask


def test_tree_ensemble_probabilities_match_mllib(spark):
    features = np.random.default_rng(0).random((200, 3))
    examples = [(row.tolist(), float(row[0] * row[1] > 0.2)) for row in features]
    train_df = make_df(spark, "row array<double>, label double", *examples).coalesce(1)
    train_df = train_df.withColumn("features", array_to_vector("row"))
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(train_df)
    expected = [row.probability[1] for row in gbt_model.transform(train_df).collect()]
    assert 1 / (
        1 + np.exp(-TreeEnsemble.of(spark, gbt_model).log_odds(features))
    ) == pytest.approx(expected)
