import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import queries
from creditloom.llm.crf import LinearChainCrf, ChainBatch
from creditloom.llm.html_blocks import parse_leaf_blocks
from creditloom.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_landmarks,
    extract_page_text,
    load_sample_layouts,
)
from tests.llm.corpus import create_documents_df, has_same_rows, read_sample_rows

# Synthetic test pages, never used for training.
FIRST_PARAGRAPH = "The orchard gave more apples this year than in any of the ten years before it, and most were sound."
SECOND_PARAGRAPH = "Pressing starts next week, and anyone who brings a clean bottle may take some juice home."
READER_COMMENT = "What a lovely piece, I have sent it to all my friends and they liked it very much too."
ARTICLE_HTML = (
    f"<h1>A good harvest</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
)
MENU_HTML = (
    '<ul><li><a href="/">Start</a></li><li><a href="/farm">Our farm</a></li></ul>'
)
UNSEEN_LAYOUTS = [
    f"<header><h2>Farm news</h2>{MENU_HTML}</header><main>{ARTICLE_HTML}</main><aside><p>{READER_COMMENT}</p></aside><footer>Bye</footer>",
    f'<div class="top-menu">{MENU_HTML}</div><div class="entry-content">{ARTICLE_HTML}</div><div id="comments"><p>{READER_COMMENT}</div>',
    f'<div class="notice">{READER_COMMENT}</div><article>{ARTICLE_HTML}<div class="comment-list"><p>{READER_COMMENT}</p></div></article>',
    f'<article><h1>A good harvest</h1><p>{FIRST_PARAGRAPH}<div class="advert">{READER_COMMENT}</div><p>{SECOND_PARAGRAPH}<form>{READER_COMMENT}</form>',
    f'<div class="x1">{MENU_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div>© The farm | <a href="/">Legal</a></div>',
]


def extract_expected_article(page):
    inner_html = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())


def path_score(crf, chain, labels):
    emissions = sum(
        crf.weights[features].sum() for features, label in zip(chain, labels) if label
    )
    return emissions + sum(
        crf.transitions[int(a), int(b)] for a, b in zip(labels, labels[1:])
    )


@pytest.fixture(scope="module")
def model(spark, small_book):
    return fit_extractor(
        label_by_landmarks(queries.table(spark, small_book, "pages")).union(
            load_sample_layouts(spark)
        )
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b> <i>c<br>d<p>e</div> &amp;lt; &#233;&nbsp;\n f",
            ["ab c d", "e &lt; é f"],
        ),
        (
            "<title>t</title><style>p{}</style>a<script>x='</p>'</script>b<!-- c --><hr>d",
            ["ab", "d"],
        ),
        (
            "<div hidden><p>a</p></div><p style='display: none'>b</p><![odd[c]]><li>d<li>e",
            ["d", "e"],
        ),
        ("1 < 2 & so on", ["1 < 2 & so on"]),
    ],
)
def test_parses_leaf_blocks(page, blocks):
    assert [block.text for block in parse_leaf_blocks(page)] == blocks


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCrf(rng.normal(size=6), rng.normal(size=(2, 2)))
    chain = rng.integers(0, 6, (seed, 2)).tolist()
    best_path = max(
        product([False, True], repeat=seed),
        key=lambda labels: path_score(crf, chain, labels),
    )
    assert crf.decode(chain) == list(best_path)


def test_gradient_matches_finite_differences_of_log_likelihood():
    chains = [[[0, 1], [2], [1], [0]], [[2]], [[1], [1, 2]]]
    labels = [[False, True, True, False], [True], [True, False]]

    def log_likelihood(parameters):
        crf = LinearChainCrf(parameters[:3], parameters[3:].reshape(2, 2))
        path_scores = [
            [
                path_score(crf, chain, path)
                for path in product([0, 1], repeat=len(chain))
            ]
            for chain in chains
        ]
        return sum(path_score(crf, *pair) for pair in zip(chains, labels)) - sum(
            map(np.logaddexp.reduce, path_scores)
        )

    theta = np.random.default_rng(1).normal(size=7)
    numerical_gradient = [
        (log_likelihood(theta + step) - log_likelihood(theta - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    gradient = ChainBatch(pa.array(chains), pa.array(labels), 3).gradient(
        LinearChainCrf(theta[:3], theta[3:].reshape(2, 2))
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_extracts_articles_from_held_out_pages(model, large_book):
    pages = [page for (page,) in read_sample_rows(large_book, "pages", "html")]
    assert (
        np.mean(
            [
                extract_page_text(page, model) == extract_expected_article(page)
                for page in pages
            ]
        )
        > 0.995
    )


@pytest.mark.parametrize("page", UNSEEN_LAYOUTS)
def test_extracts_articles_from_unseen_layouts(model, page):
    assert (
        extract_page_text(page, model)
        == f"A good harvest {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_handles_edge_case_pages_and_overwrites_existing_text_column(spark, model):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5_000
    nested_page = "<article>" + "<div>" * 20_000 + FIRST_PARAGRAPH
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}": "",
        long_page: " ".join([FIRST_PARAGRAPH] * 5_000),
        nested_page: FIRST_PARAGRAPH,
    }
    pages_df = create_documents_df(
        spark, [(page, "old") for page in expected] * 2, "html string, text string"
    )
    assert has_same_rows(extract_main_text(pages_df, model), list(expected.items()) * 2)


def test_model_fitted_on_empty_input_extracts_no_text(spark):
    empty_df = create_documents_df(spark, [], "html string")
    untrained_model = fit_extractor(label_by_landmarks(empty_df))
    assert (
        extract_page_text(ARTICLE_HTML, untrained_model) == ""
        and extract_main_text(empty_df, untrained_model).collect() == []
    )


def test_main_texts_query_extracts_every_article(spark, sample_book):
    pages = read_sample_rows(sample_book, "pages", "page_id", "url", "html")
    expected = [
        (
            page_id,
            url,
            extract_expected_article(page),
            len(extract_expected_article(page)),
        )
        for page_id, url, page in pages
    ]
    assert has_same_rows(queries.main_texts(spark, sample_book), expected)
