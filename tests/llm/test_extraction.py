# The inline HTML pages in this module are synthetic test data.
import html
import re

import numpy as np
import pytest

from cabstand.llm.block_labeller import BlockLabeller, BlockFeatures
from cabstand.llm.corpus import read_table
from cabstand.llm.extraction import (
    extract_main_text,
    fit_labeller,
    extract_main_text_batch,
)
from cabstand.llm.html_blocks import extract_leaf_blocks
from cabstand.llm.page_layouts import PageComposer
from cabstand.llm.queries import page_texts
from tests.llm.support import frame, read_parquet_rows, with_conflicting_columns
from tests.support import assert_rows

ARTICLE_BLOCKS = [
    "The harbour reopens",
    "After two winters of repairs the old harbour took in its first ferry on Monday, and the town came out to watch.",
    "The new pier is twice as long as the one that the storm carried off, so two boats can now unload at once.",
    "Fares stay as they were until the end of the year, the harbour master said.",
]
BODY = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in ARTICLE_BLOCKS[1:]
)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>Local news</a><li><a href='/w'>Weather</a></ul>"
READER_COMMENT = "I was on that first ferry with my two children, and I have to say that the crossing was very smooth."
LAYOUTS = {
    "landmarks": f"""<header><h1>Coast Courier</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id=comments><article><p>{READER_COMMENT}</article></section></main><aside><p>{READER_COMMENT}</aside>
        <form><p>Write to us.<button>Send</button></form><footer>All rights reserved.</footer>""",
    "class names": f"""<body class=sidebar><div id=cookieBar><p>This site keeps a note of your visit.</div>
        <div class="page has-sidebar"><div class=post-body>{BODY}<div class=ad-slot>Boats for sale, cheap.</div></div>
        <div class=comment-list><div><b>Ann</b><p>{READER_COMMENT}</div></div></div><div class=site-footer>{LINKS}</div>""",
    "no hints": f"<div class=a1>{LINKS}</div><div class=b2>{BODY}</div><div class=c3>{LINKS}</div><div>© Courier",
}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return fit_labeller(read_table(spark, data_dir, "pages"))


def test_extracts_article_text_from_full_table(spark, data_dir):
    def extract_article(page):
        article_html = "".join(
            re.findall("<article>(.*?)</article>", page or "", re.DOTALL)
        )
        lines = (
            " ".join(html.unescape(line).split())
            for line in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, lines))

    pages = read_parquet_rows(data_dir, "pages", "page_id", "url", "html")
    assert_rows(
        page_texts(spark, data_dir),
        [
            (page_id, url, extract_article(page), len(extract_article(page)))
            for page_id, url, page in pages
        ],
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(labeller, layout):
    assert (
        extract_main_text_batch([LAYOUTS[layout]], labeller)[0].split("\n")
        == ARTICLE_BLOCKS
    )


def test_accuracy_on_held_out_pages_with_different_vocabulary(labeller):
    composer = PageComposer([*ARTICLE_BLOCKS, READER_COMMENT], seed=99)
    pages, labels = zip(*(composer.compose() for _ in range(200)))
    assert (
        labeller.is_main(BlockFeatures.of(pages)) == np.concatenate(labels)
    ).mean() >= 0.97


def test_handles_edge_case_rows(spark, labeller):
    long_article = ARTICLE_BLOCKS[1:] * 2000
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(long_article)}</article><footer>The end</footer>"
    rows = [
        (1, None),
        (2, ""),
        (3, "<script>x"),
        (None, long_page),
        *[(4, LAYOUTS["landmarks"])] * 2,
    ]
    pages = with_conflicting_columns(
        frame(spark, "page_id long, html string", rows), "text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "\n".join(long_article)),
        *[(4, "\n".join(ARTICLE_BLOCKS))] * 2,
    ]
    assert_rows(extract_main_text(pages, labeller).drop("html"), expected)


def test_labeller_trains_on_empty_input(spark):
    pages = frame(spark, "page_id long, html string", [])
    labeller = fit_labeller(pages, composed_pages=160)
    assert_rows(extract_main_text(pages, labeller), [])
    assert extract_main_text_batch(
        [f"<nav>{LINKS}</nav><article>{BODY}</article>"], labeller
    ) == ["\n".join(ARTICLE_BLOCKS)]


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<P>a <b>b</p>\n c<br>d&amp;e&#233;&nbsp; f", ["a b", "c", "d&eé f"]),
        ("<title>t</title><p>a<script>'</p>'</script><!-- <p>x -->b<style>p{}", ["ab"]),
        ('<p title="a>b">1 < 2 &lt;p&gt;<i', ["1 < 2 <p>"]),
        ("<p>a<svg/>b<svg><text>x</text></svg>c<span hidden>x</span>", ["abc"]),
        ("a<div style='display: none'><p>x</div>b", ["a", "b"]),
        ("<p hidden>x<p>a<li>b", ["a", "b"]),
        pytest.param(
            "<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"], id="deep"
        ),
    ],
)
def test_extracts_blocks_from_malformed_markup(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


def test_gradients_match_finite_differences():
    features = BlockFeatures.of(
        [extract_leaf_blocks(page) for page in (*LAYOUTS.values(), "")]
    )
    rng = np.random.default_rng(0)
    labeller = BlockLabeller()
    labels = rng.random(len(features.measures)) < 0.5
    weights = labeller.weights = {
        name: rng.normal(0, 0.2, value.shape)
        for name, value in labeller.weights.items()
    }
    loss, gradients = labeller.loss(features, labels)
    for name, gradient in gradients.items():
        step = rng.normal(0, 1e-7, gradient.shape)
        labeller.weights = weights | {name: weights[name] + step}
        assert labeller.loss(features, labels)[0] - loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name
