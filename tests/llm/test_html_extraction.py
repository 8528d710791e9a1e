"""Tests for main-text extraction on synthetic pages, held-out labelled pages and the sample dataset."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from jamcast.llm import queries
from jamcast.llm.html_blocks import block_features, extract_text_blocks
from jamcast.llm.html_examples import generate_example_pages
from jamcast.llm.html_extraction import BlockTree, extract_main_text, fit_block_tree
from tests.llm import corpus
from tests.support import get_executed_plan, read_rows

FIRST, SECOND, CHATTER = (
    " ".join(corpus.generate_words(seed, 60)) for seed in range(3)
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
PAGES = {
    f"""<body class="has-sidebar"><header><h1>Site</h1>{MENU_HTML}</header><div id="cookieBar">{CHATTER}</div>
        <main><article class="tag-social"><header><h1>Title</h1></header><p>{FIRST}<div class="ad">Buy it</div>
        <p>Yes.<p><a href="/x">A linked sentence.</a><ul><li>One<li>Two</ul><form><p>Your mail</form></article>
        <section id="comments"><article><p>{CHATTER}</article></section></main>
        <aside><p>{CHATTER}</aside><footer>{CHATTER}""": f"Title\n{FIRST}\nYes.\nA linked sentence.\nOne\nTwo",
    f"""<div class="top">{MENU_HTML}</div><div class="entry-content"><h2><a href="/t">Title</a></h2><p>{FIRST}
        <p class="promo">Join us today.</p>Loose text</div>
        <div class="widget">{CHATTER}</div>""": f"Title\n{FIRST}\nLoose text",
    f"""<table><tr><td>{MENU_HTML}<td><h1>Title</h1><p>{FIRST}<p>Short line.<p>{SECOND}</table>
        <div>Made by us in 2020</div>""": f"Title\n{FIRST}\nShort line.\n{SECOND}",
    f"<form><nav>{MENU_HTML}</nav><article><p>{FIRST}</article></form>": FIRST,
    f'<div class="content-sidebar-wrap"><main><p>{FIRST}</main><div>{CHATTER}</div></div>': FIRST,
    f"<nav>{MENU_HTML}</nav>": "",
}


def pages(spark, rows):
    return corpus.create_df(spark, rows, page_id=pa.int64(), html=pa.string())


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p> a \n\t b<b>c</b> &amp;lt; &#233;&eacute;</p>d<br>e &amp",
            ["a bc &lt; éé", "d", "e &"],
        ),
        (
            '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            '<p title="a>b">1 < 2<p hidden>no<p style="display: none">no<p>3',
            ["1 < 2", "3"],
        ),
        ("</div></p><![odd]><p>kept<a href='never ends", ["kept"]),
        ("<p>kept<script>never ends", ["kept"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=["spaces and references", "code", "attributes", "broken", "cut off", "deep"],
)
def test_extracts_text_blocks(markup, expected):
    assert [block.text for block in extract_text_blocks(markup)] == expected


def test_features_include_adjacent_blocks():
    features = block_features(
        extract_text_blocks('<p><a href="/">a</a> b<p>c d e<p><a href="/">f</a>')
    )
    assert features[1][:6] == (3, 0.0, 2, 0.5, 1, 1.0)


def test_held_out_accuracy():
    tree = BlockTree.train(generate_example_pages())
    correct = 0
    total = 0
    for markup, text in generate_example_pages(seed=1):
        blocks = extract_text_blocks(markup)
        labels = [block.text in text.split("\n") for block in blocks]
        correct += (
            tree.predict(np.array(block_features(blocks), float)) == labels
        ).sum()
        total += len(blocks)
    assert correct / total > 0.97


def test_handles_page_layouts_and_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 3000
    cases = [
        *PAGES.items(),
        (None, ""),
        ("", ""),
        ("", ""),
        (long_page, "\n".join([FIRST] * 3000)),
    ]
    pages_df = corpus.with_conflicting_columns(
        pages(spark, [(None, markup) for markup, _ in cases])
    )
    result_rows = extract_main_text(pages_df.selectExpr("*", "0 AS text")).collect()
    assert [(row.text, row.n_chars) for row in result_rows] == [
        (text, len(text)) for _, text in cases
    ]
    corpus.assert_conflicting_columns_preserved(result_rows)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_custom_training_labels_change_extracted_text(spark):
    page = f"<nav>{MENU_HTML}</nav><article><p>{FIRST}</article>"
    rows = [(page, "Home\nAll the news")] * 9 + [(None, None)]
    labelled_df = corpus.create_df(spark, rows, html=pa.string(), text=pa.string())
    assert (
        extract_main_text(pages(spark, [(1, page)]), fit_block_tree(labelled_df))
        .first()
        .text
        == "Home\nAll the news"
    )


def test_query_extracts_articles_without_shuffle(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    result_df = queries.page_main_text(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    assert {row.page_id: row.text for row in result_df.collect()} == expected
