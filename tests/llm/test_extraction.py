"""Main text extraction tests. The hand-written synthetic pages use layouts that are not in the training data."""

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_text, with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_rows
from tillworks.llm.extraction.classifier import train_node_classifier
from tillworks.llm.extraction.dom import DomForest
from tillworks.llm.extraction.extract import (
    select_content_nodes,
    extract_main_text,
    extract_article_texts,
)
from tillworks.llm.extraction.layouts import generate_labelled_pages

PAGES_SCHEMA = "page_id long, url string, html string, text string"
ARTICLE_LINES = [
    "River levels fall at last",
    f"{make_text(50, 1)}.",
    f"{make_text(20, 2)}, {make_text(15, 3)}.",
    "So it goes.",
    f"{make_text(70, 4)}.",
]
HTML_FRAGMENTS = {
    "title": f"<h1>{ARTICLE_LINES[0]}</h1>",
    "start": "".join(f"<p>{line}</p>" for line in ARTICLE_LINES[1:3]),
    "rest": "".join(f"<p>{line}</p>" for line in ARTICLE_LINES[3:]),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(2, n)}</a></li>' for n in range(6))
    + "</ul>",
    "talk": "".join(
        f"<div><b>reader {n}</b><p>{make_text(90, 20 + n)}.</p></div>" for n in range(4)
    ),
    "blurb": f"{make_text(25, 9)}.",
}
LAYOUTS = {
    "semantic": """<header><h1><a href="/">Daily</a></h1><nav>{links}</nav></header><main><article>{title}{start}
        <aside><p>{blurb}</p></aside>{rest}</article><section id="comments"><h2>Comments</h2>{talk}</section></main>
        <aside><p>{blurb}</p>{links}</aside><footer><p>{blurb}</p></footer>""",
    "classes": """<div id="cookieConsent"><p>{blurb}</p><button>OK</button></div><div class="top_menu">{links}</div>
        <div class="row"><div class="col post-body">{title}{start}<div class="inline-ad">{blurb}</div>{rest}</div>
        <div class="col sidebar"><h3>About</h3><p>{blurb}</p></div></div><div class="comments-area">{talk}</div>""",
    "unmarked": """<div class="x1">{links}</div><div class="x2"><div class="x3">{title}{start}{rest}</div>
        <div class="x4">{links}</div></div><div class="x5">{talk}</div><div class="x6">&copy; Daily</div>""",
    "table": """<table><tr><td>{links}<td>{title}{start}{rest}</table><div class="copyright">{blurb}</div>""",
    "inside_a_form": """<form id="all"><div class="nav">{links}</div><div class="layout with-sidebar"><div id="story">
        {title}{start}{rest}</div><div class="widget">{blurb}</div></div></form>""",
    "article_with_extras": """<article><header>{title}</header><div>{start}<form><p>{blurb}</p><input></form>{rest}
        </div><div class="share-bar">{links}</div><footer>{blurb}</footer>
        <div id="disqus_thread">{talk}</div></article>""",
    "bare": "{title}{start}{rest}",
}


@pytest.fixture(scope="module")
def classifier(spark, tmp_path_factory):
    return train_node_classifier(
        generate_labelled_pages(spark),
        str(tmp_path_factory.mktemp("extraction") / "model"),
    )


def parse_text_blocks(html: str) -> list[str]:
    return [text for text in DomForest([html]).texts if text]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a <b>b</b>c<br>d\n\te<p>&lt;f&gt; &amp;amp; &#233;&#x20AC;",
            ["a bc d e", "<f> &amp; é€"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script ><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<div>one<ul><li>two<li>three</ul>four</div></div></p>five<hr>six",
            ["one", "two", "three", "four", "five", "six"],
        ),
        (
            '<div hidden><div>a</div>b</div><p style="display: none">c</p><p class="not hidden">d<svg/>e',
            ["de"],
        ),
        (
            "<div><select><option>a</div>b<template><p>c</p></template><p>cut <a href='",
            ["b", "cut"],
        ),
        (
            "&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";",
            ["A\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=range(6),
)
def test_parsed_text_matches_browser_rendering(html, expected):
    assert parse_text_blocks(html) == expected


@given(st.lists(st.tuples(st.integers(0, 99), st.integers(-9, 9)), max_size=8))
def test_select_content_nodes_finds_optimal_consistent_selection(nodes):
    parents = [draw % (node + 1) - 1 for node, (draw, _) in enumerate(nodes)]
    log_odds = [odds for _, odds in nodes]

    def score_selection(mask) -> float:
        is_consistent = all(
            parent < 0 or mask[parent]
            for parent, selected in zip(parents, mask)
            if selected
        )
        return (
            sum(odds for odds, selected in zip(log_odds, mask) if selected)
            if is_consistent
            else -1
        )

    assert score_selection(select_content_nodes(parents, log_odds)) == max(
        map(score_selection, product([False, True], repeat=len(nodes)))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(classifier, layout):
    assert (
        extract_article_texts([LAYOUTS[layout].format(**HTML_FRAGMENTS)], classifier)[0]
        .as_py()
        .split("\n")
        == ARTICLE_LINES
    )


def test_precision_and_recall_on_held_out_layouts(spark, classifier):
    extracted_df = extract_main_text(
        generate_labelled_pages(spark, 300, seed=1), classifier
    )
    pairs = [
        (set(actual.split("\n")), set(expected.split("\n")))
        for actual, expected in collect_rows(extracted_df, "text", "main_text")
    ]
    true_positives = sum(len(actual & expected) for actual, expected in pairs)
    assert true_positives >= 0.95 * sum(
        len(actual) for actual, _ in pairs
    ) and true_positives >= 0.95 * sum(len(expected) for _, expected in pairs)


def test_edge_case_rows(spark, classifier):
    paragraphs = [f"{make_text(12, seed)}." for seed in range(20_000)]
    cases = {
        None: "",
        "": "",
        "<nav>{links}</nav><footer>{blurb}</footer>".format(**HTML_FRAGMENTS): "",
        "Only words.": "Only words.",
        "<article><p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
        "<div>" * 50_000 + f"<p>{ARTICLE_LINES[1]}": ARTICLE_LINES[1],
        '<a b="' * 50_000: "",
    }
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(None, None, html, "old") for html in [*cases, "Only words."]],
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df), classifier)
    assert collect_rows(extracted_df, "text", "a.b") == [
        (text, "own") for text in [*cases.values(), "Only words."]
    ]
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert (
        collect_rows(extract_main_text(make_df(spark, PAGES_SCHEMA, []), classifier))
        == []
    )
