"""Test main content extraction on layouts unseen in training. All pages are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_column,
    run_corpus_sql,
    make_long_text,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df
from tickloom.llm import queries
from tickloom.llm.boosting import fit_boosted_trees, predict_log_odds
from tickloom.llm.dom import parse
from tickloom.llm.extraction import decode_hierarchy, extract_text, fit_extractor

SCHEMA = "page_id bigint, html string"
_RNG = random.Random(10)
PARTS = {
    name: " ".join(generate_words(_RNG, n_words)).capitalize()
    for name, n_words in {
        "title": 6,
        "one": 70,
        "two": 9,
        "three": 45,
        "x": 35,
        "y": 90,
    }.items()
}
PARTS["links"] = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
MAIN_TEXT = "{title}\n{one}\n{two}\n{three}".format(**PARTS)
LAYOUTS = {
    "semantic": """<header><h1><a href="/">Site</a></h1><nav><ul>{links}</ul></nav></header>
        <div class="cookie-banner"><p>{x}</p><button>Accept</button></div>
        <main><article><header><h1>{title}</h1></header><p>{one}<div class="ad-slot">{x}</div>
        <h2>{two}</h2><p>{three}</p><section id="comments"><h3>2 comments</h3>
        <article class="comment"><p>{y}</p></article><article class="comment"><p>{y}</p></article>
        </section></article><aside><p>{y}</p></aside></main><footer><p>{x}</p></footer>""",
    "named": """<div id="page" class="with-sidebar"><div id="topNav"><ul>{links}</ul></div>
        <div class="post"><h1>{title}</h1><div class="entry-content"><p>{one}</p><ul><li>{two}</ul>
        <p>{three}</p></div></div><div class="comments-area"><div class="comment-body">{y}</div>
        </div><div class="sidebar">{y}</div><form><p>{x}</p><input></form>
        <div class="site-footer">{x}</div></div>""",
    "nameless": """<div class="a1"><ul>{links}</ul></div><div class="b7"><div class="c2">
        <h1>{title}</h1><p>{one}</p><p>{two}</p><p>{three}</p></div><div class="d4"><h3>Talk</h3>
        <div class="e"><b>Ann</b><p>{y}</p><a href="#">Reply</a></div>
        <div class="e"><b>Bo</b><p>{x}</p><a href="#">Reply</a></div></div></div>
        <div class="f9">&copy; {x}</div>""",
    "sections": """<div role="navigation">{links}</div><main><h1>{title}</h1><section><p>{one}</p>
        <span class="sponsored">{x}</span><h2>{two}</h2></section><section><p>{three}</section>
        </main><ol class="commentlist"><li><p>{y}</ol>""",
    "all in a form": """<form><div id="header">{links}</div><div id="content"><h1>{title}</h1>
        <p>{one}<p>{two}<blockquote>{three}</blockquote></div><div id="footer">{x}</div></form>""",
    "misleading names": """<div class="main-header"><h1>Site</h1><p>{x}</p></div>
        <article class="post has-comments"><h1>{title}</h1><div><p>{one}</div><p>{two}<p>{three}
        </article><div class="footer-content">{y}</div>""",
    "unnamed comments": """<main><article><h1>{title}</h1><p>{one}<p>{two}<p>{three}</article>
        <section><h2>Talk</h2><article><p>{y}</article><article><p>{x}</article></section>""",
    "table": """<table><tr><td><ul>{links}</ul><td><h2>{title}</h2>{one}<br><br>{two}<br>{three}
        <td><a href="/buy">{two}</a></table><p>&copy; Site</p>""",
}


@pytest.fixture(scope="module")
def main_texts(spark):
    model = fit_extractor(make_df(spark, SCHEMA, []))

    def extract(*htmls):
        pages_df = with_conflicting_columns(
            make_df(spark, SCHEMA, enumerate(htmls)), ["text", "doc_id"]
        )
        return collect_column(extract_text(pages_df, model), "text", "page_id")

    return extract


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(main_texts, layout):
    page = f"<html><head><title>{{title}}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_texts(page.format(**PARTS)) == [MAIN_TEXT]


def test_handles_edge_case_pages_and_empty_input(main_texts):
    nested = f"<article>{'<div>' * 5_000}{PARTS['one']}"
    pages = [
        None,
        "",
        "<script>x</script>",
        nested,
        nested,
        f"<article><p>{make_long_text()}",
    ]
    assert main_texts(*pages) == [
        "",
        "",
        "",
        PARTS["one"],
        PARTS["one"],
        make_long_text(),
    ]
    assert main_texts() == []


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n &amp;lt; &#233;&nbsp;<p>d", ["a bc &lt; é", "d"]),
        ('<p>a<script>x = "</p>"</script>b<!-- c --><style>p {}</style></p>', ["ab"]),
        ("<p><b>a<br><p>b</b>c</p>d</p>e</div></i>", ["a", "bc", "d", "e"]),
        ('<P hidden>a<P STYLE="display: none">b<P title=">">c < d', ["c < d"]),
        (
            "<head><title>a</title><div>b<select><option>c</select><svg><text>d</svg></div>",
            ["b"],
        ),
    ],
)
def test_parses_malformed_html_into_text_blocks(markup, blocks):
    assert [node.text for node in parse(markup).nodes if node.text] == blocks


def test_unclosed_list_items_are_siblings():
    nodes = parse("<ul><li>a<li><p>b<li><ul><li>c</ul></ul>").nodes
    assert [node.parent for node in nodes if node.tag == "li"] == [1, 1, 1, 8]


def test_decode_hierarchy_finds_optimal_consistent_mask():
    rng = np.random.default_rng(2)
    for _ in range(100):
        parents = np.array([0, *(rng.integers(node) for node in range(1, 7))])
        scores = rng.normal(size=7)

        def is_consistent(mask, parents=parents):
            return set(parents[1:][mask[1:]]) == {
                node for node in parents[1:] if mask[node]
            }

        masks = filter(
            is_consistent, map(np.array, itertools.product([False, True], repeat=7))
        )
        assert (
            decode_hierarchy(scores, parents).tolist()
            == max(masks, key=scores.dot).tolist()
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(3).normal(size=(4, 6_000)).astype(np.float32)
    labels = features[0] * features[1] > 0
    model = fit_boosted_trees(
        features[:, :5_000].copy(), labels[:5_000], n_trees=60, depth=4
    )
    assert (
        np.mean((predict_log_odds(model, features) > 0)[5_000:] == labels[5_000:])
        > 0.93
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_expected_text(page):
        blocks = re.split("</?(?:p|h1|br)>", re.split("</?article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = run_corpus_sql("SELECT html FROM pages ORDER BY page_id", sample_dir)[
        "html"
    ].to_pylist()
    extracted = (
        queries.page_texts(spark, sample_dir).toArrow().sort_by("page_id").to_pydict()
    )
    assert extracted["text"] == list(map(extract_expected_text, pages))
    assert extracted["n_chars"] == list(map(len, extracted["text"]))
