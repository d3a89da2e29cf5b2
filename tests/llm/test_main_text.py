"""Tests for main text extraction. All HTML pages are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import get_physical_plan
from tests.support import collect_sorted_rows
from tillhouse.llm.main_text import PRIOR_WEIGHTS, extract_main_text, fit_block_weights
from tillhouse.llm.min_cut import minimum_cut
from tillhouse.operators.frames import create_local_df

LONG_PARAGRAPH = "The river rose for three days, and the ferry stayed tied to its post until the water fell again."
USER_COMMENT = "I read this twice and still think that the ferry should have gone, whatever anybody here says about it."
ARTICLE = f"<h1>The flood</h1><p>{LONG_PARAGRAPH}<p>So.<p><a href=x>A map</a></p><ul><li>Rope<li>Oars</ul><p>{LONG_PARAGRAPH}</p>"
EXPECTED_TEXT = (
    f"The flood\n\n{LONG_PARAGRAPH}\n\nSo.\n\nA map\n\nRope\n\nOars\n\n{LONG_PARAGRAPH}"
)
MENU = (
    "<ul>"
    + "".join(
        f"<li><a href=/{name}>{name}</a></li>"
        for name in ("Home", "News", "Shop", "About")
    )
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{USER_COMMENT}</aside></main><footer>{USER_COMMENT}</footer>",
    "classes": f"<div id=top-menu>{MENU}</div><div class='cookieNotice'>{USER_COMMENT}</div><div class=post>{ARTICLE}</div>"
    f"<div id=comments>{f'<article><p>{USER_COMMENT}</p></article>' * 9}</div>",
    "no hints": f"<div>{MENU}</div><div>Buy now, pay later.</div><div>{ARTICLE}</div><div><p>© Made up.</p></div>",
    "unmarked comments": f"<div><div>{ARTICLE}</div><div>{f'<div><b>Ann</b><p>{USER_COMMENT}</p></div>' * 4}</div></div>",
    "teaser": f"<div>{ARTICLE}</div><div><article><h3><a href=/more>Another story</a></h3></article></div>",
    "table": f"<table><tr><td>{MENU}</td><td>{ARTICLE}</td><td>Cheap flights here.</td></tr></table>",
    "inserts": f"<article>{ARTICLE.replace('<p>So.', f'<div class=ad>{USER_COMMENT}</div><p>So.')}"
    f"<form><label>Your address</label><input></form><div>{MENU}</div></article>",
    "wrapped": f"<body class=sidebar><form><div class='page has-sidebar'><nav>{MENU}</nav><div>{ARTICLE}</div></form>",
    "article header": f"<article>{ARTICLE.replace('<h1>The flood</h1>', '<header><h1>The flood</h1>By Ann</header>')}",
    "unseen": f"<title>T</title><style>p{{}}</style><script>'</p><p>x'</script><!-- <p>y -->{ARTICLE}<p hidden>No.",
}
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav>": "",
    "Just words, no markup.": "Just words, no markup.",
    "<P> a &amp; b&nbsp;&lt;i&gt;\n\t&#x1F600; &#000000000065; &bogus; ": "a & b <i> 😀 A &bogus;",
    "<p>One<BR>in<b>li</b>ne, 1 < 2 </div></b>": "One inline, 1 < 2",
    "<p>Before <![odd section]> after &#" + "9" * 5000 + ";.": "Before after �.",
    "<div>" * 20_000 + "Deep down.": "Deep down.",
    f"<article>{'<p>One more line.' * 20_000}": "\n\n".join(
        ["One more line."] * 20_000
    ),
}


def create_pages_df(spark, html_pages):
    return create_local_df(spark, enumerate(html_pages), "page_id long, html string")


def extract_texts(pages, **options) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages, **options), "page_id", "text"
        )
    ]


@given(st.data())
@settings(max_examples=500, deadline=None, database=None)
def test_minimum_cut_has_lowest_cost_then_fewest_selected_nodes(data):
    gains = data.draw(st.lists(st.integers(-6, 6), min_size=1, max_size=7))
    node_strategy = st.integers(0, len(gains) - 1)
    candidate_edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 5)), max_size=14
        )
    )
    edges = [(src, dst, weight) for src, dst, weight in candidate_edges if src != dst]

    def compute_cost(labels: tuple) -> tuple:
        cut_weight = sum(
            weight for src, dst, weight in edges if labels[src] != labels[dst]
        )
        return cut_weight - sum(
            gain for gain, label in zip(gains, labels) if label
        ), sum(labels)

    assert tuple(minimum_cut(gains, edges)) == min(
        product([False, True], repeat=len(gains)), key=compute_cost
    )


@pytest.mark.parametrize("fitted", [False, True])
def test_extracts_article_from_every_layout(spark, fitted):
    pages = create_pages_df(spark, LAYOUTS.values())
    weights = (
        fit_block_weights(pages.filter("page_id < 2")) if fitted else PRIOR_WEIGHTS
    )
    assert (weights != PRIOR_WEIGHTS) == fitted
    assert dict(zip(LAYOUTS, extract_texts(pages, weights=weights))) == dict.fromkeys(
        LAYOUTS, EXPECTED_TEXT
    )


def test_pairwise_smoothing_keeps_block_rejected_by_classifier(spark):
    pages = create_pages_df(spark, [LAYOUTS["no hints"]])
    assert extract_texts(pages, adjacency=0, same_container=0) == [
        EXPECTED_TEXT.replace("A map\n\n", "")
    ]
    assert "Exchange" not in get_physical_plan(extract_main_text(pages))


def test_handles_edge_case_pages(spark):
    assert extract_texts(create_pages_df(spark, EDGE_CASE_PAGES)) == list(
        EDGE_CASE_PAGES.values()
    )


def test_handles_empty_input_duplicate_rows_and_column_name_collisions(spark):
    pages = create_local_df(
        spark,
        [(None, ARTICLE, "mine", 1)] * 2,
        "page_id long, html string, blocks string, text int",
    )
    assert (
        collect_sorted_rows(
            extract_main_text(pages), "blocks", "text", "n_content_blocks"
        )
        == [("mine", EXPECTED_TEXT, 7)] * 2
    )
    assert (
        fit_block_weights(pages.limit(0)) == PRIOR_WEIGHTS
        and extract_main_text(pages.limit(0)).isEmpty()
    )
