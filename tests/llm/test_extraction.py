"""Tests for browser-like HTML parsing, exact marginal inference and article extraction from unseen layouts."""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import random_prose
from tillwatch.llm import queries
from tillwatch.llm.dom import parse
from tillwatch.llm.extraction import (
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    pseudo_label_pages,
)
from tillwatch.llm.tree_field import sum_product

MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Contact</a></ul>"
LAYOUTS = {
    "elements": """<header><h1>The Daily Example</h1><nav>{menu}</nav></header><main><article><h1>{title}</h1>{start}
        <aside>{other}</aside>{end}<footer>{other}</footer></article><section id=comments>{comments}</section></main>
        <aside><p>{other}</p></aside><footer><p>{other}</p></footer>""",
    "names": """<div class=cookieNotice><p>{other}</p><button>Fine</button></div><div id=top-nav>{menu}</div>
        <div class=col-8><div class=post><h2>{title}</h2>{start}<div class="ad-inline">{other}</div>{end}</div>
        <div class=comments-area>{comments}</div></div><div class="col-4 sidebar"><p>{other}</p>{menu}</div>
        <div id=footer>{other}</div>""",
    "no names": """<div class=k1>{menu}</div><div class=k2><div class=k3><h1>{title}</h1>{start}{end}</div>
        <div class=k4>{comments}</div></div><div class=k5><form><label>Mail</label><input></form></div>
        <div class=k6>&copy; {other}</div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>{start}{end}
        <tr><td colspan=2>&copy; {other}</table>""",
    "bare": "{start}{end}",
}


def extract_text_blocks(html: str | None) -> list[str]:
    return [node.text for node in parse(html).nodes if node.text]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(
        pseudo_label_pages(queries.read_table(spark, sample_dir, "pages"))
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, []),
        (
            "<P>one <b>wo</b>rd\n\t&amp;amp; &#x41;&eacute;<p>a<br>b</p>c",
            ["one word &amp; Aé", "a", "b", "c"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no</p> -->a < b',
            ["a < b"],
        ),
        (
            "<div title='a > b'>seen<span hidden>not<span>at</span>all</span> again</div></div>",
            ["seen again"],
        ),
        (
            '<p style="display: none">no<div>yes<svg/><button>no</button><select><option>no</select></div>',
            ["yes"],
        ),
        (
            "<body style='display:none'><iframe src='x'/>shown by a script",
            ["shown by a script"],
        ),
        ("<![if x]><?php ?>text<a href='cut off", ["text"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["\ufffdA"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_text_from_malformed_html(html, expected):
    assert extract_text_blocks(html) == expected


@given(
    st.lists(
        st.sampled_from(
            "x|<p>|</p>|<div>|</div>|<li>|<td>|<tr>|<b>|<a href=y>|</a>|<br>|<input>".split(
                "|"
            )
        )
    )
)
@settings(deadline=None)
def test_preserves_text_under_arbitrary_tag_nesting(parts):
    nodes = parse("".join(parts)).nodes
    assert "".join(node.text for node in nodes) == "x" * parts.count("x")
    assert all(
        node.parent < index < node.end <= nodes[node.parent].end
        for index, node in enumerate(nodes)
        if index
    )


def test_sum_product_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, -1, 5])
    levels = [np.array(level) for level in ([0, 5], [1, 2, 6], [3, 4])]
    evidence = rng.normal(size=7)
    edges = rng.normal(size=(7, 2, 2))
    states = np.array(list(product((0, 1), repeat=7)))
    edge_scores = sum(
        edges[node, states[:, parents[node]], states[:, node]]
        for node in np.flatnonzero(parents >= 0)
    )
    weights = np.exp(states @ evidence + edge_scores)
    beliefs = sum_product(parents, levels, evidence, edges)
    assert beliefs.on == pytest.approx(weights @ states / weights.sum())
    assert beliefs.log_partition == pytest.approx(np.log(weights.sum()))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    ("paragraphs", "comments"), [(2, 3), (8, 0), (4, 300), (3000, 3)]
)
def test_extracts_articles_from_unseen_layouts(model, layout, paragraphs, comments):
    rng = random.Random(paragraphs)
    title = random_prose(rng, 6)
    lines = [random_prose(rng, rng.choice((2, 20, 40, 90))) for _ in range(paragraphs)]
    body = LAYOUTS[layout].format(
        menu=MENU,
        title=title,
        start=f"<p>{lines[0]}</p>",
        end="".join(f"<p>{line}</p>" for line in lines[1:]),
        other=random_prose(rng, 15),
        comments="".join(
            f"<div><b>Reader {i}</b><p>{random_prose(rng, 30)}</p></div>"
            for i in range(comments)
        ),
    )
    [text] = predict_main_texts(
        [
            f"<html><head><title>{title} - Example</title></head><body>{body}</body></html>"
        ],
        model,
    )
    assert text.split("\n") == ([] if layout == "bare" else [title]) + lines


def test_handles_nulls_duplicates_and_empty_input(spark, model):
    page = (
        "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>The text.</p></article>"
    )
    rows = [(1, page, 0), (1, page, 0), (None, None, 0), (2, "", 0)]
    pages = spark.createDataFrame(rows, "id INT, html STRING, text INT")
    expected = [(1, "Title\nThe text."), (1, "Title\nThe text."), (None, ""), (2, "")]
    assert_rows_equal(extract_main_text(pages, model).drop("html"), expected)
    untrained_model = fit_extractor(pseudo_label_pages(pages.limit(0)))
    assert_rows_equal(
        extract_main_text(pages, untrained_model).select("text"),
        [("Home\nTitle\nThe text.",), ("",)] * 2,
    )
    assert extract_main_text(pages.limit(0), model).count() == 0


def test_null_and_duplicate_pages_do_not_exhaust_sample_limit(spark):
    htmls = (
        [None] * 50
        + ["<br>"] * 50
        + [f"<article><h1>Page</h1><p>Number {n}</p></article>" for n in range(5)]
    )
    labelled_pages = pseudo_label_pages(
        spark.createDataFrame([(html,) for html in htmls], "html STRING"), 7, layouts=0
    )
    assert_rows_equal(
        labelled_pages.select("main_text"), [(f"Page\nNumber {n}",) for n in range(5)]
    )


def test_extractor_learns_from_custom_labels(spark):
    rng = random.Random(0)
    pairs = [(random_prose(rng, 40), random_prose(rng, 10)) for _ in range(30)]
    pages = [
        (f"<article><p>{article}</p></article><aside><p>{aside}</p></aside>", aside)
        for article, aside in pairs
    ]
    model = fit_extractor(
        spark.createDataFrame(
            [*pages[1:], (None, "x")], "html STRING, main_text STRING"
        )
    )
    assert predict_main_texts([pages[0][0]], model) == [pages[0][1]]


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, html in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "pages")
    ):
        parts = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace("<b>", ""),
        )
        text = "\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)
