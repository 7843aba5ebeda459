"""All HTML pages defined in this module are synthetic test data."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import foreign_pages, site_pages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    generate_text,
)
from tests.support import get_physical_plan, rows
from tripmart.llm import boosting, main_text, page_layouts, queries
from tripmart.llm.dom import LABEL_ATTRIBUTE, Forest
from tripmart.llm.dom_features import token_score
from tripmart.sources.datasets import read_table

A, B, C, OTHER = (generate_text(seed, 55) + "." for seed in range(4))
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "World", "Sport", "About")
)

# Handwritten layouts, independent of the generated ones. The main text of each is Title, A, B and C.
LAYOUTS = {
    "semantic": f"""<body><header><h1><a href=/>Daily</a></h1><nav><ul>{MENU}</ul></nav></header>
        <div id="cookieNotice"><p>{OTHER}</p><button>Accept</button></div>
        <main><article><h1>Title</h1><p>{A}<div class="ad-slot">{OTHER}</div><p>{B}<p>{C}</article>
        <section id="comments"><h2>Replies</h2>{f'<article><p>{OTHER}</p></article>' * 9}</section>
        </main><aside><h3>About</h3><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "named": f"""<body class="has-sidebar"><div id="page"><div class="topbar"><ul>{MENU}</ul></div>
        <div class="sidebar"><p>{OTHER}</p><p>{OTHER}</p></div><div class="post"><h1>Title</h1>
        <div class="post-meta">By Ann, Monday</div><div class="entry-content"><p>{A}</p>
        <blockquote>{B}</blockquote><p>{C}</p><div class="share"><a>Mail</a> <a>Print</a></div>
        </div><div class="comment"><b>Bo</b><p>{OTHER} {OTHER} {OTHER} {OTHER}</p></div></div>
        <div class="footer">All rights reserved.</div></div>""",
    "unnamed": f"""<body><div class="x1"><ul>{MENU}</ul></div><div class="x2"><div class="x3">
        <h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div><div class="x4"><h3>More</h3>
        <ul>{MENU}</ul></div></div><div class="x5">Made in a shed. <a>Terms</a></div>""",
    "table": f"""<BODY><TABLE><TR><TD><UL>{MENU}</UL><TD><H1>Title</H1>{A}<BR><BR>{B}<BR>{C}</TABLE>
        <DIV>Made in a shed. <A>Terms</A></DIV>""",
    "form inside": f"""<article><h1>Title</h1><section><p>{A}</p><p>{B}</p></section>
        <form><p>Get our letter every week.</p><input name=mail></form><aside>{OTHER}</aside>
        <section><ul><li>{C}</ul></section><footer>Filed under sheds</footer></article>""",
    "bare": f"<h1>Title</h1><p>{A}<p>{B}<p>{C}",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return main_text.train(page_layouts.generate_synthetic_pages(spark))


def extract_text_runs(page):
    return [text for text in Forest([page]).texts if text]


def test_extracts_article_from_every_corpus_page_without_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = []
    for page_id, url, page in rows(read_table(spark, data_dir, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    result = queries.page_texts(spark, data_dir)
    assert rows(result) == expected
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(extractor, name):
    assert extractor.texts([LAYOUTS[name]]) == [f"Title {A} {B} {C}"]


@pytest.mark.parametrize("frame", site_pages.FRAMES)
def test_removes_boilerplate_from_common_site_templates(extractor, frame):
    pages, articles = zip(*(site_pages.page(frame, seed) for seed in range(200)))
    assert np.mean(np.array(extractor.texts(list(pages))) == np.array(articles)) >= 0.9


def test_removes_boilerplate_with_uninformative_class_names(extractor):
    templates = foreign_pages.PAGE_TEMPLATES
    boilerplate = foreign_pages.BOILERPLATE
    cases = itertools.product(templates, range(200))
    pages, articles = zip(
        *(site_pages.page(*case, templates, boilerplate) for case in cases)
    )
    assert np.mean(np.array(extractor.texts(list(pages))) == np.array(articles)) >= 0.9


@pytest.mark.parametrize(
    ("element", "expected"),
    [
        ("<user-comments>", ("user", "comments", ".user-comments")),
        ('<div data-testid="Promo" data-ad-slot=7>', ("promo", "ad", ".promo", ".ad")),
        (f'<div {LABEL_ATTRIBUTE}="1" data-comments=5>', ()),
    ],
)
def test_extracts_tokens_from_custom_tags_and_data_attributes(element, expected):
    assert Forest([element]).tokens[1] == expected


def test_compound_tokens_are_scored_by_longest_known_prefix_or_suffix():
    scores = {
        ".comment": -1,
        ".text": 0.9,
        ".widget": -0.8,
        ".side": -1,
        ".column": 1,
        ".ad": -1,
    }
    expected = {"commentlist": -1, "textwidget": -0.8, "columnwidget": -0.8}
    expected |= {"side": -0.5, "inside": 0, "address": 0}
    assert {word: token_score(scores, word) for word in expected} == expected


def test_accuracy_on_held_out_layouts(extractor):
    pages = [page_layouts.generate_page(f"held out {i}") for i in range(500)]
    extracted = extractor.texts(
        [page.replace(f' {LABEL_ATTRIBUTE}="1"', "") for page in pages]
    )
    exact_matches = 0
    for page, text in zip(pages, extracted):
        forest = Forest([page])
        exact_matches += text == " ".join(
            filter(None, itertools.compress(forest.texts, forest.labels()))
        )
    assert exact_matches >= 0.93 * len(pages)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        (
            "<p>&lt;p&gt; &amp;amp; &eacute;&#x1F600;&nbsp;&amp &am",
            ["<p> &amp; é😀 & &am"],
        ),
        ('<script>a="</p><p>"</script>x<style>p{}</style><!-- <p>no -->y', ["xy"]),
        ('<p title="a>b" class=c>1 < 2</i></p>tail<a href="cut', ["1 < 2", "tail"]),
        ('<div hidden><p>no</div>a<span style="display: none">no</span>b', ["ab"]),
        (
            "<p>a<svg><path/><text>no</text></svg>b<select><option>no</select><hr>c",
            ["ab", "c"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
    ],
)
def test_html_parsing_matches_browser_behaviour(page, expected):
    assert extract_text_runs(page) == expected


def test_omitted_end_tags_produce_sibling_nodes():
    forest = Forest(["<ul><li>a<ul><li>b<li>c</ul><li>d</ul><p><b>e<p>f"])
    depths = {text: depth for text, depth in zip(forest.texts, forest.depth) if text}
    assert depths == {"a": 3, "b": 5, "c": 5, "d": 3, "e": 2, "f": 2}


HTML_FRAGMENTS = (
    "<div>",
    "</div>",
    "<p>",
    "</p>",
    "<li>",
    "<a>",
    "<",
    "&#",
    '="',
    "<!--",
    "x",
    " ",
)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=11), st.integers(0, 1 << 30))
def test_decode_matches_brute_force_optimum(fragments, seed):
    forest = Forest(["".join(fragments), "<p>y"])
    log_odds = np.random.default_rng(seed).normal(size=len(forest))
    leaves = np.flatnonzero([bool(text) for text in forest.texts])
    candidates = (
        forest.subtree_sums(np.bincount(leaves, leaf_labels, len(forest))) > 0
        for leaf_labels in itertools.product((0, 1), repeat=len(leaves))
    )
    assert main_text.decode(forest, log_odds) == list(max(candidates, key=log_odds.dot))


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).random((4, 9000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6) | (features[2] > 0.9)
    trees = boosting.fit(features[:, :6000], labels[:6000])
    assert np.mean((trees.log_odds(features[:, 6000:]) > 0) == labels[6000:]) > 0.96


def test_boosted_trees_separate_rare_values_below_the_mode():
    feature = np.concatenate([np.linspace(-1, -0.75, 50), np.zeros(5000)]).astype(
        np.float32
    )
    trees = boosting.fit(feature[None], feature < 0, count=5, depth=1)
    assert list(trees.log_odds(feature[None]) > 0) == list(feature < 0)


def test_learns_site_specific_class_names_from_labelled_pages(spark):
    def make_page(seed, label):
        parts = [
            f'<p class="kern"{label}>{generate_text(seed, 30)}',
            f'<p class="rand">{generate_text(-seed, 30)}',
        ]
        return "".join(parts[:: seed % 2 or -1])

    pages = [(make_page(i, f' {LABEL_ATTRIBUTE}="1"'),) for i in range(1, 60)]
    labelled_df = spark.createDataFrame(pages, "html string")
    extracted = main_text.train(labelled_df, sample_limit=200).texts(
        [make_page(100, ""), make_page(101, "")]
    )
    assert extracted == [generate_text(100, 30), generate_text(101, 30)]
    with pytest.raises(ValueError, match="no text that is labelled"):
        main_text.train(labelled_df.limit(0))


def test_handles_edge_case_pages_conflicting_columns_and_empty_input(spark, extractor):
    long_text = generate_text(5, 200_000)
    nesting_depth = 20_000
    expected = {
        None: "",
        "": "",
        "<html><body> </body></html>": "",
        f"<nav><ul>{MENU}</ul></nav><footer>{OTHER}</footer>": "",
        f"<article><p>{long_text}": long_text,
        f"<article>{f'<p>{A}' * 3000}": " ".join([A] * 3000),
        f"{'<div>' * nesting_depth}<article><p>{A}</p></article>{'</span>' * nesting_depth}": A,
    }
    pages = spark.createDataFrame([(page,) for page in expected] * 2, "html string")
    pages = pages.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "text"))
    )
    actual = main_text.with_main_text(pages, extractor).collect()
    assert [row.text == expected[row.html] for row in actual] == [True] * 2 * len(
        expected
    )
    assert_conflicting_columns_preserved(actual)
    assert main_text.with_main_text(pages.limit(0), extractor).isEmpty()
