"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas.llm.main_text import (
    Feature,
    FeatureWeights,
    find_max_score_range,
    extract_main_text,
    label_by_markup,
    learn_weights,
    extract_page_text,
)
from tests.llm.corpus import (
    TextGenerator,
    assert_preserves_columns,
    with_conflicting_columns,
)
from tests.tables import make_df, collect_sorted

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LAYOUTS = (
    "<header>{note}<nav>{menu}</nav></header><main><article>{body}</article>"
    '<section id="comments"><article><p>{talk}</p></article></section></main><footer>{note}',
    '<div class="cookie-notice">{note}</div><div id="menu">{menu}</div>'
    '<div class="post">{body}</div>'
    '<div class="sidebar"><p>{talk}</div><form><label>{note}</label><input></form>',
    "<div>{menu}</div><div><div>{body}</div></div><div>{menu}</div><div>{note}</div>",
    "<table><tr><td>{menu}<td>{body}<td>{menu}<tr><td>{note}</table>",
)
FRAGMENTS = [
    *"<>&=\"'/ x",
    "<p>",
    "</p>",
    "<b",
    "</b>",
    "<!--",
    "<![",
    "<script>",
    "&#",
    "<svg/>",
    "<li>",
]


def make_synthetic_page(generator, layout):
    """Return a page's HTML, the start and end offsets of its content, and its expected main text."""
    blocks = [
        generator.prose(6),
        *(generator.prose(generator.randrange(3, 80)) for _ in range(5)),
    ]
    body = f"<h1>{blocks[0]}</h1>" + "".join(
        f"\n<p>{block}</p>" for block in blocks[1:]
    )
    menu = (
        "<ul>"
        + "".join(f'<li><a href="/">{generator.prose(2)}</a>' for _ in range(7))
        + "</ul>"
    )
    html = layout.format(
        body=body, menu=menu, note=generator.prose(9), talk=generator.prose(400)
    )
    return html, html.index(body), html.index(body) + len(body), "\n\n".join(blocks)


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=30))
def test_max_score_range_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[slice(*find_max_score_range(scores))]) == max(sums)


def test_learned_weights_extract_held_out_pages_of_all_layouts(spark):
    generator = TextGenerator(1)
    pages = [make_synthetic_page(generator, layout) for layout in LAYOUTS * 40]
    training_rows = [
        *(page[:3] for page in pages[:80]),
        (None, 0, 1),
        ("<p>x", None, None),
    ]
    weights = learn_weights(
        make_df(spark, "html STRING, start INT, end INT", training_rows)
    )
    assert all(
        (weights.score(Feature(*key)) > 0) == key[1].startswith("#")
        for key in weights.seen
    )
    assert weights.score(Feature("unmarked", "p")) > weights.score(
        Feature("unmarked", "li")
    )
    is_correct = [
        extract_page_text(html, weights) == text for html, _, _, text in pages[80:]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><h1> A\n b </h1><p>c<b>d</b> e<br>f<p>g</article>",
            "A b\n\ncd e f\n\ng",
        ),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy 1 < 2", "<b> &amp; é😀 © 1 < 2"),
        (
            '<title>t</title><script>"</p>"</script><p title="a>b">one<!-- <p>x --> two',
            "one two",
        ),
        (
            '<article><p>one two<div class="ad">buy <a>now</a></div><p>end</article>',
            "one two\n\nend",
        ),
        (
            "<article><header><h1>Title</h1></header><p>text<footer>tags</footer>",
            "Title\n\ntext",
        ),
        (
            '<main><p class="notice">note<p>text <span hidden>x</span><button>go</button>on',
            "text on",
        ),
        (
            '<body class="sidebar"><form><div class="has-sidebar"><article>in a form',
            "in a form",
        ),
        ("<b><article><p>one</b> two</div></article>stray", "one two"),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
        ("<div>first one</div><div>second one</div>", "first one"),
        (
            "<div><div>one two</div><div>three</div><div>four</div></div>foot",
            "one two\n\nthree\n\nfour",
        ),
        ("plain words <a href='cut", "plain words"),
    ],
)
def test_normalises_text_and_removes_boilerplate(html, text):
    assert extract_page_text(html, FeatureWeights()) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_handles_arbitrary_markup(html):
    assert (
        extract_page_text(html, FeatureWeights())
        == extract_page_text(html, FeatureWeights()).strip()
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<b>", "<div></i>", '<a b="', "&#1", "&#" + "1" * 5_000]
)
def test_adversarial_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * (200_000 // len(piece)), FeatureWeights())
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    long_text = TextGenerator(2).prose(200_000)
    article_html = "<nav>menu</nav><ARTICLE id=a><p>😀 text</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", article_html),
        (None, "u", article_html),
        (3, "u", long_text),
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    assert [
        html[start:end] for html, start, end in label_by_markup(pages_df).collect()
    ] == ["<p>😀 text"] * 2
    result = extract_main_text(
        with_conflicting_columns(pages_df).selectExpr("*", "1 AS text")
    )
    assert collect_sorted(result, "page_id", "text") == [
        (None, "😀 text"),
        (None, "😀 text"),
        (1, ""),
        (2, ""),
        (3, long_text),
    ]
    assert_preserves_columns(result, [])
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []
