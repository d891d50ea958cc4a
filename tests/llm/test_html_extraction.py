import html
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import html_extraction, lstm, queries, tables
from playlake.llm.html_blocks import split_blocks
from playlake.llm.page_layouts import PageGenerator
from tests.llm.corpora import random_text, with_conflicting_columns

# Synthetic sites in eight styles, none taken from the training layouts. {0} is the headline, {1} the paragraphs.
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
COMMENT_TEXT = "I read this twice and I still think that the second half gets the whole matter wrong, sorry to say."
SITE_TEMPLATES = {
    "semantic": f"""<header><h1>The Daily</h1><nav><ul>{MENU_HTML}</ul></nav></header>
        <div id="cookie-notice"><p>We use cookies to improve your visit. By going on you agree.</p>
        <button>OK</button></div>
        <main><article><header><h1>{{0}}</h1></header>{{1}}</article>
        <section id="comments"><h2>2 comments</h2>
        <article><p>{COMMENT_TEXT}</p></article><article><p>Yes.</p></article></section>
        </main><aside><h3>Most read</h3><ul>{MENU_HTML}</ul></aside><footer><p>All rights reserved.</p></footer>""",
    "named": f"""<div id="wrapper" class="has-sidebar"><div class="topbar"><ul class="mainMenu">{MENU_HTML}</ul></div>
        <div class="post"><h1>{{0}}</h1>
        <div class="ad-slot">Buy two and get a third for nothing, this week only.</div>{{1}}
        <form><label>Your address</label><input><button>Subscribe</button></form></div>
        <div class="comment-list"><div class="comment"><p>{COMMENT_TEXT}</p></div></div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div><div class="site-footer">Imprint and terms</div></div>""",
    "anonymous": f"""<div><ul>{MENU_HTML}</ul></div><div><div><h1>{{0}}</h1>{{1}}</div>
        <div><h3>See also</h3><ul>{MENU_HTML}</ul></div></div><div>&copy; 2020 Some Company</div>""",
    "form": f"""<form id="site" class="menu-open"><div id="nav"><ul>{MENU_HTML}</ul></div><div id="story"><h1>{{0}}</h1>{{1}}
        </div><div id="replies"><p>{COMMENT_TEXT}</p></div><div id="footer">Terms of use</div></form>""",
    "table": f"""<table><tr><td><ul>{MENU_HTML}</ul><td><h1>{{0}}</h1>{{1}}</table><div>&copy; 1999 Some Club</div>""",
    "manual": f"""<div role="navigation"><ol>{MENU_HTML}</ol></div><div class="document"><div role="main"><section>
        <h1>{{0}}</h1>{{1}}</section></div><div class="pager"><a href="/a">Previous</a> <a href="/b">Next</a></div>
        </div><div role="contentinfo"><p>Built on the first of May.</p></div>""",
    "magazine": f"""<div class="c-masthead"><a href="/">The Weekly</a></div><div class="c-alert"><p>Three free stories
        are left this month.</p></div><main class="l-grid"><article class="c-story">
        <h1 class="c-story__title">{{0}}</h1><div class="c-story__body">{{1}}</div>
        <div class="c-share"><a href="/m">Mail</a> <a href="/p">Print</a></div></article>
        <div class="c-related"><h2>Read on</h2><ul>{MENU_HTML}</ul></div></main><footer><ul>{MENU_HTML}</ul></footer>""",
    "diary": f"""<header><p>Notes from the allotment</p></header><aside class="widget-area"><section class="widget">
        <h2>About me</h2><p>{COMMENT_TEXT}</p></section></aside><article class="hentry legal"><h2>{{0}}</h2>{{1}}</article>
        <div id="respond"><ol><li><p>{COMMENT_TEXT}</p></ol><form><button>Send</button></form></div>
        <nav><ul>{MENU_HTML}</ul></nav>""",
}
TAXONOMY_CSS_CLASSES = [
    "post category-legal",
    "post type-post category-social tag-legal",
    "entry tag-comments author-ad-smith",
]


@pytest.fixture(scope="module")
def model(spark, delivered):
    return html_extraction.fit(tables.read(spark, delivered("sf0.01"), "pages"))


def extract_expected_article(page: str) -> str:
    """Return the text of the <article> element, which holds exactly the main content in the test dataset."""
    blocks = re.split(
        r"</?(?:p|h1|br)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub(r"</?b>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_extracts_out_of_sample_pages_exactly(spark, delivered):
    data_dir = delivered("sf0.1")
    rows = (
        queries.page_texts(spark, data_dir)
        .join(tables.read(spark, data_dir, "pages"), "page_id")
        .collect()
    )
    assert len(rows) == 2500 and all(row.n_chars == len(row.text) for row in rows)
    assert sum(row.text != extract_expected_article(row.html) for row in rows) == 0


def exact_match_rate(model, template: str) -> float:
    rng = random.Random(1)
    articles = [
        [
            random_text(rng, 6),
            *(
                f"{random_text(rng, rng.randint(15, 80))}."
                for _ in range(rng.randint(2, 9))
            ),
        ]
        for _ in range(40)
    ]
    pages = [
        template.format(title, "".join(f"<p>{text}</p>" for text in body))
        for title, *body in articles
    ]
    return np.mean(
        [
            text == "\n".join(blocks)
            for text, blocks in zip(html_extraction.extract(model, pages), articles)
        ]
    )


@pytest.mark.parametrize("style", SITE_TEMPLATES)
def test_generalizes_to_unseen_sites(model, style):
    assert exact_match_rate(model, SITE_TEMPLATES[style]) >= 0.95


@pytest.mark.parametrize("names", TAXONOMY_CSS_CLASSES)
def test_taxonomy_css_classes_do_not_mark_post_as_boilerplate(model, names):
    assert (
        exact_match_rate(
            model,
            SITE_TEMPLATES["semantic"].replace(
                "<article>", f'<article class="{names}">', 1
            ),
        )
        >= 0.95
    )
    assert (
        exact_match_rate(
            model, SITE_TEMPLATES["named"].replace('class="post"', f'class="{names}"')
        )
        >= 0.95
    )


def test_excludes_block_with_zero_logit(model):
    zero_model = lstm.BiLstm(*map(np.zeros_like, vars(model).values()))
    assert html_extraction.extract(
        zero_model, ["<article><p>Some text.</p></article>"]
    ) == [""]


def test_block_accuracy_on_held_out_layouts(model):
    generator = PageGenerator(
        [f"{random_text(random.Random(n), 5 + n)}." for n in range(60)], seed=99
    )
    pages, labels = zip(*(generator.page() for _ in range(300)))
    predictions = (
        model.logits(html_extraction.vectors(pages), np.array([*map(len, pages)])) > 0
    )
    assert np.mean(predictions == np.concatenate(labels)) >= 0.97


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a &amp;amp;\n\t b&nbsp;&#x41;<b>c</b>d<br>e", ["a &amp; b Acd", "e"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        ("<ul><li>a<li>b</ul></div>c < d<p", ["a", "b", "c < d"]),
        ("a<script>never closed", ["a"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
        ("<a " * 100_000, []),
        (None, []),
    ],
    ids=[
        "text",
        "invisible",
        "unclosed",
        "open script",
        "huge reference",
        "endless tag",
        "null",
    ],
)
def test_split_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_handles_edge_case_rows(spark, model):
    paragraphs = [f"{random_text(random.Random(n), 30)}." for n in range(20_000)]
    long_page = (
        "<nav><a href=/>Home</a></nav><article><p>"
        + "<p>".join(paragraphs)
        + "</article>"
    )
    pages = [
        None,
        "",
        "<nav><ul><li><a href=/>Home</a></ul></nav>",
        "<div>" * 50_000,
        long_page,
        long_page,
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([(page,) for page in pages], "html string")
    )
    text_col = html_extraction.main_text(model, F.col("html"))
    assert [row[0] for row in df.select(text_col).collect()] == [""] * 4 + [
        "\n".join(paragraphs)
    ] * 2
    assert df.limit(0).select(text_col).collect() == []
    assert html_extraction.extract(
        html_extraction.fit(df.limit(0), n_layouts=20), [None]
    ) == [""]


def test_logits_match_reference_lstm():
    rng = np.random.default_rng(0)
    network = lstm.BiLstm.random(4, 3, rng)
    features = rng.normal(size=(9, 4))
    network.gate_bias += rng.normal(size=network.gate_bias.shape)
    expected = np.zeros(9)
    for page, direction in itertools.product(
        [range(2), range(2, 6), range(6, 9)], (0, 1)
    ):
        hidden = cell = np.zeros(3)
        for i in reversed(page) if direction else page:
            gates = (
                features[i] @ network.input_weights[direction]
                + hidden @ network.state_weights[direction]
            )
            *gate_logits, candidate = np.split(
                gates + network.gate_bias[direction, 0], 4
            )
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-np.array(gate_logits))
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden = output_gate * np.tanh(cell)
            expected[i] += hidden @ network.output_weights[direction, :, 0]
    assert network.logits(features, np.array([2, 4, 3])) == pytest.approx(
        expected, abs=1e-6
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = lstm.BiLstm(
        *(param.astype(float) for param in vars(lstm.BiLstm.random(4, 3, rng)).values())
    )
    features = rng.normal(size=(9, 4))
    lengths = np.array([2, 0, 4, 3])
    labels = rng.integers(0, 2, 9)

    def compute_loss() -> float:
        return np.mean(
            np.logaddexp(0, (1 - 2 * labels) * network.logits(features, lengths))
        )

    for param, gradient in zip(
        vars(network).values(), network.gradients(features, lengths, labels)
    ):
        step = 1e-6 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += step
        assert compute_loss() - base_loss == pytest.approx(
            np.sum(step * gradient), rel=1e-3
        )
        param -= step


def test_context_is_bidirectional_and_does_not_leak_across_pages():
    rng = np.random.default_rng(0)
    network = lstm.BiLstm.random(4, 3, rng)
    features = rng.normal(size=(7, 4))
    lengths = np.array([3, 4])
    perturbed = features.copy()
    perturbed[1] += 1
    assert (
        list(network.logits(features, lengths) != network.logits(perturbed, lengths))
        == [True] * 3 + [False] * 4
    )
