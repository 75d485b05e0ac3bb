"""Tests for HTML parsing, the LSTM, and main text extraction on synthetic pages with layouts unseen in training."""

import time

import numpy as np
import pytest

from airlake.llm.lstm import BiLstm
from airlake.llm.main_text import extract_main_text, fit_labeller, predict_main_texts
from airlake.llm.markup import LeafParser
from tests.builders import make_dataframe, rows_of
from tests.llm.samples import PAGES_SCHEMA, TextGenerator, add_conflicting_columns

# `{title}` and `{body}` form the article. Each `{x}` is boilerplate text, and each `{links}` is a list of links.
LAYOUTS = {
    "landmarks": """<header><h1>{x}</h1><nav>{links}</nav></header><div role="dialog"><p>{x}</p></div>
        <main><article><h1>{title}</h1>{body}<aside><p>{x}</p></aside>{body}</article>
        <section id="comments"><h2>Comments</h2><article><p>{x}</p></article><article><p>{x}</p></article></section>
        </main><aside><p>{x}</p></aside><form><label>{x}</label><input></form><footer><p>{x}</p></footer>""",
    "class names": """<div id="page"><div class="topNav">{links}</div><div class="cookie-banner">{x}</div>
        <div class="layout has-sidebar"><div class="post"><h1 class="post-title">{title}</h1>
        <div class="entry-content">{body}<div class="ad-slot">{x}</div>{body}</div></div>
        <div class="commentList"><div class="comment-body"><p>{x}</p></div></div>
        <div class="right-sidebar"><p>{x}</p>{links}</div></div><div id="site-footer">{x}</div></div>""",
    "table": """<table><tr><td>{links}</td><td><h1>{title}</h1>{body}{body}</td></tr>
        <tr><td colspan=2 class=footer>{x}</td></tr></table>""",
    "no names": """<div class="k1">{links}</div><div class="k2"><div class="k3"><h1>{title}</h1>{body}{body}</div>
        <div class="k4"><h3>More</h3>{links}</div></div><div class="k5">&copy; 2024 {links}</div>""",
    "no names, with comments": """<div><div>{x}</div>{links}</div><div><h1>{title}</h1>{body}{body}</div>
        <div><div><b>ann</b><p>{x}</p></div><div><b>bo</b><p>{x}</p></div></div><div>&copy; {x}</div>""",
    "form around all": """<form><div id="header">{x}</div><div role="navigation">{links}</div>
        <div role="main"><h2>{title}</h2>{body}<span class="sponsored">{x}</span>{body}</div></form>""",
    "comments inside": """<nav>{links}</nav><article><h1>{title}</h1>{body}{body}
        <div class="comments"><p>{x}</p><p>{x}</p></div></article><footer>{x}</footer>""",
}


@pytest.fixture(scope="module")
def labeller(spark):
    generator = TextGenerator()
    return fit_labeller(
        make_dataframe(
            spark,
            PAGES_SCHEMA,
            [(n, None, f"<p>{generator.text(200)}.") for n in range(30)] + [(None,)],
        )
    )


def make_page(layout: str, generator: TextGenerator) -> tuple[str, str]:
    """Fill a layout with random text and return the HTML and the expected article text."""
    blocks = [generator.text(6)]
    page = layout.replace("{title}", blocks[0])
    while "{body}" in page:
        paragraphs = [
            generator.text(generator.random.choice([1, 8, 40, 90])) + "."
            for _ in range(generator.random.randint(1, 6))
        ]
        page = page.replace(
            "{body}", "".join(f"<p>{text}</p>" for text in paragraphs), 1
        )
        blocks = blocks + paragraphs
    while "{x}" in page:
        page = page.replace(
            "{x}", generator.text(generator.random.choice([3, 15, 60])), 1
        )
    links = "".join(f'<li><a href="/{word}">{word}</a>' for word in generator.words(5))
    return page.replace("{links}", f"<ul>{links}</ul>"), "\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a <b>b</b>c\n\t d&nbsp;&amp;lt;&#233;&eacute;<p>e<br>f",
            ["a bc d &lt;éé", "e", "f"],
        ),
        (
            '<title>t</title><script>"</p>x"</SCRIPT ><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        (
            "<p>1 < 2 <3</p></div></b>z<p hidden>x<p>w<span style='display: none'>x</span>",
            ["1 < 2 <3", "z", "w"],
        ),
        (
            "<p>a<button><div>x</div></button> b<svg><title/><text>x</text></svg></p>c<a href='",
            ["a b", "c"],
        ),
        (
            "<b><p>a</b>b</p><ul><li hidden>x<li>c</ul><!-- never closed <p>x",
            ["ab", "c"],
        ),
    ],
)
def test_parser_extracts_text_blocks_from_irregular_html(html, blocks):
    assert [leaf.text for leaf in LeafParser().parse(html)] == blocks


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>", "<", "<a b='", "<!--", "<i><div></i>", "<li><div>", "<script "],
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    LeafParser().parse(unit * 100_000 + "x")
    assert time.process_time() - start_time < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(5 * param.astype(np.float64) for param in BiLstm.untrained(5, 4, rng))
    )
    inputs = rng.normal(size=(10, 5))
    lengths = np.array([3, 0, 6, 1])
    labels = rng.random(10) < 0.5

    def compute_loss() -> float:
        return np.logaddexp(
            0, model.logits(inputs, lengths) * np.where(labels, -1, 1)
        ).mean()

    for param, gradient in zip(model, model.gradients(inputs, lengths, labels)):
        step = rng.normal(size=param.shape) * 1e-7
        base_loss = compute_loss()
        param += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        param -= step


def test_labels_can_depend_on_both_ends_of_a_sequence():
    rng = np.random.default_rng(0)
    sequences = [rng.integers(0, 2, (8, 1)).astype(np.float32) for _ in range(1500)]
    examples = [(bits, np.full(8, bits[0, 0] + bits[-1, 0] == 2)) for bits in sequences]
    inputs, labels = (np.concatenate(arrays) for arrays in zip(*examples[1200:]))
    assert (
        np.mean(
            (BiLstm.fit(examples[:1200]).logits(inputs, np.full(300, 8)) > 0) == labels
        )
        > 0.98
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_exact_article_text(labeller, name):
    generator = TextGenerator(seed=7)
    pages, articles = zip(*(make_page(LAYOUTS[name], generator) for _ in range(100)))
    assert np.mean(np.array(predict_main_texts(pages, labeller)) == articles) >= 0.95


def test_returns_non_null_text_for_every_row(spark, labeller):
    long_html = (
        "<nav><a href=/>Home</a></nav><article>"
        + "<p>Many happy words 😀.</p>" * 20_000
        + "</article><footer>x"
    )
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", "<nav><a href=/>Home</a></nav>"),
        (4, "u", long_html),
        (None, "u", "<p"),
    ]
    pages_df = add_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, [*rows, rows[0]])
    )
    article = "\n".join(["Many happy words 😀."] * 20_000)
    empty_text_rows = [
        (1, "u", "", 0),
        (1, "u", "", 0),
        (2, None, "", 0),
        (3, "u", "", 0),
    ]
    assert rows_of(extract_main_text(pages_df, labeller)) == [
        *empty_text_rows,
        (4, "u", article, len(article)),
        (None, "u", "", 0),
    ]
    assert extract_main_text(
        pages_df.limit(0), fit_labeller(pages_df.limit(0), built_pages=20)
    ).isEmpty()
