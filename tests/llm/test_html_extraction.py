"""Tests for main-text extraction across HTML page layouts. All pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import generate_text, with_conflicting_columns
from txnlens.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from txnlens.sources.scratch import create_literal_df

BLOCKS = [
    "A title",
    "Short.",
    generate_text(1, 90),
    "A heading",
    generate_text(2, 60),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST_SECTION = f"<p>{BLOCKS[1]}</p>\n<p>{BLOCKS[2]}</p>"
SECOND_SECTION = f"<h2>{BLOCKS[3]}</h2><p>{BLOCKS[4]}<p>{BLOCKS[5]}"
ARTICLE = TITLE + FIRST_SECTION + SECOND_SECTION
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(10 + n, 50)}</p></div>" for n in range(6)
)
NOTE = generate_text(3, 25)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>"
    f"<section>{COMMENTS_HTML}</section></main><aside><p>{NOTE}</aside><footer>{NOTE}</footer>",
    "article with header": f"<article><header>{TITLE}<p>By someone</header>{FIRST_SECTION}"
    f'<div class="ad-slot">{NOTE}</div>{SECOND_SECTION}{MENU}<footer>Filed</footer></article>',
    "named divs": f'<div class="page has-sidebar"><div id="cookieNotice">{NOTE}</div>'
    f'<div class="post">{ARTICLE}</div><div id="comments"><p>{generate_text(4, 900)}</div></div>',
    "nameless divs": f"<div><div>{MENU}</div><div><p>{NOTE}</div><div>{ARTICLE}</div>"
    f"<div>{COMMENTS_HTML}</div><div>{MENU}<p>{NOTE}</div></div>",
    "long nameless comment": f"<div>{ARTICLE}</div><div>{COMMENTS_HTML}<div><p>{generate_text(5, 300)}</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>{NOTE}</table>",
    "split story": f'<div>{TITLE}<div class="text">{FIRST_SECTION}</div><div class="x">Buy now</div>'
    f'<div class="text">{SECOND_SECTION}</div></div>',
    "line breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>Imprint</div>",
    "page in a form": f"<form>{MENU}<div>{ARTICLE}</div><select><option>One</select></form>",
    "bare": f"{MENU}{ARTICLE}<form><p>{NOTE}</form><div hidden><p>{NOTE}</div>",
}
PARAGRAPHS = [generate_text(20 + n, 60) for n in range(4)]
START, REST = ("<p>{}</p><p>{}</p>".format(*PARAGRAPHS[i : i + 2]) for i in (0, 2))
SPLIT_ARTICLE_LAYOUTS = {
    "nameless divs": f"{TITLE}<div>{START}</div><div>{REST}</div>",
    "sections": f"{TITLE}<section><div>{START}</div></section><section><div>{REST}</div></section>",
    "lead and body": f'{TITLE}<div class="lead">{START}</div><div class="body">{REST}</div>',
    "title in the lead": f'<div class="lead">{TITLE}{START}</div><div class="body">{REST}</div>',
    "title in a section": f"<section>{TITLE}<div>{START}</div></section>"
    f"<section><div>{REST}</div></section>",
    "interrupted": f"{TITLE}<div>{START}</div><aside><p>{NOTE}</aside>{MENU}<div>{REST}</div>",
}
FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <li> <td> <svg> <script> <!-- --> <![x < & &#0;"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Site</title><style>p{}</style><script>"</p>x"</script></head>'
    assert main_text(f"{head}<body>{LAYOUTS[layout]}</body>").split("\n") == BLOCKS


@pytest.mark.parametrize("around", ["main", "div", "body"])
@pytest.mark.parametrize(
    "after", ["", f"<div>{COMMENTS_HTML}</div>"], ids=["alone", "with comments"]
)
@pytest.mark.parametrize("layout", SPLIT_ARTICLE_LAYOUTS)
def test_extracts_article_split_across_containers(layout, after, around):
    page = f"<{around}>{SPLIT_ARTICLE_LAYOUTS[layout]}{after}</{around}>"
    assert main_text(page).split("\n") == [BLOCKS[0], *PARAGRAPHS]


def test_keeps_short_sections_and_drops_text_outside_main_element():
    page = (
        f"<main>{TITLE}<section><div>{START}</div></section>"
        f"<section><h2>More</h2><div>{REST}</div></section>"
        f"<section><h2>Last</h2><div><p>Short.<p>The end.</div></section></main><div><p>{NOTE}"
    )
    expected = [
        BLOCKS[0],
        *PARAGRAPHS[:2],
        "More",
        *PARAGRAPHS[2:],
        "Last",
        "Short.",
        "The end.",
    ]
    assert main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{}{}<div>{}</div></div>",
        "<main>{}<section>{}</section><section>{}</section></main>",
        '<main>{}<div class="lead">{}</div><div class="body">{}</div></main>',
    ],
)
def test_keeps_questions_that_resemble_bylines(layout):
    answers = "".join(f"<div><b>Why?</b><p>{answer}</div>" for answer in PARAGRAPHS[2:])
    page = layout.format(TITLE, START, answers)
    expected = [
        BLOCKS[0],
        *PARAGRAPHS[:2],
        "Why?",
        PARAGRAPHS[2],
        "Why?",
        PARAGRAPHS[3],
    ]
    assert main_text(page).split("\n") == expected


def test_keeps_unwrapped_paragraphs_and_trailing_list_in_separate_container():
    page = f"<main>{TITLE}<div>{START}</div>{REST}<div><h2>List</h2><ul><li>a<li>b</ul></div>"
    assert main_text(page).split("\n") == [BLOCKS[0], *PARAGRAPHS, "List", "a", "b"]


def test_keeps_trailing_table_and_drops_short_sibling_of_single_block():
    table = "<table><tr><th>Year<th>Count<tr><td>1<td>2</table>"
    text_with_table = main_text(f"<div>{MENU}</div><div>{ARTICLE}{table}</div>")
    assert text_with_table.split("\n") == [*BLOCKS, "Year", "Count", "1", "2"]
    assert (
        main_text(f'<div class="a">{BLOCKS[2]}</div><div class="b">Imprint</div>')
        == BLOCKS[2]
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = '<p> caf&eacute;\n\t&amp;lt; <b>b</b>old&#33; <a href="/">a link</a> in a sentence <img'
    assert main_text(page) == "café &lt; bold! a link in a sentence"
    assert main_text(f"a&#{'9' * 5000};b") == "a\ufffdb"


def test_smoothing_keeps_short_line_within_content_but_not_menu():
    ratios = smooth(np.array([1, 0, 0, 0, 0, 200, 3, 150, 0, 0, 0, 0, 9.0]), 1.0)
    is_content = ratios >= cluster_threshold(ratios)
    assert is_content[5:8].all() and not is_content[[0, 1, 2, 10, 11, 12]].any()


@given(st.lists(st.sampled_from(FRAGMENTS.split()) | st.text(max_size=3)).map(" ".join))
def test_normalizes_whitespace_for_arbitrary_markup(page):
    assert all(line == " ".join(line.split()) for line in main_text(page).split("\n"))


def test_extracts_text_for_every_row(spark):
    paragraphs = [generate_text(seed, 40) for seed in range(3000)]
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, f"<nav>{MENU}</nav>", ""),
        (3, "plain", "plain"),
        (3, "plain", "plain"),
        (4, "<div>" * 5000 + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = create_literal_df(spark, rows, "page_id bigint, html string, text string")
    extracted = extract_main_text(
        with_conflicting_columns(pages.withColumn("text", pages.page_id))
    )
    assert_same_rows(extracted.select(pages.columns), rows)
    assert to_tuples(extract_main_text(pages.limit(0))) == []
