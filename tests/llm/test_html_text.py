from __future__ import annotations

import re
from html import unescape

import pytest

from parcelshift.llm.html_text import extract_article, extract_main_text
from parcelshift.llm.queries import page_texts
from parcelshift.operators.rows import create_small_dataframe
from tests.llm.corpora import (
    preserves_conflicting_columns,
    get_executed_plan,
    read_parquet_rows,
    with_conflicting_columns,
)

FIRST = "The river rose for three days, and on the fourth the council closed the lower bridge to all traffic."
SECOND_PARAGRAPH = "Engineers expect to open it again within a week, once divers have inspected both of the stone piers."
BODY = f"<h1>Bridge closed</h1><p>{FIRST}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Bridge closed\n{FIRST}\nWhy?\n{SECOND_PARAGRAPH}\nEnd."
MENU = "".join(f'<a href="/{name}">{name}</a> | ' for name in ("Home", "News", "Sport"))
BOILERPLATE = "We and our partners store cookies on your device to measure our audience and to improve this site."

LAYOUTS = {
    "elements": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}<footer>{BOILERPLATE}</footer>"
    f"<article>{BOILERPLATE}</article></article><p>{BOILERPLATE}</p></main><aside>{BOILERPLATE}</aside><form>{BOILERPLATE}</form>",
    "class names": f'<div class="page has-sidebar"><div id="cookieBar">{BOILERPLATE}</div><div class="post">{BODY}</div>'
    f'<div class="comment-list"><p>{BOILERPLATE * 9}</p></div></div>',
    "no hints": f"<div>{MENU}</div><div>{BOILERPLATE}</div><div>{BODY}</div><div><div><p>{BOILERPLATE * 5}</p></div></div>"
    "<div>© 2024</div>",
    "harmless names": '<div class="site-header">Daily</div><div class="text-with-sidebar">'
    + BODY.replace(
        "<p>Why?</p>", '<h2 id="related-work"><span class="comment">Why?</span></h2>'
    ),
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><p>{BOILERPLATE}</table>",
    "advert inside": f'<div>{BODY.replace("<p>End", f"<div class=ad>{BOILERPLATE}</div><p hidden>{BOILERPLATE}<p>End")}</div>',
    "links inside": f'<div>{BODY.replace("<p>End", f"<ul><li>{MENU}<li>{MENU}<li>{MENU}</ul><p>End")}</div>',
    "page-wide form": f"<form><div>{MENU}</div><main>{BODY}</main></form>",
    "code and comments": f'<title>T</title><style>p{{}}</style><SCRIPT>w("<p>{BOILERPLATE}</p>")</SCRIPT><!-- <p>x -->{BODY}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_article(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;lt; <b>b</b>c\n\t d&nbsp;&#233;&#x1F600; &lt;p&gt;</p>",
            "a &lt; bc d é😀 <p>",
        ),
        ('<p title="a > b">1 < 2<br/>next</p>', "1 < 2\nnext"),
        ("<div>one</div><div>two</div>", "one\ntwo"),
        ("bare", "bare"),
        (
            f"<div>{BOILERPLATE}</div><div><h1>Bridge closed</h1><p>More to follow.</div>",
            "Bridge closed\nMore to follow.",
        ),
        ("<p>kept<script>never closed <p>", "kept"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
        (f"<nav>{BOILERPLATE}</nav>{MENU}", ""),
    ],
)
def test_text_is_decoded_and_split_into_blocks(html, text):
    assert extract_article(html) == text


MISLEADING_MARKUP = {
    "form around everything": '<form><div>{menu}</div><div>{body}</div><div class="ad">{noise}</div></form>',
    "form around an article": "<div>© 2024</div><form><nav>{menu}</nav><article>{body}</article><p>{noise}</form>",
    "wrapper with a sidebar": '<div class="content-sidebar-wrap"><div>{body}</div><div id=sidebar>{noise}</div></div>',
    "state in a class name": '<article class="post comments-open">{body}<div class=comments>{noise}</div></article>',
    "teasers as articles": "<div>{body}</div><div><article><h2>Next</h2><p>{noise}</p></article></div>",
    "comments as articles": "<main>{body}<section><article>{noise}</article><article>{noise}</article></section>",
}


@pytest.mark.parametrize("layout", MISLEADING_MARKUP)
def test_extracts_long_titled_article_despite_misleading_markup(layout):
    html = MISLEADING_MARKUP[layout].format(
        menu=MENU, noise=BOILERPLATE, body=BODY + f"<p>{FIRST}</p>" * 3
    )
    assert extract_article(html) == ARTICLE + f"\n{FIRST}" * 3


@pytest.mark.parametrize("box", ["form", "div class=modal", "aside"])
def test_titled_boilerplate_does_not_replace_short_or_missing_article(box):
    boilerplate_html = (
        f"<{box}><h1>Your privacy</h1><p>{BOILERPLATE * 2}</p></{box.split()[0]}>"
    )
    assert (
        extract_article(boilerplate_html) == ""
        and extract_article(f"{boilerplate_html}<article>Brief.</article>") == "Brief."
    )


@pytest.mark.parametrize(
    "heading",
    ["Comments", "12 comments", "Reader Comments (3)", "Leave a reply", "Kommentare:"],
)
def test_comments_heading_ends_article_only_after_body_starts(heading):
    comments = f"<h3><span>{heading}</span></h3><p>{BOILERPLATE}</p><div><p>{BOILERPLATE * 9}</p></div>"
    assert (
        extract_article(BODY + comments)
        == extract_article(f"<article>{BODY}<section>{comments}</section>")
        == ARTICLE
    )
    assert extract_article(
        f"<div>{BOILERPLATE}</div><div><h1>Bridge closed</h1><h4>{heading}</h4><p>{FIRST}"
    ).endswith(FIRST)


def test_wider_window_includes_text_from_adjacent_containers():
    html = (
        f"<div><p>{FIRST}</p><p>{FIRST}</p></div><div><p>{SECOND_PARAGRAPH}</p></div>"
    )
    assert SECOND_PARAGRAPH not in extract_article(
        html, window=2
    ) and SECOND_PARAGRAPH in extract_article(html, window=3)


@pytest.mark.parametrize("junk", ["<", "<div>", "<!--", '<a b="', "</p>", "&#"])
def test_parses_repeated_malformed_markup_in_linear_time(junk):
    assert extract_article(f"<p>{FIRST}</p>{junk * 50_000}").startswith(FIRST)


def test_extract_main_text_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (None, "<p>x"),
        (3, f"<p>{FIRST}" * 30_000),
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, html string"), "text"
    )
    result = extract_main_text(pages)
    actual = result.collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "x",
        "x",
        "\n".join([FIRST] * 30_000),
    ]
    assert (
        preserves_conflicting_columns(actual)
        and result.columns == pages.columns
        and "Exchange" not in get_executed_plan(result)
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_match_article_elements_of_sample_pages(spark, medium_dir):
    def extract_expected_text(html: str) -> str:
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = re.split(r"</?(?:h1|p|br)>", article.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = {
        page["page_id"]: extract_expected_text(page["html"])
        for page in read_parquet_rows(medium_dir, "pages")
    }
    actual = page_texts(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
