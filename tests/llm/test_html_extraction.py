"""Test that full articles are extracted without boilerplate from varied synthetic page layouts."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.html_extraction import extract_main_text, main_text
from starforge.llm.queries import page_texts
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_pages,
    prose,
    with_extra_columns,
)
from tests.support import rows

ONE, TWO, THREE = (prose(seed).replace(".", ",", 2) for seed in range(3))
BODY = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><ul><li>Item<li>Other</ul><p>End."
ARTICLE = f"Title\n{ONE}\nPart\n{TWO}\nItem\nOther\nEnd."
LINKS = "".join(f'<li><a href="/{n}">{prose(n + 10, 6)}</a></li>' for n in range(8))
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{prose(n + 20)}</p></div>" for n in range(12)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{THREE}</aside></main><footer>{THREE}</footer>",
    "named": f'<div id="topMenu">{LINKS}</div><div class="cookie-bar">{THREE}</div><div '
    f'class="post has-sidebar">{BODY}</div><div id="comments">{COMMENTS_HTML}</div>',
    "nameless": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>Imprint</div>",
    "nameless comments": f"<div>{BODY}</div><div><h3>Voices</h3>{COMMENTS_HTML}</div>",
    "long neighbour": f"<main><article>{BODY}</article><div>{f'<p>{THREE}' * 9}</div></main>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}</table>",
    "clutter inside": f'<article><div class="ad">{THREE}</div>{BODY}<form><p>{THREE}<button>Go'
    f"</button></form><ul>{LINKS}</ul><p hidden>{THREE}<p style='display: none'>{THREE}"
    f"<section><h3>12 Comments</h3>{COMMENTS_HTML}</section></article>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "article header": "<article><header><h1>Title</h1><p>By somebody</header>"
    f"<section>{BODY.removeprefix('<h1>Title</h1>')}</section></article>",
    "siblings": f'<div><h1>Title</h1><div class="x1"><p>{ONE}<h2>Part</h2><p>{TWO}</div>'
    f'<div><ul>{LINKS}</ul></div><div class="x1"><ul><li>Item<li>Other</ul><p>End.</div></div>',
    "site name": f'<div id="content"><header><h2>Site</h2></header><h1>Blog</h1><article>{BODY}',
    "bare": f"<title>Tab</title><script>a = '</p><p>{THREE}'</script><!-- <p>no -->{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\t b&nbsp;c &amp;lt; &#233;&#x1F600; </p>", "a b c &lt; é😀"),
        ("<p>in<b>line</b> <a href='/?a>b'>to</a> it<br>next", "inline to it\nnext"),
        ("<P CLASS=x>1 < 2 </i></div>and 3 > 2", "1 < 2 and 3 > 2"),
        ("<pre><code>x <span class='comment'># why</span></code></pre>", "x # why"),
        ("<div>tie one</div><div>tie two</div>", "tie one"),
        (f"<div><ul>{LINKS}</ul></div><footer>Only clutter</footer>", ""),
        ("<p>cut <a href='", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_markup_edge_cases(html, text):
    assert main_text(html) == text


def test_link_density_penalizes_longer_container():
    link_heavy_html = f'<p><a href="/">{ONE} {TWO}</a> and, more, text' * 3
    assert (
        main_text(f"<div><div>{link_heavy_html}</div></div><div><p>{THREE}</div>")
        == THREE
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <!-- p a div td h1 main script = ' \" / &# x".split()
        )
    )
)
def test_arbitrary_markup_yields_normalized_lines(tokens):
    text = main_text("".join(tokens))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_edge_case_rows_and_extra_columns(spark):
    htmls = [None, "", "<p>a", "<p>a"]
    htmls += ["<div>" * 30_000 + "deep", f"<p>{ONE}" * 5000, "<a b='" * 10**5]
    expected = ["", "", "a", "a", "deep", "\n".join([ONE] * 5000), ""]
    result = extract_main_text(
        with_extra_columns(make_pages(spark, [(None, html) for html in htmls]), "text")
    )
    assert rows(result.select("page_id", "text")) == list(enumerate(expected))
    assert_extra_columns_preserved(result)
    assert rows(extract_main_text(make_pages(spark, []))) == []


def test_page_texts_match_article_elements(spark, medium):
    expected = []
    for page in pq.read_table(f"{medium}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_texts(spark, medium)) == expected
