"""Tests for extracting full article text from synthetic HTML while removing boilerplate."""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings as examples, strategies as st

from tallyworks.llm.dom import parse_html
from tallyworks.llm.html_extraction import (
    extract_main_text,
    extract_article_text,
    compute_densities,
)
from tests.llm.support import with_clashing_columns
from tests.support.checks import rows

FIRST_PARAGRAPH = (
    "The harbour of Velmora froze over for the first time in living memory this winter."
)
SECOND_PARAGRAPH = "Fishers walked out to their boats, and the ferry company sold soup instead of tickets."
EXPECTED_TEXT = f"Ice\n\n{FIRST_PARAGRAPH}\n\nOh.\n\n{SECOND_PARAGRAPH}"
ARTICLE_HTML = (
    f"<h1>Ice</h1><p>{FIRST_PARAGRAPH}</p><p>Oh.</p><p>{SECOND_PARAGRAPH}</p>"
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENT_HTML = (
    "<p>"
    + "I remember a much colder winter than this one, and I said so. " * 9
    + "</p>"
)

PAGES = {
    "semantic tags": f"""<head><title>Ice</title><script>var a = "</p>"</script></head>
        <header><h1>The Gazette</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>
        <aside>{COMMENT_HTML}</aside><footer>All about us</footer>""",
    "class names": f"""<div class="site-header"><h1>The Gazette</h1></div>
        <div id="cookieNotice">We use cookies.</div><div class="page has-sidebar">
        <div class="post">{ARTICLE_HTML}<div class="ad">Buy skates</div></div>
        <div class="comments">{COMMENT_HTML * 3}</div></div>""",
    "density alone": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}<div>{NAV_LINKS_HTML}</div></div>
        <div><div>Skates at half price</div>{NAV_LINKS_HTML}</div></div>
        <div><div><a href="/odo">Odo</a><div>Nice one!</div></div></div><div>The Gazette</div>""",
    "unnamed comments outweigh it": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div>
        <div><h3>Talk</h3>{f'<div><b>Odo</b> wrote:{COMMENT_HTML}</div>' * 4}</div></div>""",
    "a long notice outweighs it": f"<div>{COMMENT_HTML * 2}</div><article>{ARTICLE_HTML}</article>",
    "header beside its paragraphs": f"""<header>The Gazette</header><div>
        <header><h1 id="social-ice">Ice</h1></header><p>{FIRST_PARAGRAPH}<p>Oh.<p>{SECOND_PARAGRAPH}</div>""",
    "layout table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>The Gazette</table>",
    "title apart": f"""<div>{NAV_LINKS_HTML}</div><h1>Ice</h1>
        <div><p>{FIRST_PARAGRAPH}</p><p>Oh.</p><p>{SECOND_PARAGRAPH}</p></div>""",
    "split by an advert": f"""<div>{NAV_LINKS_HTML}</div><div class="x1"><h1>Ice</h1><p>{FIRST_PARAGRAPH}</p></div>
        <div class="x2">Skates</div><div class="x1"><p>Oh.</p><p>{SECOND_PARAGRAPH}</p></div>""",
    "own header and sections": f"""<main><article><header><h1>Ice</h1></header>
        <section><p>{FIRST_PARAGRAPH}<p>Oh.</section><section><p>{SECOND_PARAGRAPH}</section>
        <form><label>Your name</label></form></article></main>""",
    "wrapped in a form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "unclosed tags": f"<div>{NAV_LINKS_HTML}</div><div><h1>Ice</h2><p><b>{FIRST_PARAGRAPH}<br><p>Oh.<p>{SECOND_PARAGRAPH}<a hre",
    "line breaks only": f"<div>{NAV_LINKS_HTML}</div><div>Ice<br><br>{FIRST_PARAGRAPH}<br> <br>Oh.<hr>{SECOND_PARAGRAPH}</div>",
    "a section with a suspect id": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>Ice</h1><p>{FIRST_PARAGRAPH}</p>
        <section id="side-effects"><p>Oh.</p></section><p>{SECOND_PARAGRAPH}</p></article>""",
    "paragraphs in widgets": f"<nav>{NAV_LINKS_HTML}</nav><div><h1>Ice</h1>"
    + "".join(
        f'<div class="grid-widget-container"><p>{p}</div>'
        for p in (FIRST_PARAGRAPH, "Oh.", SECOND_PARAGRAPH)
    ),
    "a wrapper named after the sidebar": f"""<div class="content-sidebar-wrap"><div>
        {ARTICLE_HTML.replace("h1", "h2")}</div><div class="sidebar">{NAV_LINKS_HTML}</div></div>""",
    "a form around a lesser title": f"<form>{NAV_LINKS_HTML}<div>{ARTICLE_HTML.replace('h1', 'h2')}</div></form>",
    "comments inside it": f"""{NAV_LINKS_HTML * 9}<article>{ARTICLE_HTML}<span class="share">Tell a friend</span>
        <div id="comment-list">{COMMENT_HTML * 3}</div><aside>{COMMENT_HTML}</aside></article>""",
    "nothing else": ARTICLE_HTML,
    "deep nesting": "<div>" * 5000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(layout):
    assert extract_article_text(PAGES[layout]) == EXPECTED_TEXT


def test_short_article_excludes_sibling_text_blocks():
    boilerplate = (
        "<div>Skates at half price, only today</div>",
        "<div>Printed by The Gazette</div>",
    )
    page = f"<div>{NAV_LINKS_HTML}</div>{boilerplate[0]}<div><h1>Ice</h1><p>{FIRST_PARAGRAPH}</p></div>{boilerplate[1]}"
    assert extract_article_text(page) == f"Ice\n\n{FIRST_PARAGRAPH}"


def test_prefers_main_content_over_teaser_in_article_tag():
    teaser = "<article><h1>Also today</h1><p>Skates are at half price.</p></article>"
    for menu in ("", NAV_LINKS_HTML):
        page = f"{menu}{teaser}<div>{f'<p>{FIRST_PARAGRAPH}</p>' * 20}</div>"
        assert extract_article_text(page) == "\n\n".join([FIRST_PARAGRAPH] * 20)


def test_text_density_prefers_paragraphs_over_link_list():
    link_list = "".join(
        f'<p><a href="/{n}">Issue {n}</a>, <i>new</i></p>' for n in range(12)
    )
    article = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
    assert (
        extract_article_text(f"<div>{link_list}</div><div>{article}</div>")
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_extracts_single_character_but_ignores_footer():
    assert extract_article_text("<p>x</p>") == "x"
    for footer in ("The Gazette", COMMENT_HTML * 2):
        assert (
            extract_article_text(
                f"<nav>{NAV_LINKS_HTML}</nav><footer>{footer}</footer>"
            )
            == ""
        )


def test_extracts_sample_pages_without_semantic_tags(samples):
    for html in pq.read_table(samples / "sf0.01" / "pages.parquet")["html"].to_pylist():
        article = extract_article_text(re.search("(?s)<article>.*</article>", html)[0])
        non_semantic_html = re.sub("<(/?)(?:article|nav|footer)>", r"<\1div>", html)
        assert (
            extract_article_text(html)
            == extract_article_text(non_semantic_html)
            == article
            != ""
        )


def element_strategy(tags: list[str], content: st.SearchStrategy) -> st.SearchStrategy:
    inner_html = st.lists(content, min_size=1, max_size=4).map("".join)
    return st.builds("<{0}>{1}</{0}>".format, st.sampled_from(tags), inner_html)


TEXT_STRATEGY = st.integers(1, 200).map("x".__mul__)
INLINE_STRATEGY = (
    TEXT_STRATEGY
    | TEXT_STRATEGY.map('<a href="/">{}</a>'.format)
    | TEXT_STRATEGY.map("<b>{}</b>".format)
)
TREE_STRATEGY = st.recursive(
    INLINE_STRATEGY | element_strategy(["p"], INLINE_STRATEGY),
    lambda inner: element_strategy(["section"], inner),
)


@examples(deadline=None, max_examples=300)
@given(st.lists(TREE_STRATEGY, min_size=1, max_size=4).map("".join))
def test_densest_element_matches_brute_force_search(html):
    def count_chars(element) -> int:
        return sum(
            len(item) if isinstance(item, str) else count_chars(item)
            for item in element.content
        )

    def count_link_chars(element) -> int:
        return sum(count_chars(node) for node in element.subtree() if node.tag == "a")

    def compute_density(
        n_chars: int, n_link_chars: int = 0, n_tags: int = 0, n_links: int = 0
    ) -> float:
        if n_chars == n_link_chars:
            return 0
        noise = (
            n_chars / (n_chars - n_link_chars) * n_link_chars
            + (count_link_chars(body) or 1) / count_chars(body) * n_chars
        )
        purity = n_chars / (n_link_chars or 1) * (n_tags or 1) / (n_links or 1)
        return (
            n_chars
            / (n_tags or 1)
            * math.log(purity)
            / math.log(math.log(noise + math.e))
        )

    def compute_density_sum(element) -> float:
        n_direct_chars = count_chars(element) - sum(map(count_chars, element.children))
        total = (
            compute_density(n_direct_chars) if element.tag in ("body", "section") else 0
        )
        for child in element.children:
            descendant_tags = [node.tag for node in child.subtree()[1:]]
            total += compute_density(
                count_chars(child),
                count_link_chars(child),
                len(descendant_tags),
                descendant_tags.count("a"),
            )
        return total

    compute_densities(body := parse_html(html))
    assert compute_density_sum(body.densest) == pytest.approx(
        max(map(compute_density_sum, body.subtree()))
    )


def test_normalizes_entities_inline_markup_and_whitespace():
    page = '<p> Fish &amp;\n chi<i>ps</i>&nbsp;&#8364;5 <a href="/">here</a><br>&amp;lt; </p>'
    assert extract_article_text(page) == "Fish & chips €5 here &lt;"


def test_density_matches_formula():
    body = parse_html('<div><p>0123456789</p><p>01234<a href="/">56789</a></p></div>')
    compute_densities(body)
    plain, linked = (block := body.children[0]).children
    assert plain.density == pytest.approx(10 * math.log(10, math.log(2.5 + math.e)))
    assert linked.density == pytest.approx(
        10 * math.log(2, math.log(10 + 2.5 + math.e))
    )
    assert block.density_sum == plain.density + linked.density
    assert body.densest is block


@examples(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <li> <table> </table> <td> <article> <h1> </h1> <form> <br/>
            <a~href> </a> <div~class> <script> </script> <title> <![x <!-- --> <? <!x < > &
            &#x110000; </body> word ~ é""".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_article_text("".join(fragments).replace("~", " "))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_extract_main_text_populates_every_row(spark):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>"
    html_pages = [
        ARTICLE_HTML,
        None,
        "",
        NAV_LINKS_HTML,
        long_page,
        ARTICLE_HTML,
        ARTICLE_HTML,
    ]
    table = pa.table(
        {"page_id": [None, 1, 2, 3, 4, 5, 5], "html": html_pages, "text": ["old"] * 7}
    )
    result_df = extract_main_text(with_clashing_columns(spark.createDataFrame(table)))
    expected_texts = [
        EXPECTED_TEXT,
        "",
        "",
        "",
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        EXPECTED_TEXT,
        EXPECTED_TEXT,
    ]
    assert [row[1:] for row in rows(result_df, "page_id", "text", "article")] == [
        (text, "mine") for text in expected_texts
    ]
