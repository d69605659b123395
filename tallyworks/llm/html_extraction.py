"""Main-text extraction by composite text density (Sun, Song and Liao, SIGIR 2011).

An element's *density* is its characters per tag, penalized by the fraction of its characters and
tags that are links. Its *density sum* is the sum of its children's densities, and is highest for
elements with many sibling paragraphs. That subtree is the core of the article. The minimum density
on its path to the body is the threshold for including other parts of the article.

Density alone cannot distinguish a well-written comment or notice from an article, so it is weighted
by markup. An element is flagged as likely boilerplate (``is_doubted``) and downweighted if its tag,
role, id or class indicates non-article content, or if it looks like a comment thread. An element
is boosted if it is marked up as an article or contains the title alongside paragraphs. Only
non-text and hidden content is removed before scoring.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.documents import unique_column_name
from tallyworks.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, parse_html
from tallyworks.llm.workers import apply_text_udf
from tallyworks.operators.frames import with_computed

# Elements whose content is not part of the page text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Tags, ARIA roles, and id/class tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search toolbar""".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo rail recommended related replies reply respond share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
# Tokens that only describe position or structure, as in 'site-footer' or 'comment-list'.
_LAYOUT_NAMES = frozenset(
    """area article articles bar block body bottom box buttons container form global inner item left
    links list main outer page post posts primary right secondary section site top wrap
    wrapper""".split()
)
# Boilerplate tokens that also appear in compound ids and classes of article content.
_AMBIGUOUS_NAMES = frozenset("foot notice rail side widget widgets".split())
_HEADER_NAMES = frozenset(["head", "header"])
_ARTICLE_NAMES = frozenset(["article", "entry", "post", "story"])
# Modifier classes such as 'has-sidebar' or 'tag-social' describe an article, not a page region.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|\s)(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LINK_DENSITY_THRESHOLD = 0.6
_MAX_BYLINE_LENGTH = 60
_DOUBTED_WEIGHT = 0.01
_ARTICLE_EMPHASIS = 2.0
_TITLED_EMPHASIS = 6.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from each row's full ``html``.

    Blocks appear in document order, separated by a blank line. Within each block, character
    references are decoded and whitespace is trimmed and collapsed. Null or empty HTML and pages
    without an article produce an empty string. Malformed, truncated or deeply nested markup is
    parsed on a best-effort basis. Ties between subtrees go to the first one.

    Rows are processed independently, including duplicates and rows with null ids. An existing
    ``text`` column is replaced and other columns are preserved. Empty input gives empty output.
    """

    def extract_batch(html_batch):
        raw_pages = html_batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [
            extract_article_text(page.decode("utf-8-sig", "replace"))
            for page in raw_pages
        ]

    article_col = unique_column_name(pages, "article")
    extracted_df = with_computed(
        pages, article_col, apply_text_udf(extract_batch, "string", "html")
    )
    return extracted_df.withColumn("text", F.col(article_col)).drop(article_col)


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    body = parse_html(html)
    compute_densities(body)
    densest = body.densest
    in_boilerplate = any(
        element.is_doubted and element.tag in _BOILERPLATE_TAGS
        for element in densest.path()
    )
    if in_boilerplate or body.characters == body.link_characters:
        return ""
    threshold = min(element.density for element in densest.path())
    main = _expand_to_article(densest, threshold)
    _downweight_sparse_siblings(main, threshold)
    parts = _collect_article_parts(body, main, threshold)
    return "\n\n".join(block for part in parts for block in _blocks(part, threshold))


def compute_densities(body: Element) -> None:
    """Set each element's weighted density, density sum, and subtree with the highest sum."""
    elements = _count(body)
    _assign_markup_weights(body)
    page_link_ratio = max(body.link_characters, 1) / max(body.characters, 1)
    for element in reversed(elements):
        if not element.characters:
            continue
        counts = (
            element.characters,
            element.link_characters,
            element.tags,
            element.links,
        )
        element.density = element.weight * composite_density(*counts, page_link_ratio)
        # Treat text directly inside a container as one additional paragraph.
        direct_chars = element.characters - sum(
            child.characters for child in element.children
        )
        direct_chars *= element.tag in _CONTAINER_TAGS
        direct_density = element.weight * composite_density(
            direct_chars, 0, 0, 0, page_link_ratio
        )
        element.density_sum = element.emphasis * sum(
            (c.density for c in element.children), direct_density
        )
        for child in element.children:
            if (
                child.densest.density_sum > element.densest.density_sum
                and not _is_link(child)
            ):
                element.densest = child.densest


def composite_density(
    num_chars: int,
    num_link_chars: int,
    num_tags: int,
    num_links: int,
    page_link_ratio: float,
) -> float:
    """Return characters per tag, scaled by a log factor that decreases with link density."""
    if num_chars == num_link_chars:
        return 0.0
    num_tags = max(num_tags, 1)
    non_link_chars = num_chars - num_link_chars
    base = math.log(
        num_chars / non_link_chars * num_link_chars
        + page_link_ratio * num_chars
        + math.e
    )
    inverse_link_ratio = (
        num_chars / max(num_link_chars, 1) * num_tags / max(num_links, 1)
    )
    return num_chars / num_tags * math.log(inverse_link_ratio, base)


def _count(body: Element) -> list[Element]:
    """Count the visible characters, tags and links in each subtree, and return all elements."""
    elements = [body]
    for element in elements:
        if element.tag in _NON_TEXT_TAGS or (
            element.attributes and _is_hidden(element.attributes)
        ):
            element.empty()
        elements += element.children
    title_tag = min(
        (element.tag for element in elements if element.tag in HEADING_TAGS),
        default=None,
    )
    for element in reversed(elements):
        num_chars = num_link_chars = num_tags = num_links = num_paragraphs = 0
        contains_title = element.tag == title_tag
        for node in element.content:
            if isinstance(node, str):
                num_chars += len(node.strip())
            elif node.characters:
                num_chars += node.characters
                num_link_chars += node.link_characters
                num_tags += node.tags + 1
                num_links += node.links + _is_link(node)
                num_paragraphs += node.paragraphs + (node.tag == "p")
                contains_title |= node.holds_title
        element.characters, element.tags, element.links = num_chars, num_tags, num_links
        element.link_characters = num_chars if _is_link(element) else num_link_chars
        element.paragraphs, element.holds_title = num_paragraphs, contains_title
    return elements


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def _is_hidden(attributes: dict) -> bool:
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _assign_markup_weights(body: Element) -> None:
    """Weight each element based on its markup. Descendants inherit penalties and boosts."""
    stack = [(child, False) for child in body.children]
    while stack:
        element, in_article = stack.pop()
        tag, parent = element.tag, element.parent
        # Skip headings because their ids just repeat the heading text.
        token_sets = (
            _names(element.attributes)
            if element.attributes and tag not in HEADING_TAGS
            else []
        )
        is_article = tag in ("article", "main") or any(
            tokens & _ARTICLE_NAMES for tokens in token_sets
        )
        in_article |= is_article
        element.is_doubted = _is_likely_boilerplate(
            element, token_sets, in_article
        ) and not _is_page_wrapper(element, body)
        element.weight = _DOUBTED_WEIGHT if element.is_doubted else parent.weight
        has_paragraphs = any(child.tag == "p" for child in element.children)
        is_titled = has_paragraphs and any(
            child.tag == "h1" for child in element.children
        )
        boost = _TITLED_EMPHASIS if is_titled else _ARTICLE_EMPHASIS * is_article
        element.emphasis = max(boost, parent.emphasis)
        if tag in _PARAGRAPH_TAGS or tag == "code":
            # Classes inside paragraphs and code are only for styling or syntax highlighting.
            for descendant in element.subtree():
                descendant.weight = element.weight
        else:
            # A header with sibling paragraphs is an article header, not the site header.
            in_article |= has_paragraphs
            stack += [
                (child, in_article) for child in element.children if child.characters
            ]


def _is_likely_boilerplate(
    element: Element, token_sets: list[set[str]], in_article: bool
) -> bool:
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    if element.tag == "form" or (element.tag == "header" and not in_article):
        return True
    keywords = _BOILERPLATE_NAMES if in_article else _BOILERPLATE_NAMES | _HEADER_NAMES
    for tokens in token_sets:
        # A partial match such as 'social-history' is too weak to flag an element with paragraphs.
        is_strong_match = tokens & keywords and tokens - keywords <= _LAYOUT_NAMES
        if is_strong_match or (
            tokens & keywords - _AMBIGUOUS_NAMES and not element.paragraphs
        ):
            return True
    return _is_comment_thread(element)


def _is_page_wrapper(element: Element, body: Element) -> bool:
    """Check if an element contains most of the page text, plus the title or all paragraphs."""
    element_chars, page_chars = (
        e.characters - e.link_characters for e in (element, body)
    )
    has_all_paragraphs = (
        element.paragraphs == body.paragraphs > 0
        and element.tag not in _BOILERPLATE_TAGS
    )
    return 2 * element_chars > page_chars and (
        has_all_paragraphs or (element.holds_title and not _is_comment_thread(element))
    )


def _names(attributes: dict) -> list[set[str]]:
    """Split the id and each non-modifier class into a set of lowercase tokens."""
    names = _MODIFIER_CLASS_PATTERN.sub(
        " ", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    return [
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
        for name in names.split()
    ]


def _is_comment_thread(element: Element) -> bool:
    """Check if most of an element's text is in two or more children that start with a byline."""
    posts = [child for child in element.children if _has_byline(child)]
    return (
        len(posts) > 1
        and 2 * sum(post.characters for post in posts) > element.characters
    )


def _has_byline(element: Element) -> bool:
    first = next((child for child in element.children if child.characters), None)
    is_short = first is not None and first.characters <= min(
        _MAX_BYLINE_LENGTH, element.characters / 2
    )
    return (
        element.tag in ("div", "article")
        and is_short
        and first.tag not in _PARAGRAPH_TAGS
    )


def _expand_to_article(densest: Element, threshold: float) -> Element:
    """Find the article enclosing the densest subtree, which may be a paragraph, list or section."""
    container = next(
        element for element in densest.path() if element.tag in _CONTAINER_TAGS
    )
    for node in container.path():
        if node.holds_title or not (node.parent and node.parent.parent):
            break
        if _is_article_fragment(node, threshold):
            container = node.parent
        elif node.characters < node.parent.characters:
            break
    return container


def _is_article_fragment(element: Element, threshold: float) -> bool:
    """Check if the parent has paragraphs, or is article content with a title or dense sibling."""
    siblings = [
        child
        for child in element.parent.children
        if child is not element and not child.is_doubted
    ]
    has_content_sibling = any(
        child.holds_title or child.density >= threshold for child in siblings
    )
    return _has_paragraphs(element.parent) or (
        has_content_sibling and element.parent.emphasis > 1
    )


def _has_paragraphs(element: Element) -> bool:
    return any(
        child.tag in _PARAGRAPH_TAGS and child.density for child in element.children
    )


def _style_signature(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _downweight_sparse_siblings(main: Element, threshold: float) -> None:
    """If ``main`` is only a wrapper, flag the article's sparse siblings as likely boilerplate."""
    best_child = max(
        main.children, key=lambda child: child.densest.density_sum, default=main
    )
    if (
        main.emphasis > 1
        or _has_paragraphs(main)
        or not _has_paragraphs(best_child.densest)
    ):
        return
    for child in main.children:
        is_sparse = child.density < threshold or not _has_paragraphs(child.densest)
        is_similar = _style_signature(child) == _style_signature(
            best_child
        ) and _has_paragraphs(child.densest)
        if (
            child.tag in _CONTAINER_TAGS
            and is_sparse
            and not (is_similar or child.holds_title)
        ):
            child.is_doubted, child.density = True, child.density * _DOUBTED_WEIGHT


def _collect_article_parts(
    body: Element, main: Element, threshold: float
) -> list[Element]:
    """Collect ``main``, its preceding title, and parts with its tag and class, in document order.

    Only subtrees whose entire path from the body meets the density threshold are searched.
    """
    main_path = set(main.path())
    signature = _style_signature(main)
    is_repeatable = main.tag == "section" or (signature[1] and main.tag != "article")
    parts, stack = [], [body]
    while stack:
        element = stack.pop()
        if element is main:
            parts.append(main)
        elif element in main_path:
            stack += reversed(element.children)
        elif (
            element.tag == "h1"
            and not main.holds_title
            and all(p.tag == "h1" for p in parts)
        ):
            parts = [element]
        elif element.density >= threshold and not element.is_doubted:
            if is_repeatable and _style_signature(element) == signature:
                parts.append(element)
            elif element.tag != "article":
                stack += reversed(element.children)
    return parts


def _blocks(part: Element, threshold: float) -> list[str]:
    """Return the whitespace-normalized text of each block in ``part``.

    Skips link lists below the density threshold and likely boilerplate less dense than ``part``.
    """
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = [part]
    after_break = False
    while stack:
        node = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node)
            after_break &= node.isspace()
        elif node.tag == "br":
            # A single <br> is whitespace; two in a row end the block.
            stack.append(None if after_break else " ")
            after_break = True
        elif node.is_doubted and node.density * part.weight < part.density:
            stack.append(None if node.tag in BLOCK_TAGS else " ")
        elif node.tag not in BLOCK_TAGS:
            stack += reversed(node.content)
        elif node.density < threshold and _is_list_of_links(node):
            stack.append(None)
        else:
            stack += [None, *reversed(node.content), None]
    return [
        text for fragments in blocks if (text := " ".join("".join(fragments).split()))
    ]


def _is_list_of_links(element: Element) -> bool:
    is_group = element.tag in ("div", "section", "ul", "ol", "table")
    return (
        is_group
        and element.link_characters > _LINK_DENSITY_THRESHOLD * element.characters
    )
