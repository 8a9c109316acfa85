"""Main text extraction returns only the article across many layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.tables import read_corpus_table
from halfstar.llm.web.queries import main_texts
from halfstar.llm.web.tag_paths import extract_page_text, extract_main_text
from tests.llm.corpora import pages, prose


def line(seed, n_words):
    return prose(seed, n_words, words_per_line=n_words)


def extract_visible_text(markup):
    without_inline_tags = re.sub(r"</?(?:a|b|em|span)\b[^>]*>", "", markup)
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", without_inline_tags)).split())


MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>{line(n, 2)}</a>" for n in range(8)) + "</ul>"
)
TEASERS = "".join(
    f"<div><a href='/{n}'>{line(n, 6)}</a><p>{line(n, 20)}</div>" for n in range(4)
)
CONSENT_NOTICE = f"<p>{line(50, 40)}</p><button>Accept</button>"
COPYRIGHT_NOTICE = f"<p>&copy; 2020 {line(51, 30)}</p>"
COMMENTS = "<h3>Have your say</h3>" + "".join(
    f"<div><div><b>reader{n}</b> wrote</div><p>{line(60 + n, 70)}</p></div>"
    for n in range(9)
)
ANONYMOUS_COMMENTS = "".join(
    f"<li><p>{line(70 + n, 40)}</p><a href='#'>Reply</a></li>" for n in range(4)
)
BOILERPLATE_PARTS = {
    "menu": MENU,
    "teasers": TEASERS,
    "notice": CONSENT_NOTICE,
    "legal": COPYRIGHT_NOTICE,
    "comments": COMMENTS,
}

CODE_LISTING = f"<div class='example'><pre>{'call(a, b.c, d); ' * 40}</pre></div>"
FUNCTION_DOCS = "".join(
    f"<div class='sect2'><h3>f{n}</h3><pre>f{n}(a, b);</pre><p>{line(n, 25)}</p></div>"
    for n in range(6)
)
INTERVIEW = "".join(
    f"<div class='turn'><b>{speaker}</b><p>{line(n, 25)}</p></div>"
    for n, speaker in enumerate(["Host", "Guest"] * 3)
)

BODIES = {
    "one paragraph": f"<p>{line(1, 60)}</p>",
    "rich": f"""<p class="lead">{line(1, 30)}</p><h2>{line(2, 3)}</h2><p>{line(3, 80)} <a href="/x">
        {line(4, 4)}</a>, <em>un</em>broken.<p>Short.<ul><li>{line(5, 3)}<li>{line(6, 4)}</ul>
        <blockquote><p>{line(7, 20)}</p></blockquote><table><tr><td>1<td>2</table>
        <p>{line(8, 50)}</p><ol><li>{line(9, 5)}</li></ol>""",
    "divs": "".join(f"<div class='t{n}'>{line(n, 30 + 9 * n)}</div>" for n in range(4)),
    "sections": "".join(
        f"<section><h2>{line(n, 3)}</h2><p>{line(n, 50)}</p><p>{line(9 + n, 10)}</p></section>"
        for n in range(3)
    ),
    "wrapped": f"""<div><p>Brief.</p></div><p>{line(1, 60)}</p><div><pre>x = 1</pre></div>
        <ul><li><a href="/y">{line(2, 5)}</a></ul><p>{line(3, 50)}</p>
        <div class="frame"><div><table><tr><td>1<td>2</table></div></div>""",
    "line breaks": "<br><br>".join(line(n, 40) for n in range(3)),
    "listings": f"<p>{line(1, 40)}</p>{CODE_LISTING}<p>{line(2, 30)}</p>{CODE_LISTING}<p>{line(3, 9)}</p>",
    "manual": f"""<p>{line(1, 12)}</p><div class="synopsis"><h2>Usage</h2>{CODE_LISTING}</div>
        <div class="sect1"><h2>Functions</h2>{FUNCTION_DOCS}</div>""",
    "interview": f"<p>{line(1, 60)}</p><p>{line(2, 40)}</p>{INTERVIEW}",
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{headline}
        <p>By someone, today</p></header>{body}<aside>{notice}</aside><footer>{legal}</footer>
        <section id="comments">{comments}</section></article><aside>{teasers}</aside></main>
        <form><label>Mail</label><p>{notice}</form><footer>{legal}</footer>""",
    "named": """<body class="has-sidebar"><div id="cookieBar">{notice}</div><div class="top-menu">
        {menu}</div><div class="page sidebar-right"><div class="story">{headline}
        <div class="ad-slot">{notice}</div>{body}</div><div class="sidebar">{teasers}</div></div>
        <div class="comment-list">{comments}</div><div id="footer">{legal}</div>""",
    "nameless": """<div class="qa">{notice}</div><div class="qb">{menu}</div><div class="qc">
        <div class="qd">{headline}<div class="qe">{body}</div><div class="qf">{comments}</div></div>
        <div class="qg">{teasers}</div></div><div class="qh">{legal}</div>""",
    "nameless in an article": """<div>{menu}</div><article>{headline}{body}
        <div class="qf">{comments}</div></article><div class="qh">{legal}</div>""",
    "bare": """<div>{notice}</div><div>{menu}</div><div>{headline}{body}</div>
        <div>{comments}</div><div class="sitefooter">{legal}</div>""",
    "table": """<table><tr><td colspan=3>{menu}<tr><td class="l">{teasers}<td class="m">
        {headline}{body}<td class="r">{notice}{legal}<tr><td colspan=3>{legal}</table>""",
    "in a form": """<form><div>{menu}</div><div class="c">{headline}{body}</div>
        <div>{menu}</div></form>""",
}


@pytest.mark.parametrize("body", BODIES)
@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "headline", ["<h1>The headline</h1>", ""], ids=["headline", "none"]
)
def test_extracts_article(layout, body, headline):
    page = LAYOUTS[layout].format(
        headline=headline, body=BODIES[body], **BOILERPLATE_PARTS
    )
    assert extract_main_text(page) == extract_visible_text(headline + BODIES[body])


PARAGRAPHS = [f"<p>{line(n, 50)}</p>" for n in range(3)]
ARTICLE_PARTS = [
    "<div><pre>x = 1</pre></div>",
    "<div><table><tr><td>1<td>2</table></div>",
    "<div><ul><li>one<li>two</ul></div>",
    "<div><h2>A heading</h2></div><p>Short.</p>",
    "<div><p>Short.</p></div>",
    "<div class='code'><div>main.py</div><pre>print(1, 2, 3, 4)</pre></div>",
    f"<div class='box'><div>Note</div><p>{line(9, 20)}</p></div>",
    f"<figure><img src='x'><figcaption>{line(9, 5)}</figcaption></figure>",
    f"<details><summary>More</summary><p>{line(9, 10)}</p></details>",
    f"<table><tr><td>a<td><p>{line(8, 10)}</p><p>{line(9, 10)}</p></table>",
    "<ul><li><a href='/x'>a link</a></li></ul>",
    f"<ol>{'<li>item' * 40}</ol>",
    f"<section><h2>Sources</h2>{MENU}</section>",
    f"<section id='discussion'><h2>{line(8, 2)}</h2><p>{line(9, 30)}</p></section>",
    f"<section id='discussion'><p>{line(9, 30)}</p></section>",
    f"<section id='related-work'><h2>{line(8, 2)}</h2><p>{line(9, 30)}</p></section>",
    f"<div class='section' id='cookie-dough'><h2>Cookie dough</h2><p>{line(9, 10)}</p></div>",
    f"<div><h4>Minor heading</h4><p>{line(9, 20)}</p></div>" * 3,
    f"<div class='item'><div>Step 1</div><p>{line(9, 20)}</p></div>" * 3,
    f"<div class='faq'><div>Why?</div><p>{line(9, 20)}</p></div>" * 3,
    "<h2 class='section-header'>One</h2><div class='card-header'><h3>Two</h3></div><p>Short.</p>",
    "<section><header><h2>A heading</h2></header><p>Short.</p></section>",
    "<table class='side-by-side'><tr class='header'><th>a<tr><td>1</table>",
    f"<table><tr><td>a<td><p>{line(8, 200)}</p><p>{line(9, 200)}</p></table>",
    f"<blockquote><p>{line(9, 20)}</p><p>as someone wrote</p></blockquote>",
    f"<div><p>Consider this:</p><blockquote>{line(9, 300)}</blockquote></div>",
    f"<div class='paywall'><p>{line(9, 20)}</p></div>",
    f"<div><p>{line(9, 20)}</p><p>and there came no reply</p></div>",
    "<div><p>Two years ago we found this:</p><pre>x = 1</pre></div>",
    "<div><p>The train leaves at 9:30 am from these stations:</p><ul><li>one<li>two</ul></div>",
    "<ul><li><p>The tool writes two files:</p><ul><li>one<li>two</ul></ul>",
    "<ul><li><p>Choose [reads-and-writes|reads]:</p><ul><li>one<li>two</ul></ul>",
    CODE_LISTING,
    INTERVIEW,
    f"<blockquote><p>{line(9, 20)}</p><footer>A. Writer</footer></blockquote>",
    f"<div><p>As someone writes:</p><blockquote>{line(9, 20)}</blockquote></div>",
    f"<ul>{f'<li><time>1990</time><p>{line(9, 20)}</p>' * 3}</ul>",
    f"<div><p>Update <time>3 May</time></p><p>{line(9, 20)}</p></div>",
    f"<h2>Comments</h2><p>{line(8, 20)}</p><h2>Strings</h2><p>{line(9, 20)}</p>",
    f"<h2>5 thoughts on gardens</h2><p>{line(9, 20)}</p>",
]
NON_ARTICLE_PARTS = [
    f"<div class='c1'><div><b>reader</b> wrote</div><p>{line(9, 70)}</p></div>",
    f"<div class='c1'><div><b>reader</b> wrote</div><p>{line(9, 400)}</p></div>",
    f"<div class='c1'><h3>Have your say</h3><div><b>reader</b><p>{line(9, 30)}</p></div></div>",
    f"<div class='c1'><p>{line(9, 30)}</p><p>reader, 3 days ago</p></div>",
    f"<div class='c1'><p><b>reader</b> wrote: {line(9, 30)}</p></div>",
    f"<ol>{ANONYMOUS_COMMENTS}</ol>",
    f"<div class='c1'><p>{line(9, 30)}</p><a href='#'>Like</a> | <a href='#'>Reply</a></div>",
    f"<ol><li><div>reader says:</div><p>{line(9, 30)}</p></li></ol>",
    f"<section><h2>1 Comment</h2><p>{line(9, 30)}</p></section>",
    f"<section id='discussion'>{COMMENTS}</section>",
    f"<section class='related'><h2>Read on</h2>{MENU}</section>",
    f"<article><p>{line(9, 30)}</p></article>",
    f"<div class='ad in-article'><p>{line(9, 90)}</p></div>",
    f"<div>{MENU}</div>",
    f"<div class='c1'><p>{line(9, 30)}</p><p>reader wrote on 3 May</p></div>",
    f"<div class='c1'><p>{line(9, 30)}</p><p>posted at 9:30 pm by Reader</p></div>",
    f"<div itemprop='comment'><p>{line(9, 30)}</p></div>",
    f"<div itemscope itemtype='https://schema.org/Comment'><p>{line(9, 30)}</p></div>",
    f"<div role='comment'><p>{line(9, 30)}</p></div>",
    f"<div class='section'>{COMMENTS}</div>",
    f"<div class='section'><h2>Read on</h2>{MENU}</div>",
    INTERVIEW.replace("</b>", "</b> wrote"),
    f"<div><p><b>reader</b> <time>3 May</time></p><p>{line(9, 30)}</p></div>",
    f"<div><h4>reader</h4><time>3 May</time><p>{line(9, 30)}</p></div>" * 3,
    f"<ul>{f'<li><cite>reader</cite><time>3 May</time><p>{line(9, 30)}</p>' * 3}</ul>",
    f"<h2>Comments</h2><p>{line(8, 30)}</p>{line(9, 30)}<h2>Leave a reply</h2><p>Be kind.</p>",
    f"<h3>2 comments</h3><div><p>{line(8, 30)}</p></div><div><p>{line(9, 30)}</p></div>",
    f"<div><h2>3 thoughts on “The headline”</h2><p>{line(9, 30)}</p></div>",
    f"<section aria-label='Comments'><p>{line(9, 30)}</p></section>",
    f"<div aria-label='Advertisement'><p>{line(9, 30)}</p></div>",
    f"<div><p>Advertisement</p><p>{line(9, 12)}</p></div>",
]
SITE_TEMPLATE = f"<div><h1>Site</h1></div><div>{MENU}</div>{{}}<div class='qh'>{COPYRIGHT_NOTICE}</div>"


@pytest.mark.parametrize("part", ARTICLE_PARTS, ids=range(len(ARTICLE_PARTS)))
@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_article_parts_at_any_position(tag, part):
    for index in range(len(PARAGRAPHS) + 1):
        body = "".join(
            ["<h1>The headline</h1>", *PARAGRAPHS[:index], part, *PARAGRAPHS[index:]]
        )
        assert extract_main_text(
            SITE_TEMPLATE.format(f"<{tag}>{body}</{tag}>")
        ) == extract_visible_text(body)


@pytest.mark.parametrize("part", NON_ARTICLE_PARTS, ids=range(len(NON_ARTICLE_PARTS)))
@pytest.mark.parametrize("tag", ["article", "div"])
def test_excludes_trailing_comments_and_links(tag, part):
    body = "".join(["<h1>The headline</h1>", *PARAGRAPHS])
    assert extract_main_text(
        SITE_TEMPLATE.format(f"<{tag}>{body}{part}</{tag}>")
    ) == extract_visible_text(body)


@pytest.mark.parametrize(
    "article",
    [
        "<article class='post comments-open'><h2>Headline</h2>{}</article>",
        "<article class='comments-open'><h2>Headline</h2>{}</article>",
        "<article><h1>Headline</h1><div class='article-body paywall'>{}</div></article>",
        "<article><h1>Headline</h1><div class='share-enabled'>{}</div></article>",
        "<article><div class='entry-header'><h2>Headline</h2></div><div>{}</div></article>",
        "<div><h1>Headline</h1><div class='widget Blog'>{}</div></div>",
        "<div class='widget Blog'><h3>Headline</h3>{}</div>",
        "<div><h1>Headline</h1><div><p>By someone <time>3 May</time></p>{}</div></div>",
        "<div class='sidebar-left'><h1>Headline</h1>{}</div>",
        "<div class='a'><h1>Headline</h1><p>In short.</p></div><div class='b'>{}</div>",
        "<div class='a'><h1>Headline</h1>{0}</div><div class='b'>{0}</div>",
        "<section class='a'><h1>Headline</h1><p>In short.</section><section class='b'>{}</section>",
        "<section class='a'><h1>Headline</h1>{0}</section><section class='b'>{0}</section>",
        "<main><section id='a'><h1>Headline</h1>{}</section><section><h2>End</h2><p>Done.</main>",
        "<main><section><h1>Headline</h1>{}</section><section><p>Done.</main>",
    ],
)
def test_keeps_article_regardless_of_class_names_and_wrappers(article):
    article = article.format("".join(PARAGRAPHS))
    assert (
        extract_main_text(SITE_TEMPLATE.format(article))
        == extract_main_text(article)
        == extract_visible_text(article)
    )


@pytest.mark.parametrize("headline", ["<h1>Headline</h1>", "<h2>Headline</h2>", ""])
def test_prefers_article_element_over_longer_trailing_text(headline):
    article = f"<article>{headline}{PARAGRAPHS[0]}</article>"
    assert extract_main_text(
        f"<main>{article}<div><p>{line(9, 300)}</p></div></main>"
    ) == extract_visible_text(article)


@pytest.mark.parametrize("body", BODIES)
@pytest.mark.parametrize("wrapper", ["body", "main", "div"])
def test_extracts_article_from_section_based_layout(wrapper, body):
    article = f"<section class='qd'><h1>The headline</h1>{BODIES[body]}</section>"
    comments = f"<div><span>reader</span><p>{line(9, 40)}</p></div>" * 4
    boilerplate = f"<section class='qf'>{comments}</section><section class='qh'>{COPYRIGHT_NOTICE}</section>"
    assert extract_main_text(
        f"<nav>{MENU}</nav><{wrapper}>{article}{boilerplate}</{wrapper}>"
    ) == extract_visible_text(article)


def test_keeps_short_introduction_to_code_listing():
    linked_listing = f"<div><pre>{'<a href=#x>some_function</a>(); ' * 20}</pre></div>"
    for listing in (CODE_LISTING, linked_listing):
        body = f"<h4>Example</h4><p>{line(1, 9)}</p>{listing}"
        assert extract_main_text(
            f"<div><div>{MENU}</div>{body}</div>"
        ) == extract_visible_text(body)


@pytest.mark.parametrize("level", ["h1", "h2"])
@pytest.mark.parametrize(
    "panel", ["", "<div class='nav-panel'>Next: <a href='#'>Index</a></div>"]
)
def test_keeps_all_book_chapters_regardless_of_length(level, panel):
    def make_chapter(css_class, n_paragraphs):
        text = "".join(f"<p>{line(n, 50)}</p>" for n in range(n_paragraphs))
        section = f"<div class='section'>{{0}}<h3>Section</h3>{text}</div>"
        return (
            f"<div class='{css_class}'>{{0}}<{level}>Chapter</{level}>{section}</div>"
        )

    chapters = (
        make_chapter("chapter", 1)
        + make_chapter("chapter", 2)
        + make_chapter("appendix", 40)
    )
    book = f"<div class='book'><h1>Book</h1>{PARAGRAPHS[0]}{chapters}</div>"
    assert extract_main_text(
        SITE_TEMPLATE.format(book.format(panel))
    ) == extract_visible_text(book.format(""))


def test_first_article_wins_on_equal_scores():
    first, second = (f"<article><p>{letter * 9}.</p></article>" for letter in "ab")
    assert (extract_main_text(first + second), extract_main_text(second + first)) == (
        "aaaaaaaaa.",
        "bbbbbbbbb.",
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain  text,\n no tags", "plain text, no tags"),
        (f"<nav>{MENU}</nav><footer>{COPYRIGHT_NOTICE}</footer>", ""),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute &xyz; 1 < 2</p>",
            "<b> &amp; ééé &xyz; 1 < 2",
        ),
        (
            "<title>No</title><p>a<script>x='</p>'</script>b<style>p{}</STYLE><!-- <p> -->c",
            "abc",
        ),
        (
            "<P title='a > b' CLASS=x>quoted<svg><text>no</text></svg> bracket",
            "quoted bracket",
        ),
        ("<p>seen<span hidden>no</span><p style='display: none'>no<p>too", "seen too"),
        ("<p>kept <span class='ad'>an advert</span>text</p>", "kept text"),
        ("<pre><code>x <span class='comment'># note</span></code></pre>", "x # note"),
        (
            f"<article><p>{line(1, 50)}<section><h2>b</h2><ul><li>c</section>",
            f"{line(1, 50)} b c",
        ),
        (
            "<p><b>never closed<p>next</b></i></div> one<!-- open",
            "never closed next one",
        ),
    ],
)
def test_parses_html_like_a_browser(page, text):
    assert extract_main_text(page) == text


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*re.findall(r"<[^>]*>|\w+", str(LAYOUTS)), *'<>&"/'])))
def test_handles_malformed_html(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div>a. ", "<b>a", "<p>a.", "<a href=", "<!--", "&#9", "<h1>a"]
)
def test_large_and_deeply_nested_pages_take_linear_time(piece):
    assert len(extract_main_text(piece * 50_000)) <= 3 * 50_000


def test_returns_text_for_every_row(spark):
    rows = [(1, None, None), (None, "u", "<p>🎞 é</p>"), (1, None, None)]
    actual = extract_page_text(pages(spark, rows)).collect()
    assert actual == [(1, None, "", 0), (None, "u", "🎞 é", 3), (1, None, "", 0)]


def test_job_extracts_article_from_each_sample_page(spark, sample_data):
    expected = {
        row.page_id: extract_visible_text(
            re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        for row in read_corpus_table(spark, sample_data, "pages").collect()
    }
    assert dict(main_texts(spark, sample_data)["page_id", "text"].collect()) == expected
