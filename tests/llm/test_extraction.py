"""Tests for main text extraction. All pages are synthetic."""

import html
import math
import random
import re
from statistics import fmean

import numpy as np
import pytest

from rentframe.llm import extraction, queries
from rentframe.llm.extraction import extract_main_text, extract_page_text
from tests.llm.support import pages, prose, collect_rows, assert_rows_equal, sample

FIRST = prose(1, 60)
SECOND = prose(2, 900)
THIRD = prose(3, 25)
OTHER = prose(4, 22)
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>{SECOND}<p>{THIRD}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} Part two {SECOND} {THIRD} End."
LINKS = "<ul>" + '<li><a href="/x">Another page</a></li>' * 6 + "</ul>"
READER_COMMENTS = f"<div><div><b>reader</b> <i>today</i></div><p>{OTHER}</p></div>" * 5

LAYOUTS = {
    "semantic": f"""<html><head><title>x</title><style>p {{}}</style>
        <script>a = "<p>"</script></head>
        <body><header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>Title</h1></header>{BODY}<footer>{OTHER}</footer></article>
        <section id="comments"><article><p>{SECOND}{SECOND}</p></article></section></main>
        <aside>{OTHER}</aside><form><p>{OTHER}</p><textarea>{OTHER}</textarea></form>
        </body></html>""",
    "unnamed boxes": f"""<div>{LINKS}</div><div>{OTHER}</div>
        <div class="x1"><h1>Title</h1>{BODY}</div>
        <div><h3>More</h3>{LINKS}</div><div>{READER_COMMENTS}</div><div>&copy; {OTHER}</div>""",
    "bare boxes": f"""<div>{LINKS}</div><div>{OTHER}</div><div><h1>Title</h1>{BODY}</div>
        <div><h3>More</h3>{LINKS}</div><div>{READER_COMMENTS}</div><div><p>&copy; {OTHER}</p></div>""",
    "table": f"""<table><tr><td colspan=2>{LINKS}<tr><td>{LINKS}<td><h1>Title</h1>{BODY}
        <td>{OTHER}<tr><td>{OTHER}</table>""",
    "title outside": f"""{LINKS}<div><h1>Title</h1><div class="shareBar">Share this</div>
        <div class="story">{BODY}</div></div><div class="cookie-notice">{OTHER}</div>""",
    "sections and adverts": f"""<div><h1>Title</h1><section><p>{FIRST}</p></section>
        <div class="ad-slot">{OTHER}</div><section><h2>Part two</h2><p>{SECOND}</p>{LINKS}</section>
        <section><p>{THIRD}</p><p hidden>{OTHER}</p><p>End.</p></section></div>{LINKS}""",
    "misnamed wrappers": f"""<form><div class="with-sidebar"><div><h1>Title</h1>{BODY}</div>
        <div class="sidebar">{OTHER}</div></div></form>""",
    "long discussion": f"""{LINKS}<div class="x1"><h1>Title</h1>{BODY}</div>
        <div class="x2"><h3>Readers say</h3>{READER_COMMENTS * 20}</div>""",
    "boxes as paragraphs": f"""<div class="post"><header><h1>Title</h1></header>
        <div class="a">{FIRST}</div><h2>Part two</h2><div class="b">{SECOND}</div>
        <div class="c">{THIRD}<br>End.</div></div><div>{OTHER}</div>""",
    "inline adverts": f"""{LINKS}<div><h1>Title<span hidden> <span>x</span> y</span></h1>
        <p>{FIRST} <span class="ad">Buy <b>now</b></span></p><h2>Part two</h2>
        <p><ins class="advert">Sale</ins>{SECOND}<span style="display: none">unclosed
        <p><span class="lead">{THIRD}</span></p><p>End.</p></div>""",
    "states as class names": f"""<div class="page has-sidebar no-ads">{LINKS}
        <div class="text category-social"><h2>Title</h2>{BODY}</div>
        <div class="sidebar">{OTHER}</div></div>""",
    "article named after its comments": f"""<article class="comments-open"><h1>Title</h1>{BODY}
        </article><div id="comments">{READER_COMMENTS * 20}</div>""",
    "furniture inside the article": f"""<article><h1>Title</h1><div class="toolbar">Print</div>
        {BODY}<div class="copyright">{OTHER}</div><div class="recommended">{OTHER}</div>
        <div class="commentlist">{READER_COMMENTS}</div><p aria-hidden="true">{OTHER}</p></article>""",
    "page inside a form": f"""<form><nav>{LINKS}</nav><div><h2>Title</h2>{BODY}</div>
        <footer>{OTHER}</footer></form>""",
    "every block in a box": f"""{LINKS}<div><div class="k"><h1>Title</h1></div>
        <div class="k"><p>{FIRST}</p></div><div class="k"><h2>Part two</h2></div>
        <div class="k"><p>{SECOND}</p></div><div class="k"><p>{THIRD}</p></div>
        <div class="k"><p>End.</p></div></div>{LINKS}<div>{OTHER}</div>""",
    "site name as h1": f"""<div><h1><a href="/">Site</a></h1></div>
        <div><h2>Title</h2>{BODY}</div><div>{LINKS}</div>""",
    "flat": f"{LINKS}<h1>Title</h1>{BODY}{LINKS}",
    "broken": f"<![odd]></div></p><div><h1>Title</h2><b>{BODY}<!-- <p>x</p> --><a href='cut off",
}


SPLIT_LAYOUTS = {
    "sections with ids": """<main><h1>T</h1><section id="a">{a}</section>
        <section id="b">{b}</section><section id="c">{c}</section></main><div>{other}</div>""",
    "differently named boxes": """{links}<div><h1>T</h1><div id="part1">{a}</div>
        <div class="ad">{other}</div><div id="part2">{b}</div>{links}<div class="end">{c}</div>
        <div><h3>More</h3>{links}</div></div><div>{remarks}</div>""",
    "boxes at different depths": """<main><div><h1>T</h1></div>{links}<div><div id="a">{a}</div>
        <section><div>{b}</div></section></div>{c}<aside>{other}</aside></main>""",
    "boxes straight in the page": """{links}<h1>T</h1><div id="part1">{a}</div>
        <div id="part2">{b}</div><section>{c}</section>{links}{remarks}<div>{other}</div>""",
    "title in the first section": """<section id="a"><h1>T</h1>{a}</section>
        <section id="b">{b}</section>{links}<section id="c">{c}</section><div>{other}</div>""",
    "title in the first box": """{links}<div id="part1"><h1>T</h1>{a}</div><div id="part2">{b}</div>
        <div><div id="part3">{c}</div></div>{links}<div><p>{other}</p></div>""",
    "entries as articles": """<main><h1>T</h1><article>{a}</article><article>{b}</article>
        <article>{c}</article><div>{remarks}</div></main>""",
    "articles in an article": """<article><h1>T</h1><article>{a}</article><article>{b}</article>
        {c}</article><div>{other}</div>""",
    "no top heading": """{links}<div id="part1"><h2>T</h2>{a}</div><div id="part2">{b}</div>
        <div id="part3">{c}</div><div>{other}</div>""",
}


def extract(spark, sources):
    result_df = extract_main_text(
        pages(spark, [(n, None, page) for n, page in enumerate(sources)])
    )
    return [row["text"] for row in collect_rows(result_df.orderBy("page_id"))]


def test_extracts_same_article_from_every_layout(spark):
    texts = extract(spark, LAYOUTS.values())
    assert [name for name, text in zip(LAYOUTS, texts) if text != ARTICLE] == []


@pytest.mark.parametrize(
    "words", [(500, 500, 500), (900, 40, 30), (30, 900, 40), (40, 30, 900)]
)
def test_extracts_full_article_split_across_containers(spark, words):
    bodies = {
        name: prose(seed, count)
        for seed, (name, count) in enumerate(zip("abc", words), 5)
    }
    parts = {name: f"<h2>{name}</h2><p>{body}</p>" for name, body in bodies.items()}
    parts |= {"links": LINKS, "other": OTHER, "remarks": READER_COMMENTS}
    expected = " ".join(["T", *(f"{name} {body}" for name, body in bodies.items())])
    texts = extract(spark, [page.format(**parts) for page in SPLIT_LAYOUTS.values()])
    assert [name for name, text in zip(SPLIT_LAYOUTS, texts) if text != expected] == []


A, B, C = (prose(seed, 60) for seed in (11, 12, 13))
MENU, PA, PB, PC = f"<nav>{LINKS}</nav>", *(f"<p>{text}</p>" for text in (A, B, C))
TOPICS = [
    "market-share",
    "related-work",
    "social-media",
    "cookie-dough",
    "menu-planning",
]
COMMENT_SECTIONS = [
    f"<section><h2>3 Comments</h2>{PC}{PC}{PC}</section>",
    f"<h3>Leave a reply</h3>{PC}",
    f'<div id="disqus_thread">{PC}{PC}{PC}</div>',
    f'<div class="discussion">{PC}</div>',
    f'<div class="comments-area"><article><h3>Ann</h3>{PC}{PC}{PC}</article></div>',
]
ARTICLE_VARIANTS = [
    *(
        f'<article><h1>T</h1>{PA}<section id="{name}">{PB}</section></article>'
        for name in TOPICS
    ),
    *(f"<main><h1>T</h1>{PA}{PB}{comments}</main>" for comments in COMMENT_SECTIONS),
    *(
        f"<main><article><h2>T</h2>{PA}{PB}</article>{comments}</main>"
        for comments in COMMENT_SECTIONS
    ),
    f'<article><h1>T</h1>{PA}<section id="discussion">{PB}</section></article>',
    f'<main><h1>T</h1><div class="post-body share-enabled">{PA}{PB}</div></main>',
    f'<main><h1>T</h1>{PA}<div class="post-body comments-enabled">{PB}</div></main>',
    f'<div class="content-sidebar-wrap"><article><h2>T</h2>{PA}{PB}</article></div>',
    f'<form><div class="sidebar-left"><h2>T</h2>{PA}{PB}<div class="sidebar">{PC}</div></div>',
    f"<form><div><h2>T</h2>{PA}{PB}</div></form>",
    f"<div><button>Menu</div><article><h1>T</h1>{PA}{PB}</article>",
    f"<article><h1>T</h1>{PA}<object data=x>{PB}</article>",
    f"<article><h1>T</h1>{PA}<div><noscript><div>On</div>ly</div>{PB}</article>",
    f"<article><h1>T</h1>{PA}<object><object>{PC}</object>{PC}</object>{PB}</article>",
    f'<article><h1>T</h1><p><a href="/x">{A}</a></p><p><a href="/y">{B}</a></p></article>',
    f'<article><h1>T</h1>{PA}<div class="ad-slot">{PC}</div>{PB}<aside>{PC}</aside></article>',
    f'<div class="cookie-bar">{PC}</div><h1>T</h1>{PA}{PB}<div class="site-footer">{PC}</div>',
    f'<div><h2>T</h2>{PA}{PB}</div><div class="newsletter-box">{PC}{PC}</div>',
    f"""<main><article><h1>T</h1>{PA}{PB}</article>
        <article><h2><a href="/next">Next</a></h2><p>{OTHER}</p></article></main>""",
]


@pytest.mark.parametrize("menu", ["", MENU])
def test_keeps_article_and_drops_comments_despite_misleading_or_malformed_markup(menu):
    assert [
        page
        for page in ARTICLE_VARIANTS
        if extract_page_text(menu + page) != f"T {A} {B}"
    ] == []


def test_keeps_additional_articles_short_sections_tables_and_linked_lines():
    table = '<table><tr class="header"><th>Year<th>Rent<tr><td><a href="/y">2024</a><td>9</table>'
    section = '<section id="related-work"><h2>Related work</h2><p>None.</p></section>'
    cases = {
        f"<main><article><h1>T</h1>{PA}</article><article><h1>2</h1>{PB}</article></main>": "2",
        f"<div><article><h1>T</h1>{PA}</article></div><article><h1>2</h1>{PB}</article>": "2",
        f"<div><h1>T</h1>{PA}</div><div><h1>2</h1>{PB}</div>": "2",
        f"<article><h1>T</h1>{PA}{section}{PB}</article>": "Related work None.",
        f'<article><h1>T</h1>{PA}<h2 id="social-media">Social media</h2>{PB}': "Social media",
        f'<div><h1>T</h1>{PA}<h2 id="market-share">Market share</h2>{PB}</div>': "Market share",
        f"<article><h1>T</h1>{PA}{table}{PB}</article>": "Year Rent 2024 9",
        f'<div><h1>T</h1>{PA}<table><tr class="header"><td>Year</table>{PB}</div>': "Year",
        f'<div><h1>T</h1>{PA}<p><a href="/r">The full report</a></p>{PB}</div>': "The full report",
    }
    assert [extract_page_text(MENU + page) for page in cases] == [
        f"T {A} {x} {B}" for x in cases.values()
    ]


@pytest.mark.parametrize(
    "notice",
    [
        f"<div>We use cookies to improve this site. {A} <button>OK</button></div>",
        f"<div><p>This website uses cookies.</p><p>{A}</p></div>",
        f'<div class="cookie-notice"><h2>Your choice</h2>{PA}</div>',
        f"<div>{OTHER}</div>",
        f"<aside><h2>About us</h2>{PA}</aside><footer>{PB}</footer>",
        "<form><p>Sign in to go on</p><p>Name <input></p></form>",
    ],
)
def test_boilerplate_only_page_yields_empty_text(notice):
    assert extract_page_text(MENU + notice) == ""


def reference_dense_lines(html_lines: list[str]) -> list[bool]:
    """Flag dense lines by smoothing and thresholding each line's text-to-tag ratio."""
    ratios = [len(re.sub("<[^>]*>", "", line)) / line.count("<") for line in html_lines]
    kernel = {offset: math.exp(-(offset**2) / 2) for offset in range(-3, 4)}
    densities = [
        math.log1p(
            sum(kernel.get(m - n, 0) * r for m, r in enumerate(ratios))
            / sum(kernel.values())
        )
        for n in range(len(ratios))
    ]
    centroid = max(densities)
    for _ in densities:
        centroid = fmean(density for density in densities if density >= centroid / 2)
    return [density >= centroid / 2 for density in densities]


@pytest.mark.parametrize("seed", range(20))
def test_selected_regions_match_reference_clustering(seed):
    rng, containers = random.Random(seed), []
    for index in range(12):
        paragraphs = [prose(seed + index, rng.choice([1, 3, 9, 80])) for _ in range(3)]
        tag_prefix = "<p>" + "<b></b>" * rng.choice([0, 2, 30])
        title = f"</article><article><h1>{index}</h1>"
        containers.append([title, *(f"{tag_prefix}{text}</p>" for text in paragraphs)])
    html_lines = [line for lines in containers for line in lines]
    is_dense = np.reshape(reference_dense_lines(html_lines), (len(containers), -1))[
        :, 1:
    ].any(axis=1)
    expected_html = " ".join(
        line for lines, dense in zip(containers, is_dense) if dense for line in lines
    )
    assert extract_page_text("".join(html_lines)) == re.sub(
        "<[^>]*>", "", expected_html
    )


def test_density_clustering_drops_unlabelled_calendar(monkeypatch):
    calendar = "<div>" + "<p><span><b>Monday</b> <i>12</i></span></p>" * 200 + "</div>"
    page = f"<div><h2>T</h2>{PA}{PB}</div>{LINKS}{calendar}"
    assert extract_page_text(page) == f"T {A} {B}"
    monkeypatch.setattr(
        extraction, "dense_lines", lambda counts, *_: np.ones(len(counts), bool)
    )
    assert "Monday" in extract_page_text(page)


def test_random_malformed_html_yields_clean_text():
    rng = random.Random(1)
    tags = "div p h1 h2 article main section nav form button object a li td header aside".split()
    parts = [
        template % tag
        for tag in tags
        for template in ("<%s>", "</%s>", '<%s class="share-x" href>')
    ]
    parts += [A, OTHER, "word", "3 Comments", "We use cookies", LINKS] * 4
    for _ in range(3000):
        text = extract_page_text("".join(rng.choices(parts, k=rng.randrange(25))))
        assert text == " ".join(text.split()) and "<" not in text


def test_normalises_entities_whitespace_and_inline_markup(spark):
    page = "<p> Fish&nbsp;&amp;\n\t<b>chi</b>ps&#33;<br>See <a href=x>&lt;this&gt;</a>, R&D</p>"
    assert extract(spark, [page]) == ["Fish & chips! See <this>, R&D"]


def test_handles_empty_deeply_nested_and_large_pages(spark):
    cases = dict.fromkeys([None, "", LINKS, "<script>1"], "") | {
        "plain text": "plain text"
    }
    cases |= {
        "<div>" * 5000 + "deep": "deep",
        "<p>word" * 50_000: " ".join(["word"] * 50_000),
    }
    assert extract(spark, cases) == list(cases.values())


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark):
    result_df = extract_main_text(pages(spark, [(None, "u", "<p>a</p>")] * 2))
    assert collect_rows(result_df) == [{"page_id": None, "url": "u", "text": "a"}] * 2
    assert extract_main_text(pages(spark, [])).count() == 0


def test_main_texts_query_matches_reference_on_sample(run, data_dir):
    expected = []
    for page_id, url, source in sample(data_dir, "pages", "page_id", "url", "html"):
        article = "".join(
            re.findall("<article>(.*)</article>", source or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append(
            {"page_id": page_id, "url": url, "text": text, "n_chars": len(text)}
        )
    assert_rows_equal(run(queries.main_texts), expected)
