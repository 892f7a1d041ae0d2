"""Tests for HTML template inference. All pages, hosts and reader comments are synthetic."""

import html
import re
from collections import Counter

import pytest

from plantlytics.llm.html_templates import (
    TemplateToken,
    infer_templates,
    extract_main_text,
    extract_page_text,
    find_valid_classes,
)
from plantlytics.llm.html_tokens import parse_page
from plantlytics.llm.queries import page_texts, read_corpus
from tests.llm.corpus import (
    preserves_passthrough_columns,
    prose,
    collect_multiset,
    with_clashing_columns,
)
from tests.support import collect_by_key, get_sample_data_dir


def make_pages(spark, rows):
    return spark.createDataFrame(
        list(rows), "page_id long, url string, html string"
    ).coalesce(3)


def article(n):
    return [
        prose(("title", n), 5),
        *(prose((n, p), 8 if n == 3 else 70) for p in range(1 + n % 3)),
    ]


def unlabelled_page(n):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    title, *paragraphs = article(n)
    comments = "".join(
        f'<div class="r"><div class="u">{prose((n, c, 1), 1)}</div><p>{prose((n, c, 2), 30)}</div>'
        for c in range(n % 5)
    )
    return f"""<html><body><div class="t"><p>{prose("welcome", 300)}</p></div>
        <div class="m"><a href="/">Home</a> <a href="/{n}">{prose(("link", n), 90)}</a></div>
        <div id="w{n}"><h1>{title}</h1>
          <div class="b">{"".join(f"<p>{text}</p>" for text in paragraphs)}
            <div class="z">Tell your friends.</div></div>
          <div class="c"><h3>Readers say</h3>{comments}</div></div>
        <div class="s"><p>{prose(("teaser", n), 25)}</p></div></body></html>"""


def labelled_page(n):
    title, *paragraphs = article(n)
    return f"""<header><h1>Daily</h1></header><div class="layout with-sidebar"><main>
        <article><header><h1>{title}</h1></header><div class="adSlot">{prose(("ad", n), 9)}</div>
        <p>{"<p>".join(paragraphs)}<p>Subscribe today.<footer>{n} likes</footer></article>
        <section id="comments"><article><p>{prose(("reader", n), 400)}</article></section>
        </main><aside>{prose(("aside", n), 400)}</aside></div>"""


def test_infers_template_per_host(either_session):
    rows = [
        (n, f"https://Plain.example:8{n}/{n}", unlabelled_page(n)) for n in range(12)
    ]
    rows += [(n, f"http://daily.example/{n}", labelled_page(n)) for n in range(12, 24)]
    rows += [(n, "http://few.example/", unlabelled_page(n)) for n in range(24, 27)]
    result = extract_main_text(make_pages(either_session, rows))
    expected = Counter((n, "\n".join(article(n))) for n in range(27))
    assert collect_multiset(result, "page_id", "text") == expected


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    pages = [unlabelled_page(n) for n in range(12)]
    counts = [Counter(parse_page(page).tokens) for page in pages]
    by_vector = {}
    for token in set().union(*counts):
        by_vector.setdefault(tuple(count[token] for count in counts), set()).add(token)
    expected = [
        sorted(tokens)
        for v, tokens in by_vector.items()
        if len(tokens) > 2 and v.count(0) < 11
    ]
    templates = infer_templates(
        make_pages(spark, [(0, "http://a.example", page) for page in pages])
    )
    classes = templates.groupBy("vector").agg({"token": "collect_list"}).collect()
    assert (
        sorted(sorted(tokens) for _, tokens in classes) == sorted(expected)
        and len(expected) > 1
    )


def test_rejects_interleaved_or_out_of_order_classes():
    page = parse_page("<h1>a</h1><h2>b</h2><h3>c</h3><h4>d</h4>")
    h1, h2, h3, h4 = (element.role for element in page.elements[1:])

    def get_valid_classes(frequent, rare):
        template = {
            token: TemplateToken(1, rank, 9, 0) for rank, token in enumerate(frequent)
        }
        template |= {
            token: TemplateToken(2, rank, 3, 0) for rank, token in enumerate(rare)
        }
        return find_valid_classes(page, template)

    assert get_valid_classes([h1, h4], [h2, h3]) == {1, 2}
    assert get_valid_classes([h1, h3], [h2, h4]) == {1}
    assert get_valid_classes([h4, h1], [h2, h3]) == {2}


def test_duplicate_pages_and_shared_lines_are_not_treated_as_template(spark):
    def make_page(text):
        return f"<nav>{prose(text, 3)}</nav><article><h1>Same</h1><p>Same line.<p>{text}</article>"

    rows = [
        (0, "http://two.example", make_page("one")),
        (1, "http://two.example", make_page("two")),
    ]
    rows += [(2, "http://mirror.example", make_page("all"))] * 15
    expected = {(0, "Same\nSame line.\none"): 1, (1, "Same\nSame line.\ntwo"): 1}
    expected[2, "Same\nSame line.\nall"] = 15
    assert (
        collect_multiset(extract_main_text(make_pages(spark, rows)), "page_id", "text")
        == expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text", "plain text"),
        ("<p>a&amp;b &#233;&#x41;&nbsp;&lt;p&gt;\n\t c", "a&b éA <p> c"),
        ("<p>in<b>line</b> <a href='a>b'>link</a><br>next</p>", "inline link\nnext"),
        (
            '<title>t</title><SCRIPT>s="</p>"</script><style>p{}</style><!-- <p>x -->a < b',
            "a < b",
        ),
        (
            "</div><article><ul><li>one<li>two</ul><table><tr><td>3<td>4",
            "one\ntwo\n3\n4",
        ),
        (
            "<p>seen<span hidden>not</span><p style='display: none'>no<form>no</form>",
            "seen",
        ),
        ("<p>cut <a href='never closed", "cut"),
        ("<p>cut<script>never closed", "cut"),
        ("<nav>only a menu</nav>", ""),
        ("<form><div><p>in a page-wide form</p></div></form>", "in a page-wide form"),
        (
            "<header><h1>Site</h1></header><main><header><h1>A</h1></header><p>text",
            "A\ntext",
        ),
        (
            "<div><p>a</p><ul><li>a long list</ul><p>b</p></div><div>side</div>",
            "a\na long list\nb",
        ),
        (
            "<section><p>long<p>a</section><section><p>b<p>c</section><div>no",
            "long\na\nb\nc",
        ),
        pytest.param("<div>" * 30_000 + "deep" + "</span>" * 30_000, "deep", id="deep"),
    ],
)
def test_extract_page_text_without_template(page, text):
    assert extract_page_text(parse_page(page), {}) == text


def test_edge_case_rows_empty_input_and_column_name_collisions(spark):
    paragraphs = [prose(n, 20) for n in range(20_000)]
    rows = [
        (None, None, None),
        (1, "", ""),
        (1, "no host", "<p>a"),
        (2, None, "<p>".join(paragraphs)),
    ]
    result = extract_main_text(
        with_clashing_columns(make_pages(spark, rows), "text", "host")
    )
    expected = [(None, ""), (1, ""), (1, "a"), (2, "\n".join(paragraphs))]
    assert collect_multiset(result, "page_id", "text") == Counter(
        expected
    ) and preserves_passthrough_columns(result)
    assert extract_main_text(make_pages(spark, [])).collect() == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_extracts_article_text_from_sample_pages(spark, size):
    report = collect_by_key(page_texts(spark, get_sample_data_dir(size)), "page_id")
    for page in read_corpus(spark, get_sample_data_dir(size), "pages").collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(s).split()) for s in fragments))
        )
        assert tuple(report[page.page_id]) == (page.page_id, page.url, text, len(text))
