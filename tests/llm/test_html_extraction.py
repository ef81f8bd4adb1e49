"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

import html
import random
import re
import time
from collections import Counter
from functools import reduce

import pyarrow as pa
import pytest

from dwellmark.llm import html_extraction
from dwellmark.llm.dom import parse_html
from dwellmark.llm.html_extraction import extract_main_text, induce_wrappers
from dwellmark.llm.queries import page_texts
from dwellmark.llm.reading import extract_article_text
from dwellmark.llm.wrappers import Node, match_trees, build_page_wrapper
from tests.llm.support import TextGenerator, make_df, read_sample_rows
from tests.support import row_counts, settings

# Only the first layout uses semantic markup to distinguish content from boilerplate.
LAYOUTS = {
    "marked": """<header><h1>{site}</h1><nav>{menu}</nav></header><div class="cookie-notice">{notice}</div>
        <main><article><h1>{title}</h1>{first}<div class="ad">{advert}</div>{rest}</article>
        <section id="comments">{comments}</section></main><aside>{teasers}</aside><footer>{legal}</footer>""",
    "classes": """<div class="c1">{site}{menu}</div><div class="c2">{notice}</div><div class="c3">
        <div class="c4"><h1>{title}</h1><div class="c5">{first}<p>{legal}</p>{rest}</div>
        <div class="c6">{site}</div></div>
        <div class="c7">{comments}</div><div class="c8">{advert}{teasers}</div></div><div class="c9">{legal}</div>""",
    "bare": """<div>{site}</div><div>{menu}</div><div><h2>{title}</h2>{first}{rest}</div><div>{advert}</div>
        <div>{comments}</div><div>{legal} {legal} {legal}</div>""",
    "table": """<form><table><tr><td>{site}<td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <td>{teasers}{advert}</table></form><p>{legal}""",
    "flat": "{menu}<p>{site}</p><h1>{title}</h1>{first}{rest}<p>{legal}</p>",
    "sections": """<div class="has-sidebar"><div class="top">{menu}</div><div class="story"><h1>{title}</h1>
        <section>{first}</section><div class="k">{notice}</div><section>{rest}</section>{comments}</div>
        <div class="x">{advert}</div></div>""",
}


def pages(spark, records, num_partitions=3):
    return make_df(
        spark,
        records,
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
        num_partitions,
    )


def generate_site(layout_name, num_pages=40):
    """Yield the URL, HTML and expected article text for each page of a synthetic site."""
    generator = TextGenerator(layout_name)

    def render_links(count):
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{generator.text(4)}</a>' for _ in range(count))
            + "</ul>"
        )

    def render_comment():
        return f'<div class="r"><div class="u">{generator.text(2)}</div><p>{generator.text(70)}</p></div>'

    boilerplate = {
        "site": generator.text(6),
        "menu": render_links(6),
        "legal": generator.text(80),
    }
    notices = [generator.text(20) for _ in range(2)]
    for i in range(num_pages):
        title, *paragraphs = generator.text(6), *(
            generator.text(generator.choice([3, 60]))
            for _ in range(generator.randint(2, 7))
        )
        first, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
        page = LAYOUTS[layout_name].format(
            **boilerplate,
            title=title,
            first=first,
            rest="".join(rest),
            notice=generator.choice(notices),
            advert=generator.text(25),
            teasers=render_links(generator.randint(2, 9)),
            comments="".join(render_comment() for _ in range(generator.randrange(7))),
        )
        host = layout_name.upper() if i % 2 else layout_name
        yield f"https://{host}.example:80/{i}", page, " ".join([title, *paragraphs])


@pytest.fixture(scope="module")
def crawl():
    return [
        (page_id, *page)
        for page_id, page in enumerate(
            page for name in LAYOUTS for page in generate_site(name)
        )
    ]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, html_extraction.MAX_BROADCAST_BYTES]
)
def test_extracts_exact_article_text_for_every_layout(
    spark, crawl, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "_SLICE_PAGES", 9)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = row_counts(
            extract_main_text(
                pages(spark, crawl), max_broadcast_bytes=max_broadcast_bytes
            )
        )
    mismatches = result - Counter(
        (page_id, url, article) for page_id, url, _, article in crawl
    )
    assert [url for _, url, _ in mismatches] == []
    assert result.total() == len(crawl)


def reference_extract_articles(html_pages):
    """Extract article text using a wrapper built by sequentially merging every node of every page."""
    wrapper = reduce(
        Node.merge, (build_page_wrapper(parse_html(page))[0] for page in html_pages)
    )
    wrapper = Node.from_json(wrapper.to_json())
    return [extract_article_text(page, wrapper) for page in html_pages]


def test_distributed_induction_matches_sequential_merge(spark):
    html_pages = [
        page.replace("<p>", f'<p id="own{i}x">', 1)
        for i, (_, page, _) in enumerate(generate_site("classes", 60))
    ]
    result_df = extract_main_text(
        pages(
            spark, [(i, "http://a.example", page) for i, page in enumerate(html_pages)]
        )
    )
    assert row_counts(result_df, "page_id", "text") == Counter(
        enumerate(reference_extract_articles(html_pages))
    )


@pytest.mark.parametrize("size", [19, 20, 1000])
@pytest.mark.parametrize("name", LAYOUTS)
def test_extraction_is_independent_of_host_page_count(name, size):
    _, html_pages, articles = zip(*generate_site(name, size))
    assert reference_extract_articles(html_pages) == list(articles)


@pytest.mark.parametrize("depth", [70, 3000])
@pytest.mark.parametrize("name", ["marked", "classes"])
def test_extraction_is_independent_of_dom_depth(name, depth):
    _, html_pages, articles = zip(*generate_site(name, 10))
    assert reference_extract_articles(
        ["<div>" * depth + page for page in html_pages]
    ) == list(articles)


# Square brackets mark the expected article text.
EDGE_CASE_LAYOUTS = {
    "class that mentions comments": '<article class="post comments-open"><h2>[{title}]</h2><p>[{text}]</article>',
    "article named like furniture": '<article class="sponsored"><h2>[{title}]</h2><p>[{text}]</article>',
    "category as a class": '<h1>Site</h1><div class="post social"><h2>[{title}]</h2><p>[{text}]</div>',
    "ids made from headings": """<article><h1>[{title}]</h1><section id="social-security"><p>[{text}]</section>
        <h2 id="market-share">[{label}]</h2><p>[{more}]<h2 id="advertising">[{other}]</h2></article>""",
    "sections with ids": """<div><h2>[{title}]</h2><section id="social-security"><p>[{text}]</section>
        <section id="share-prices"><p>[{more}]</section></div>""",
    "field with two values": """<article><h1>[{title}]</h1><p>[{text}]</p>
        <div class="verdict">[Recommended: {verdict}]</div><p class="note">[{verdict}]</p></article>""",
    "numbered steps": '<div class="story"><h2>[{title}]</h2><p>[{other}]</p>{numbered}</div>',
    "labelled steps": '<div class="story"><h1>[{title}]</h1><p>[{text}]</p>{labelled}</div>',
    "steps on some pages": "<article><h1>[{title}]</h1><p>[{text}]</p>{sometimes}</article>",
    "huge menu": '<div>{menu}</div><article><h1>[{title}]</h1><p>[{text}]<p class="legal">Same on every page</article>',
}


@pytest.mark.parametrize("name", EDGE_CASE_LAYOUTS)
def test_preserves_content_that_resembles_boilerplate(name):
    generator, html_pages = TextGenerator(name), []
    step_template = '<div class="step"><div class="n">[{}]</div><p>[{}]</p></div>'
    menu = "".join(
        f'<div class="entry{n}x"><a href="/">{generator.text(2)}</a></div>'
        for n in range(1100)
    )
    for i in range(20 if name == "huge menu" else 1000):
        steps = [generator.text(30) for _ in range(generator.randint(1, 5))]
        labelled_steps = "".join(
            step_template.format(generator.text(2), text) for text in steps
        )
        fields = {
            **{
                key: generator.text(n)
                for key, n in {
                    "title": 5,
                    "text": 60,
                    "more": 50,
                    "label": 3,
                    "other": 4,
                }.items()
            },
            "verdict": ["Yes", "No"][i % 2],
            "numbered": "".join(
                step_template.format(f"Step {n}", text)
                for n, text in enumerate(steps, 1)
            ),
            "sometimes": labelled_steps * (i % 2),
        }
        html_pages.append(
            f"<nav>Home</nav>{EDGE_CASE_LAYOUTS[name].format(**fields, labelled=labelled_steps, menu=menu)}<p>Legal notice"
        )
    for size in (19, 20, len(html_pages)):
        assert reference_extract_articles(html_pages[:size]) == [
            " ".join(re.findall(r"\[.*?]", page)) for page in html_pages[:size]
        ]


def test_recrawled_articles_are_not_treated_as_boilerplate():
    _, html_pages, articles = zip(*generate_site("sections", 30))
    html_pages = [
        page.replace("<h1>", f'<h1 id="own{i}x">') for i, page in enumerate(html_pages)
    ]
    assert reference_extract_articles(html_pages * 4) == list(articles) * 4


def test_heavily_duplicated_article_is_not_treated_as_boilerplate():
    _, html_pages, articles = zip(*generate_site("sections", 30))
    for i in range(30):
        assert reference_extract_articles([*html_pages, *[html_pages[i]] * 15]) == [
            *articles,
            *[articles[i]] * 15,
        ]


def test_non_semantic_layouts_require_a_wrapper():
    assert all(
        extract_article_text(page, None) != article
        for name in ("classes", "flat")
        for _, page, article in generate_site(name)
    )


def test_wrappers_are_independent_of_partitioning(spark, crawl):
    assert row_counts(induce_wrappers(pages(spark, crawl, 1))) == row_counts(
        induce_wrappers(pages(spark, crawl[::-1], 5))
    )


def test_unique_page_structures_keep_wrapper_bounded_and_preserve_text(spark):
    generator = TextGenerator(3)
    articles = {page_id: generator.text(30) for page_id in range(100)}
    layout = '<div><p>Same on every page</p><p class="own{}x">{}</p></div>'
    pages_df = pages(
        spark,
        [
            (page_id, "http://a.example", layout.format(page_id, text))
            for page_id, text in articles.items()
        ],
    )
    wrappers_df = induce_wrappers(pages_df)
    assert [
        node.label for node in Node.from_json(wrappers_df.first().wrapper).walk()
    ] == ["body", "div", "#text"]
    assert row_counts(
        extract_main_text(pages_df, wrappers_df), "page_id", "text"
    ) == Counter(articles.items())


def test_removes_boilerplate_after_page_specific_nodes_on_large_host(spark):
    generator = TextGenerator(4)
    articles = {
        page_id: (generator.text(5), generator.text(30)) for page_id in range(1000)
    }
    layout = '<article><h2 class="own{}x">{}</h2><p>{}</p><p class="legal">Same on every page</p></article>'
    records = [
        (page_id, "http://a.example", layout.format(page_id, *parts))
        for page_id, parts in articles.items()
    ]
    result = row_counts(extract_main_text(pages(spark, records)), "page_id", "text")
    mismatches = result - Counter(
        (page_id, " ".join(parts)) for page_id, parts in articles.items()
    )
    assert (mismatches.total(), result.total()) == (0, len(articles))


def test_long_child_lists_are_fully_aligned():
    sections = [
        f'<h2 class="q">title {i}</h2><p class="a">text {i}</p>' for i in range(1500)
    ]
    full_tree, suffix_tree = (
        build_page_wrapper(parse_html("".join(subset)))[0]
        for subset in (sections, sections[400:])
    )
    pairs = match_trees(suffix_tree, full_tree)
    assert len(pairs) == len(list(suffix_tree.walk()))
    assert all(left.constant == right.constant for left, right in pairs)


def test_tree_matching_weight_matches_dynamic_programming_reference():
    rng = random.Random(2)

    def generate_tree(label, depth):
        children = [
            generate_tree(rng.choice("abc"), depth - 1)
            for _ in range(rng.randrange(6) if depth else 0)
        ]
        return Node(label, constant={rng.choice("uvwxyz"): 1}, children=children)

    def pair_weight(left, right):
        return 1000 + (left.constant == right.constant)

    def reference_weight(left, right):
        if left.label != right.label:
            return 0
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row, row = row, [0]
            for j, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + reference_weight(left_child, right_child),
                    )
                )
        return pair_weight(left, right) + row[-1]

    for _ in range(500):
        left, right = generate_tree("a", 3), generate_tree("a", 3)
        assert sum(
            pair_weight(*pair) for pair in match_trees(left, right)
        ) == reference_weight(left, right)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [-1, html_extraction.MAX_BROADCAST_BYTES]
)
def test_edge_case_rows(spark, max_broadcast_bytes):
    duplicate_html = "<div><a href=/>Home</a></div><div><p>The same story</p><p>on every page</p></div>"
    long_page_words = TextGenerator(1).words(20_000)
    cases = [
        ((1, "http://a.example/", None), ""),
        ((2, "http://a.example/", ""), ""),
        ((3, None, "<p>no address"), "no address"),
        ((None, "::", "plain text"), "plain text"),
        (
            (
                4,
                "http://long.example",
                "".join(f"<p>{word}" for word in long_page_words),
            ),
            " ".join(long_page_words),
        ),
        *[
            (
                (5, "http://copies.example/", duplicate_html),
                "The same story on every page",
            )
        ]
        * 30,
    ]
    result_df = extract_main_text(
        pages(spark, [page for page, _ in cases]), None, max_broadcast_bytes
    )
    assert row_counts(result_df) == Counter((*page[:2], text) for page, text in cases)
    assert extract_main_text(pages(spark, []), None, max_broadcast_bytes).count() == 0


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#x20AC; &copy x&nbsp;y",
            "a &amp; <b> é€ © x y",
        ),
        (
            "<p> in<b>line</b>\n\t<a href='>'>link</a> stays<br>next</p><p>block",
            "inline link stays next block",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>no -->1 < 2",
            "1 < 2",
        ),
        (
            "<P>shown<SPAN hidden>no <span>nor</span> this</SPAN>too<form>never</form>",
            "shown too",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>" * 5000 + "<nav>menu</nav><p>deep<div class=ad>buy</div>", "deep"),
        ("<div>first of equals</div><div>other of equals</div>", "first of equals"),
    ],
    ids=range(9),
)
def test_extracts_single_page_without_wrapper(page, text):
    assert extract_article_text(page, None) == text


def test_handles_malformed_html_within_time_limit():
    rng = random.Random(1)
    fragments = [
        *"<>/=\"' &#;x",
        "<div",
        "<p>",
        "</div>",
        "<li class=",
        "<!--",
        "<td>",
        "<h1>",
        "<nav>",
        "<a href>",
        "<b",
    ]
    fuzzed_pages = ["".join(rng.choices(fragments, k=60)) for _ in range(1000)]
    start_time = time.process_time()
    for page in [
        *fuzzed_pages,
        *(fragment * 20_000 for fragment in fragments),
        "&#" + "9" * 5000,
        "<div class='" + "-1" * 20_000 + "x'>",
    ]:
        extract_article_text(page, build_page_wrapper(parse_html(page))[0])
    assert time.process_time() - start_time < 30


def test_tree_matching_preserves_order_and_merge_retains_both_trees():
    left, _ = build_page_wrapper(
        parse_html("<nav>a</nav><div>b</div><div><h1>c</h1>d</div><footer>e</footer>")
    )
    right, _ = build_page_wrapper(
        parse_html("<footer>e</footer><div><h1>x</h1>y</div><aside>z</aside>")
    )
    assert [left_node.label for left_node, _ in match_trees(left, right)] == [
        "body",
        "div",
        "h1",
        "#text",
        "#text",
    ]
    shapes = {child.shape for child in left.children + right.children}
    merged = left.merge(right)
    assert {child.shape for child in merged.children} == shapes
    assert [child.pages for child in merged.children] == [1, 1, 1, 2, 1, 1]


def test_query_extracts_articles_from_sample_data(spark, small_data):
    expected = []
    for page_id, url, page in read_sample_rows(
        small_data, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert row_counts(page_texts(spark, small_data)) == Counter(expected)
