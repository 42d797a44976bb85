"""Test main text extraction from HTML. All pages, well-formed or malformed, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import queries
from tallycast.llm.html_blocks import page_blocks
from tallycast.llm.html_extraction import extract_main_text, remove_template_blocks
from tallycast.llm.suffix_array import count_pages_sharing_ngrams, suffix_array
from tallycast.llm.words import sizes_to_offsets
from tests.llm.corpora import make_documents_df, prose, read_table_rows
from tests.support import assert_rows_equal

PAGE_SCHEMA = "page_id bigint, url string, html string"
WELCOME = "Welcome to the best daily paper in town"
APPEAL = "Please support our work with a small monthly gift"


def extract_site_texts(pages):
    return [
        "\n\n".join(block.text for block in blocks)
        for blocks in remove_template_blocks(list(map(page_blocks, pages)))
    ]


def make_non_semantic_page(*paragraphs):
    """Build a page with no semantic markup to identify the article."""
    return "".join(
        f"<div>{text}</div>"
        for text in ["Home", "Sport", "Weather", WELCOME, *paragraphs, APPEAL]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 40))
def test_suffixes_are_sorted(tokens, depth):
    order, _ = suffix_array(np.array(tokens, int), depth)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5), st.integers(1, 5))
def test_shared_ngrams_are_counted_by_distinct_pages(pages, size):
    def reference_page_count(page, pos):
        ngrams = [
            page[start : start + size]
            for start in range(len(page) - size + 1)
            if start <= pos < start + size
        ]
        return max([1, *(sum(ngram in other for other in pages) for ngram in ngrams)])

    tokens = np.array(list(map(ord, "".join(pages))), int)
    offsets = sizes_to_offsets(list(map(len, pages)))
    assert count_pages_sharing_ngrams(tokens, offsets, size).tolist() == [
        reference_page_count(page, n) for page in pages for n in range(len(page))
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&nbsp;\n c<b>d</b><br>e<P>f < g",
            "a&b <i> é cd e\n\nf < g",
        ),
        (
            '<title>t</title><script>s="</p>"</script><!-- <p>c --><style>p{}</style><p title="a>b">x',
            "x",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f</footer>",
            "x",
        ),
        (
            "<p>out</p><article><header><h1>t</h1></header><p>x<div class='top-ad'>ad</div>y</article>",
            "t\n\nx\n\ny",
        ),
        (
            "<main><p>x</p><section id=comments><article>first!</article></section></main><p>out",
            "x",
        ),
        (
            "<form><div class='sidebar-layout'><article>x<p hidden>h</article><p>side</div></form>",
            "x",
        ),
        (
            "<div class='has-comments'><ul><li><a href=/>Home</a> |<li>see <a href=/a>this</a></ul></div>",
            "see this",
        ),
        ("<article><p>cut <b>off</i> in the <a href='mid", "cut off in the"),
        ("x<script>never closed", "x"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a b='" * 20_000, "deep"),
    ],
    ids="text raw furniture article comments wrappers links cut unclosed hostile".split(),
)
def test_single_page_extraction_uses_markup(page, expected):
    assert extract_site_texts([page]) == [expected]


def test_detects_template_without_semantic_markup():
    articles = [[prose(seed), prose(99) if seed < 2 else "Yes."] for seed in range(6)]
    articles = [
        [first, second, prose(50 + i)] for i, (first, second) in enumerate(articles)
    ]
    assert extract_site_texts(
        [make_non_semantic_page(*parts) for parts in articles]
    ) == list(map("\n\n".join, articles))


def test_article_blocks_are_removed_only_if_shared_by_nearly_all_pages():
    articles = [[prose(seed), *[WELCOME] * (seed % 2)] for seed in range(10)]
    pages = ["<article><p>" + "<p>".join([*parts, APPEAL]) for parts in articles]
    assert extract_site_texts(pages) == list(map("\n\n".join, articles))


def test_near_duplicate_pages_keep_their_text():
    pages = [f"<article><p>{prose(0)}<p>edition {i}" for i in range(10)]
    assert extract_site_texts(pages) == [
        f"{prose(0)}\n\nedition {i}" for i in range(10)
    ]


def test_handles_edge_cases_and_host_split_across_groups(spark):
    site = [
        (
            n,
            f"https://user@News.example:80/{n}",
            make_non_semantic_page(prose(n)),
            prose(n),
        )
        for n in range(90)
    ]
    full_text = "\n\n".join(["Home", "Sport", "Weather", WELCOME, "x", APPEAL])
    cases = [
        *site,
        *site[:1] * 3,
        (None, "news.example/long", f"<article>{prose(1, 30_000)}", prose(1, 30_000)),
        (100, "http://other.example/", make_non_semantic_page("x"), full_text),
        (101, None, make_non_semantic_page("x"), full_text),
        (102, "http://blank.example/", None, ""),
        (103, "", "", ""),
    ]
    pages_df = make_documents_df(
        spark, [case[:3] for case in cases], PAGE_SCHEMA
    ).withColumnRenamed("score", "text")
    assert_rows_equal(
        extract_main_text(pages_df, group_bytes=100_000),
        [(*case[:2], case[3]) for case in cases],
    )
    assert extract_main_text(make_documents_df(spark, [], PAGE_SCHEMA)).collect() == []


@pytest.mark.parametrize("group_bytes", [1, 3000, 1 << 30])
def test_ngrams_are_counted_per_host_regardless_of_group_size(spark, group_bytes):
    def make_article(*parts):
        return "<article><p>" + "<p>".join(parts)

    def make_page_parts(n_with_appeal):
        return [[prose(n), *[APPEAL] * (n < n_with_appeal)] for n in range(20)]

    sites = {
        "enough": [(make_article(*parts), parts[0]) for parts in make_page_parts(18)],
        "too-few": [
            (make_article(*parts), "\n\n".join(parts)) for parts in make_page_parts(17)
        ],
        "section": [
            ("<p>".join(["", *parts]), parts[0]) for parts in make_page_parts(3)
        ],
        "quoted": [
            ("<p>".join(["", *parts]), "\n\n".join(parts))
            for parts in make_page_parts(2) * 2
        ],
        "copies": [
            (f"{make_non_semantic_page(prose(min(n, 2)))}<aside>{n}", prose(min(n, 2)))
            for n in range(50)
        ],
        "mixed": [
            (f"<p>{prose(99)}<p>{APPEAL}", prose(99)),
            (None, ""),
            *((make_article(*p), p[0]) for p in make_page_parts(20)),
        ],
        "reprints": [
            (make_article(prose(0), str(n)), f"{prose(0)}\n\n{n}") for n in range(10)
        ],
    }
    cases = [
        (n, f"http://{name}.example/{n}", *page)
        for name, site in sites.items()
        for n, page in enumerate(site)
    ]
    pages_df = make_documents_df(
        spark, [case[:3] for case in cases], PAGE_SCHEMA
    ).repartition(3)
    assert_rows_equal(
        extract_main_text(pages_df, group_bytes=group_bytes),
        [(*case[:2], case[3]) for case in cases],
    )
    for site in sites.values():
        assert extract_site_texts([page or "" for page, _ in site]) == [
            text for _, text in site
        ]


def test_main_texts_query_returns_article_for_each_sample_page(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_rows_equal(
        queries.main_texts(spark, sample_dir),
        [(*p[:2], extract_article(p[2]), len(extract_article(p[2]))) for p in pages],
    )
