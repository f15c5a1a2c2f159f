"""Tests for wrapper inference and article extraction. All sites and content are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpus import pages, generate_text
from trialmetry.llm import queries
from trialmetry.llm.article import extract_article_texts
from trialmetry.llm.html_extraction import extract_main_text, infer_site_wrappers
from trialmetry.llm.markup import parse_html
from trialmetry.llm.wrappers import infer_wrapper, format_wrapper

LAYOUTS = {
    "semantic": """<header><h1>Daily Site</h1></header><nav>{menu}</nav>{notice}<main><article>
        <header><h1>{title}</h1></header>{lead}<aside>{advert}</aside>{rest}<footer>Tags</footer>
        </article><section id="comments"><h2>Comments</h2>{articles}</section></main>
        <aside><p>{teaser}</p></aside>{form}<footer><p>{legal}</p></footer>""",
    "classes": """<div class="page has-sidebar"><div id="topMenu">{menu}</div>{notice}
        <div class="post post-{n}"><h1>{title}</h1><div class="entry-content">{lead}
        <div class="ad-slot">{advert}</div>{rest}</div><div class="comments">{comments}</div></div>
        <div class="sidebar"><p>{teaser}</p></div></div><div class="footer">{legal}</div>""",
    "opaque": """<div class="a1">{menu}</div>{notice}<div class="a2"><div class="a3">
        <h1>{title}</h1>{lead}<div class="a4">Advertisement: buy our things</div>{rest}
        <div class="a5">{comments}</div></div><div class="a6"><p>{teaser}</p>{menu}</div></div>
        <div class="a7">{legal}</div>""",
    "unnamed": """<div>{menu}</div>{notice}<div><div><h1>{title}</h1>{lead}{rest}</div>
        <div>{comments}</div></div><div><p>{teaser}</p></div>{form}<div><p>{legal}</p></div>""",
    "named site": """<div class="t"><h1>Daily Site</h1>{menu}</div><div class="u"><h2>{title}</h2>
        {lead}{rest}<p>Subscribe for more!</p></div><div class="v">{articles}</div>""",
    "split": """<div class="w"><div class="x"><h1>{title}</h1></div>
        <div class="y">{lead}{rest}</div><div class="z">{comments}</div></div><p>{legal}</p>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{lead}{rest}<td><p>{teaser}</p>
        <tr><td colspan=3>{legal}</table></form>""",
}


def make_site_page(layout: str, page_id: int) -> tuple[str, str]:
    """Return the HTML for a synthetic page and its expected article text."""
    title = generate_text(f"title{page_id}", 5)
    paragraphs = [generate_text(f"{page_id}.{k}", 30) for k in range(1 + page_id % 4)]
    comments = [
        (generate_text(f"who{page_id}{k}", 2), generate_text(f"says{page_id}{k}", 35))
        for k in range(page_id % 5)
    ]
    html = LAYOUTS[layout].format(
        n=page_id,
        title=title,
        lead=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]),
        menu="<ul>"
        + "".join(f'<li><a href="/">{generate_text(k, 2)}</a>' for k in range(5))
        + "</ul>",
        notice='<div class="z9"><p>We use cookies to improve this site.</p></div>'
        * (page_id % 2),
        advert=generate_text(f"advert{page_id}", 12),
        articles="".join(
            f"<article><b>{author}</b><p>{body}</p></article>"
            for author, body in comments
        ),
        comments="".join(
            f"<div><b>{author}</b><p>{body}</p></div>" for author, body in comments
        ),
        teaser=generate_text(f"teaser{page_id}", 25),
        form="<form><label>Your address</label><input><button>Send</button></form>",
        legal=generate_text("legal", 150),
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *paragraphs]
    )


def extract_articles(*htmls: str) -> list[str]:
    return extract_article_texts(infer_wrapper([parse_html(html) for html in htmls]))


def test_wrapper_infers_text_slots_optionals_and_repeats_from_mismatches():
    def make_book_page(author: str, photo_html: str, n_books: int) -> str:
        entries = "".join(f"<dt>{author}{n}</dt><dd>{n}</dd>" for n in range(n_books))
        return f"<h1>Books</h1><h2>{author}</h2>{photo_html}<dl>{entries}</dl>"

    wrapper = infer_wrapper(
        [
            parse_html(make_book_page("A", "", 1)),
            parse_html(make_book_page("B", "<figure></figure>", 3)),
        ]
    )
    assert format_wrapper(wrapper) == (
        "<body><h1>'Books'</h1><h2>#text</h2>(<figure></figure>)?"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></body>"
    )


def elements(inside):
    element_strategy = st.tuples(
        st.sampled_from(["div", "ul", "nav", "figure"]), inside
    )
    return st.lists(
        element_strategy.map(lambda e: f"<{e[0]}>{e[1]}</{e[0]}>"), max_size=5
    ).map("".join)


@given(
    st.lists(st.recursive(st.just(""), elements, max_leaves=8), min_size=1, max_size=4)
)
def test_wrapper_is_union_free_and_matches_every_page(htmls):
    pattern = format_wrapper(infer_wrapper([parse_html(html) for html in htmls]))
    assert "|" not in pattern
    assert all(re.fullmatch(pattern, f"<body>{html}</body>") for html in htmls)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    htmls, articles = zip(*(make_site_page(layout, page_id) for page_id in range(16)))
    assert extract_articles(*htmls) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "classes", "unnamed", "table"])
@pytest.mark.parametrize("n", [3, 4])
def test_single_page_extraction_uses_dom_structure(layout, n):
    html, article = make_site_page(layout, n)
    assert extract_articles(html) == [article]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<P>a&amp;b &lt;i&gt; &#233;&#xE9;&eacute; &amp;amp; &am</P>",
            "a&b <i> ééé &amp; &am",
        ),
        (
            "<p> one\n\t<b>tw</b>o <a href=x>link</a> <br>six<p>1 < 2",
            "one two link\nsix\n1 < 2",
        ),
        (
            '<p title="a>b">x<script>"</p>"</script><!-- <p>no -->y<style>p{}</style>',
            "xy",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "T\na\nb\nc\nd",
        ),
        ("<p>seen</p><p hidden>no</p><div style='display: none'>no</div>", "seen"),
        ("</div>bare text<script>never closed", "bare text"),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        (
            "<nav><a href=/>Home</a><article><h1>T</h1><p>open menu</article>",
            "T\nopen menu",
        ),
        (
            "<div class=has-sidebar><div><p>no title</div><div class=sidebar>x</div>",
            "no title",
        ),
        ("<div><h1>T</h1>" + "<div>part</div>" * 30_000, "T" + "\npart" * 30_000),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_markup_edge_cases(html, text):
    assert extract_articles(html) == [text]


def test_sample_matches_article_element_text(spark, sample_dir):
    def extract_expected_text(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(block.split())
            for block in re.split("</?p>|</?h1>|<br>", inner_html)
        )
        return re.sub(
            "&amp;?", "&", "\n".join(filter(None, blocks)).replace("&quot;", '"')
        )

    rows = [
        (page_id, url, extract_expected_text(html))
        for page_id, url, html in fetch_rows(sample_dir, "FROM pages")
    ]
    assert_rows_equal(
        queries.html_extraction(spark, sample_dir),
        [(*row, len(row[2])) for row in rows],
    )


def test_large_host_is_split_into_cohorts(spark, large_tables):
    page_sites = [
        (page_id, "opaque" if page_id % 4 else "table") for page_id in range(120)
    ]
    pages_df = pages(
        spark,
        [
            (page_id, f"http://{site}.test/", make_site_page(site, page_id)[0])
            for page_id, site in page_sites
        ],
    )
    extracted_df = extract_main_text(pages_df, cohort_pages=30).drop("url")
    assert_rows_equal(
        extracted_df,
        [(page_id, make_site_page(site, page_id)[1]) for page_id, site in page_sites],
    )
    cohort_counts_df = (
        infer_site_wrappers(pages_df, cohort_pages=30).groupBy("host").count()
    )
    assert_rows_equal(cohort_counts_df, [("opaque.test", 3), ("table.test", 1)])


def test_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(100_000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "bare", "<p>a"),
        *[(3, "http://b/", "<p>b")] * 3,
    ]
    rows.append((4, "http://c/", "<article><p>" + "<p>".join(lines)))
    expected_texts = ["", "", "a", "b", "b", "b", "\n".join(lines)]
    expected = [
        (page_id, url, text) for (page_id, url, _), text in zip(rows, expected_texts)
    ]
    assert_rows_equal(extract_main_text(pages(spark, rows)), expected)
    assert_rows_equal(extract_main_text(pages(spark, [])), [])
