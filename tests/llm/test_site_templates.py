"""Main-text extraction from synthetic pages: template detection, markup heuristics and malformed HTML."""

import html
import random
import re

import pytest

from offblock.llm import jobs
from offblock.llm.site_templates import SiteTemplates
from tests.llm import corpora
from tests.llm.corpora import generate_sentence

STANDALONE_PAGE_CASES = {
    None: "",
    "": "",
    "bare &amp; plain\n text": "bare & plain text",
    "<nav>only a menu</nav>": "",
    "<P>a<B>b</b>c<br>d<p>&lt;p&gt; &#233;&#x1F600; &amp;amp; 1 < 2": "abc d <p> é😀 &amp; 1 < 2",
    "<title>t</title><style>p{}</style><script>x='</p><p>'</script><!-- <p>c --><p title='a>b'>text": "text",
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table></div>g": "a b c d e f g",
    "<p>a <span hidden>x<span>y</span>z</span> b<svg/> <button>Go</button></p>"
    "<div style='display: none'>x": "a b",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Story <a href=x>linked on</a>"
    "<div class='ad-slot'>Buy</div><aside>More</aside><form>Mail</form></article>"
    "<section id=comments><article>A reader writes at much greater length.</article></section>"
    "<div>Stray</div><footer>Legal</footer>": "Title Story linked on",
    "<form><div class='page has-sidebar'><h1>Title</h1><p>The whole story.</p>"
    "<div class=cookieNotice>Ok?</div>"
    "<div><a href=a>Home</a> <a href=b>News</a></div></div></form>": "Title The whole story.",
    "<div>Outside</div><main><h2 id=social>Inside</h2></main>": "Inside",
    "<div class='sidebar-left'><article><p>An untitled story.</article><nav>Home</nav>": "An untitled story.",
    "<main><header><h1>Title</h1></header><p>Story</main><header>Site</header>": "Title Story",
    "<p>cut off<a href='": "cut off",
    "<p>text<script>never ends": "text",
    "<p>&#" + "9" * 5000 + ";": "\ufffd",
    "<div>" * 50_000 + "deep" + "</b>" * 50_000: "deep",
    "<p>word " * 100_000: " ".join(["word"] * 100_000),
}


def extract(spark, rows) -> list:
    return (
        SiteTemplates()
        .extract(spark.createDataFrame(rows, jobs.PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )


def test_pages_without_url_use_markup_heuristics(spark):
    rows = extract(
        spark, [(n, None, page) for n, page in enumerate(STANDALONE_PAGE_CASES)]
    )
    assert [row.text for row in rows] == list(STANDALONE_PAGE_CASES.values())


@pytest.mark.parametrize("tag", ["div", "article"])
def test_removes_unlabelled_boilerplate_and_keeps_duplicate_articles(spark, tag):
    rng = random.Random(1)
    tagline = generate_sentence(rng, 5)
    legal = generate_sentence(rng, 200)
    promo = generate_sentence(rng, 10)
    quote = generate_sentence(rng, 8)
    ads = [generate_sentence(rng, 6) for _ in range(5)]
    articles = [
        [
            generate_sentence(rng, 4),
            generate_sentence(rng, 40),
            quote if n % 4 == 0 else generate_sentence(rng, 8),
        ]
        for n in range(20)
    ]
    articles += [articles[1]] * 100

    def render_page(page_id: int, article: list[str]) -> str:
        body = f"<h1>{article[0]}</h1><p>{article[1]}</p><div><p>{promo}</div><p>{article[2]}</p>"
        return f"<div>{tagline}</div><div>{ads[page_id % 5]}</div><{tag}>{body}</{tag}><div><p>{legal}</div>"

    pages = [
        (n, f"https://News.example/{n}", render_page(n, article))
        for n, article in enumerate(articles)
    ]
    *site_rows, other_site_row = extract(
        spark, [*pages, (999, "https://other.example/", f"<div><p>{legal}</div>")]
    )
    assert [row.text for row in site_rows] == [
        " ".join(article) for article in articles
    ]
    assert site_rows[0].n_template_blocks == 4 and other_site_row.text == legal


@pytest.mark.parametrize("tag", ["div", "article"])
def test_preserves_revision_of_heavily_duplicated_article(spark, tag):
    articles = [["Title", "First part.", "Second part."]] * 30 + [
        ["Title", "First part.", "A correction."]
    ]
    pages = [
        (
            n,
            f"x://news/{n}",
            f"<nav>Page {n}</nav><{tag}><h1>{title}</h1><p>{first}<p>{second}</{tag}>",
        )
        for n, (title, first, second) in enumerate(articles)
    ]
    with corpora.working_tables_left(spark) as remaining_tables:
        assert [row.text for row in extract(spark, pages)] == [
            " ".join(article) for article in articles
        ]
    assert remaining_tables == ["recurring-subtrees"]


def test_keeps_sibling_sections_of_article_duplicated_across_distinct_pages(spark):
    rng = random.Random(2)
    article = generate_sentence(rng, 300)
    sibling_text = generate_sentence(rng, 30)
    body = f"<div><h1>Title</h1><p>{article}</div><div><p>{sibling_text}</div>"
    pages = [
        (n, f"x://news/{n}", f"{body}<div><a href=next>Page {n}</a></div>")
        for n in range(8)
    ]
    assert {row.text for row in extract(spark, pages)} == {
        f"Title {article} {sibling_text}"
    }


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    pages = spark.createDataFrame(
        [(None, "x://a/", "<h1>Same</h1><p>page</p>")] * 9, jobs.PAGES_SCHEMA
    )
    result = SiteTemplates().extract(corpora.with_conflicting_columns(pages))
    assert [row.text for row in result.collect()] == ["Same page"] * 9
    corpora.assert_preserves_conflicting_columns(result)
    assert extract(spark, []) == []


def test_job_extracts_every_article(spark, sample_dir):
    expected = []
    for page in jobs.read_pages(spark, sample_dir).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(
        row[:4] for row in jobs.extract_page_articles(spark, sample_dir).collect()
    ) == sorted(expected)
