import html
import random
import re

import pytest

from starshelf.llm import html_extraction
from starshelf.llm.html_extraction import extract_main_text, page_texts
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted, get_sample_data_dir, sort_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Maps the HTML of pages without a host to the expected main text.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain  text\n": "plain text",
    "<p>a &amp; b &lt;i&gt; &#233;&#x1F600; 1 < 2<P>un<b>bro</b>ken<br>x": (
        "a & b <i> é😀 1 < 2 unbroken x"
    ),
    '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">Text<style>p{}': "Text",
    "<header>Site</header><nav>Menu</nav><p>Text</p><aside>More</aside><footer>End": "Text",
    '<div class="cookie-bar">Accept</div><p>One <span class="ad">Buy</span>two<p hidden>No': (
        "One two"
    ),
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul><p>See <a href=/x>it</a> now": (
        "See it now"
    ),
    "<p>Out</p><article><header><h1>Title</h1></header><p>Text</p><form>Name</form>"
    '<div id="comments"><article>Nice</article></div></article>': "Title Text",
    '<body class="sidebar"><form><h1>Title</h1><div class="has-sidebar">Text</div></form>': (
        "Title Text"
    ),
    "</div></p><table><tr><td>a<td>b</table><p": "a b",
    "<div>" * 20_000 + "deep " * 50_000: " ".join(["deep"] * 50_000),
}


def generate_paragraphs(seed: int) -> list[str]:
    return generate_text(seed, 120).split("\n")


def make_unlabelled_page(host: str, seed: int) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    body = "".join(f"<div>{text}</div>" for text in generate_paragraphs(seed))
    return (
        f"<div>Welcome to {host}, the home of good stories</div><div>Home</div><div>News</div>"
        f"{body}<div>Printed in {seed}. All of it belongs to the owners of {host}</div>"
    )


def run_extraction(spark, rows):
    pages = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA).repartition(3))
    return collect_sorted(extract_main_text(pages), "page_id", "text")


def test_extracts_main_text_using_markup_only(spark):
    rows = [
        (n, None if n % 2 else "no url", page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert run_extraction(spark, rows) == list(enumerate(SINGLE_PAGE_CASES.values()))


@pytest.mark.parametrize("cohort_bytes", [10**6, 2_000])
def test_removes_host_boilerplate_but_keeps_duplicate_pages(
    spark, monkeypatch, cohort_bytes
):
    monkeypatch.setattr(html_extraction, "COHORT_BYTES", cohort_bytes)
    page_specs = [("big.example", n if n % 3 else 0) for n in range(30)]
    page_specs += [("small.example", 1), ("small.example", 2)]
    rows = [
        (n, f"https://{h}/{n}", make_unlabelled_page(h, s))
        for n, (h, s) in enumerate(page_specs)
    ]
    expected = [
        (n, " ".join(generate_paragraphs(seed)))
        for n, (_, seed) in enumerate(page_specs)
    ]
    rows = [*rows, rows[4], (None, *rows[5][1:])]
    expected = [*expected, expected[4]]
    assert run_extraction(spark, rows) == sort_rows([*expected, (None, expected[5][1])])


@pytest.mark.parametrize("cohort_bytes", [10**6, 9_000])
def test_boilerplate_threshold_is_half_of_pages_regardless_of_cohort_size(
    spark, monkeypatch, cohort_bytes
):
    monkeypatch.setattr(html_extraction, "COHORT_BYTES", cohort_bytes)
    rng, num_pages = random.Random(0), 60
    pages_by_line = {
        generate_text(100 + n, 8): rng.sample(range(num_pages), 30 - n % 2)
        for n in range(12)
    }
    rows, expected = [], []
    for n in range(num_pages):
        lines = [line for line, pages in pages_by_line.items() if n in pages]
        rows.append(
            (
                n,
                "//a.example",
                "".join(f"<p>{text}" for text in generate_paragraphs(n) + lines),
            )
        )
        below_threshold = [
            line for line in lines if 2 * len(pages_by_line[line]) < num_pages
        ]
        expected.append((n, " ".join(generate_paragraphs(n) + below_threshold)))
    # Pages that differ only in a script are duplicates, even if their raw HTML suggests different cohorts.
    rows += [
        (num_pages + n, "//a.example", f"<script>{n}</script>{rows[0][2]}")
        for n in range(9)
    ]
    expected += [(num_pages + n, expected[0][1]) for n in range(9)]
    assert run_extraction(spark, rows) == expected


def test_removes_section_footer_on_large_host(spark):
    min_pages = html_extraction.SECTION_PAGES
    rows = []
    expected = []

    def add_page(
        lines: list[str],
        expected_lines: list[str],
        prefix: str = "",
        host: str = "a.example",
    ) -> None:
        expected.append((len(rows), " ".join(expected_lines)))
        rows.append((len(rows), f"//{host}", f"{prefix}<p>{'<p>'.join(lines)}"))

    footer = generate_text(1_000, 12)
    rare_line = generate_text(1_001, 12)
    for n in range(min_pages):
        add_page(
            [*generate_paragraphs(n), f"Page {n}. {footer}"], generate_paragraphs(n)
        )
        # The last page duplicates the first, so the distinct count is one below the threshold.
        article = [*generate_paragraphs(min_pages + n % (min_pages - 1)), rare_line]
        add_page(article, article)
        near_duplicate = [f"No{n}", *generate_paragraphs(2_000)]
        add_page(near_duplicate, near_duplicate)
    article = [*generate_paragraphs(3_000), footer]
    add_page(article, article, prefix="<article>")
    add_page(article, article, host="b.example")
    assert run_extraction(spark, rows) == expected


def test_removes_sitewide_notice_from_articles_but_keeps_shared_quotes(spark):
    notice = "Sign up today and never miss another story"
    quote = generate_text(99, 30)
    articles = [generate_paragraphs(n) + [quote] * (n % 2) for n in range(12)]
    rows = [
        (
            n,
            f"http://news.example/{n}",
            f"<article><p>{'<p>'.join([*article, notice])}</article>",
        )
        for n, article in enumerate(articles)
    ]
    duplicate_body = "<p>".join(generate_paragraphs(0))
    rows += [
        (n, "//one.example", f"<i>{n}</i><article><p>{duplicate_body}")
        for n in range(12, 24)
    ]
    articles += [generate_paragraphs(0)] * 12
    assert run_extraction(spark, rows) == [
        (n, " ".join(article)) for n, article in enumerate(articles)
    ]


def test_hosts_with_only_empty_pages_and_empty_tables(spark):
    rows = [(1, "http://a.example", None), (2, "http://a.example", "")]
    assert run_extraction(spark, rows) == [(1, ""), (2, "")]
    assert run_extraction(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark):
    def extract_article_text(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    sample_dir = get_sample_data_dir("sf0.1")
    pages = collect_sorted(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(page_texts(spark, sample_dir)) == expected
