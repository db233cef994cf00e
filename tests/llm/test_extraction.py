"""Test article extraction. All pages and hosts are synthetic."""

import html
import random
import re
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast import joins
from holdfast.llm import extraction, queries
from holdfast.llm.extraction import extract_main_text
from holdfast.operators.frames import create_local_frame
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = (
    "The council met on Monday and agreed to repair the old bridge before winter."
)
BOILERPLATE_HTML = [
    "<header><h2>Town news</h2>Since 1901</header>",
    "<nav>Home</nav>",
    "<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul>",
    "<aside><p>Weather today</p></aside>",
    '<div class="cookie-notice"><p>We use cookies.</p></div>',
    "<div id=topAd>Buy boots</div>",
    "<form><label>Your name</label><textarea><p>hint</textarea></form>",
    "<script>let end = '</article><p>no';</script>",
    "<style>p > a { color: red }</style>",
    "<!-- <p>old text</p> -->",
    '<p style="display: none">Hidden</p>',
    f'<section class="comments"><article><p>{"I disagree. " * 50}</p></article></section>',
    "<footer>&copy; Town news</footer>",
]


def run_extraction(spark, rows):
    pages = with_conflicting_columns(
        create_local_frame(spark, rows, PAGE_SCHEMA).coalesce(3)
    )
    return extraction.extract(pages, extraction.learn_host_paths(pages))


@pytest.mark.parametrize("furniture", BOILERPLATE_HTML)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(furniture, container):
    article = (
        f"<{container}><h1>Bridge</h1>{furniture}<p>{ARTICLE_TEXT}</p></{container}>"
    )
    page = (
        f"<html><head><title>Town</title></head><body>{furniture}{article}{furniture}"
    )
    assert extract_main_text(page) == f"Bridge\n\n{ARTICLE_TEXT}"


def test_splits_blocks_decodes_entities_and_normalises_whitespace():
    page = """<ARTICLE>Lead <b>in<p> caf&eacute;\n &amp;&#x20AC;  &lt;p&gt; 1 < 2<br>next<br>
        <br/>last<p title="a > b">un<i>broken</i> <span class=ad>Buy <span>it</span>!</span>
        <a href=x>link</a><p> </p><ul><li>one<li>two</ul>
        <table><tr><td>a<td>b</table><p><a href=y>Source</a></ARTICLE>"""
    blocks = (
        "Lead in|café &€ <p> 1 < 2 next|last|unbroken link|one|two|a|b|Source".split(
            "|"
        )
    )
    assert extract_main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize(
    "page",
    [
        "<form><div class='page has-sidebar'><div><h1>Bridge</h1><p>{}</p></div></div></form>",
        "<nav><a href=x>Never closed</a><main><h1>Bridge</h1><p>{}</p></main>",
        "<article><header><h1>Bridge</h1>By staff</header><div><div>{}</div></div></article>",
        "<div><h1>Bridge</h1><div class=text><p>{}</p></div></div><div>Imprint</div>",
        "<form><nav>Home</nav><table><tr><td><h2>Bridge</h2><p>{}<td>Imprint</table></form>",
        "<h1>Bridge</h1><p>{}",
    ],
)
def test_extracts_article_regardless_of_wrapper_elements(page):
    assert extract_main_text(page.format(ARTICLE_TEXT)) == f"Bridge\n\n{ARTICLE_TEXT}"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <!-- = " & &# / p div li td h1 a nav svg é'.split() + [" "]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_normalised_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split())
        for block in text.split("\n\n")
        if text
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<p><span>x",
        "</b>",
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<div class=a>x</div>",
        "9",
    ],
)
def test_pathological_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_main_text("&#" + unit * 20_000)
    assert time.process_time() - start_time < 5


def test_host_paths_override_incorrect_per_page_extraction(spark):
    def build_page(page_id, article):
        sidebar = f"<div class=left><p>Also read part {page_id} of our series on gardens.</p></div>"
        return (
            f"{sidebar}<div class='middle item-{1000 + page_id}'><p>{article}</p></div>"
        )

    articles = [
        f"{ARTICLE_TEXT} {ARTICLE_TEXT} Day {page_id}." for page_id in range(8)
    ] + ["Short.", ""]
    rows = [
        (
            page_id,
            f"https://{'NEWS' if page_id % 2 else 'news'}.example:80/{page_id}",
            build_page(page_id, article),
        )
        for page_id, article in enumerate(articles)
    ]
    other_template = (
        10,
        "http://news.example/video",
        f"<section><p>{ARTICLE_TEXT}</p></section>",
    )
    other_host = (11, "http://blog.example/", rows[8][2])
    per_page_text = extract_main_text(rows[8][2])
    assert per_page_text.startswith("Also read")
    actual = collect_sorted_tuples(
        run_extraction(spark, [*rows, other_template, other_host]), "page_id", "text"
    )
    assert actual == list(enumerate([*articles, ARTICLE_TEXT, per_page_text]))


def extract_texts_with_sidebar(spark, cases):
    sidebar = "<div class=left><p>Also read part {} of our series on gardens.</p></div>"
    rows = [
        (
            page_id,
            "http://news.example/",
            sidebar.format(page_id) + template.format(article),
        )
        for page_id, (template, article) in enumerate(cases)
    ]
    return [
        text
        for _, text in collect_sorted_tuples(
            run_extraction(spark, rows), "page_id", "text"
        )
    ]


def test_extracts_articles_from_rare_templates_with_shared_sidebar(spark):
    articles = [f"{ARTICLE_TEXT} {ARTICLE_TEXT} Day {day}." for day in range(60)] + [
        "Short.",
        "Brief.",
        "Terse.",
    ]
    common_cases = [
        ("<div class=middle><p>{}</p></div>", article) for article in articles
    ]
    rare_cases = [
        ("<section><p>{}</p></section>", ARTICLE_TEXT),
        ("<p>{}</p>", ARTICLE_TEXT),
    ]
    *container_texts, body_text = extract_texts_with_sidebar(
        spark, common_cases + rare_cases
    )
    assert container_texts == [*articles, ARTICLE_TEXT] and body_text.endswith(
        ARTICLE_TEXT
    )


def test_learns_article_path_for_each_template_on_a_host(spark):
    articles = [f"{ARTICLE_TEXT} {ARTICLE_TEXT} Day {day}." for day in range(4)] + [
        "Short."
    ]
    templates = [f"<div class=k{index}><p>{{}}</p></div>" for index in range(12)]
    assert (
        extract_texts_with_sidebar(spark, product(templates, articles)) == articles * 12
    )


def test_host_paths_exclude_paths_unique_to_one_page(spark):
    page = "<div class=left>Part {0}</div><div id=k{0}>{1} Day {0}.</div>"
    rows = [
        (day, "http://a.example/", page.format(day, ARTICLE_TEXT)) for day in range(30)
    ]
    assert (
        extraction.learn_host_paths(
            create_local_frame(spark, rows, PAGE_SCHEMA)
        ).count()
        == 0
    )


def test_repeated_notice_and_duplicate_pages_do_not_bias_extraction(spark, monkeypatch):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    articles = [f"{ARTICLE_TEXT} Day {page_id}." for page_id in range(12)] + [
        "Short."
    ] * 30
    rows = [
        (
            page_id,
            "http://a.example/",
            f"<div class=terms>{ARTICLE_TEXT * 2}</div><div class=x>{article}</div>",
        )
        for page_id, article in enumerate(articles)
    ]
    assert collect_sorted_tuples(
        run_extraction(spark, rows), "page_id", "text"
    ) == list(enumerate(articles))


def test_removes_embedded_blocks_only_if_repeated_across_host_articles(spark):
    ads = ["Boots at half price.", "Fly south this winter."]

    def build_cases(day):
        article = f"{ARTICLE_TEXT} Day {day}."
        ad = ads[day % 2]
        heading = f"<h1>Day {day}</h1>"
        ad_html = f"<div class=z9><p>{ad}</p></div>"
        body = article if day else "Short."
        note = "" if day else "Corrected."
        return {
            "insert": (
                f"{heading}<div><p>{body}</p>{ad_html}</div>",
                [f"Day {day}", body],
            ),
            "copies": (
                f"<h1>Bridge</h1><p>{article}</p>{ad_html}",
                ["Bridge", article, ad],
            ),
            "same_class": (
                f"{heading}<p class=t>{ad}<p class=t>{article}",
                [f"Day {day}", ad, article],
            ),
            "heading": (
                f"{heading}<h2 class=s>Facts</h2><p>{article}",
                [f"Day {day}", "Facts", article],
            ),
            "reprint": (
                f"{heading}<div class=b>{ARTICLE_TEXT}</div>",
                [f"Day {day}", ARTICLE_TEXT],
            ),
            "mostly_empty": (
                f"{heading}<p>{article}<p class=u>{note}",
                [f"Day {day}", article, note],
            ),
        }

    rows, expected = [], []
    for day in range(12):
        for host, (inner_html, blocks) in build_cases(day).items():
            page = f"<div class=z9><article>{inner_html}</article></div>"
            expected.append((len(rows), "\n\n".join(filter(None, blocks))))
            rows.append((len(rows), f"http://{host}.example/", page))
    assert ads[0] in extract_main_text(rows[0][2])
    assert (
        collect_sorted_tuples(run_extraction(spark, rows), "page_id", "text")
        == expected
    )


# (page template, paragraph tag) pairs whose class names and IDs do not identify the article.
TEMPLATES = [
    (
        "<div class=k1>{menu}<div class=k2>{article}</div><div class=k3>{talk}</div></div>",
        "p",
    ),
    ("<div>{menu}</div><div>{article}</div><div>{side}</div><div>{notice}</div>", "p"),
    ("<table><tr><td>{menu}{side}<td>{article}<tr><td>{notice}</table>", "p"),
    (
        "<div id=z>{notice}</div><div id=y><div id=x>{article}</div><div id=w>{side}</div></div>",
        "div",
    ),
    (
        "<main><article>{article}</article><section>{talk}</section></main><p>{notice}",
        "section",
    ),
    (
        "<div class=content><div class=q>{article}</div><div>{talk}</div>{side}</div>{menu}",
        "p",
    ),
]


def test_extracts_articles_from_templates_without_naming_hints(spark):
    rng, rows, expected = random.Random(8), [], []

    def generate_paragraphs(max_count):
        sizes = [rng.randint(5, 60) for _ in range(rng.randint(1, max_count))]
        return [" ".join(rng.choices(ARTICLE_TEXT.split(), k=size)) for size in sizes]

    for host, (template, tag) in [*enumerate(TEMPLATES)] * 40:
        blocks = generate_paragraphs(8)
        page = template.format(
            article="<h1>Bridge</h1>"
            + "".join(f"<{tag}>{block}</{tag}>" for block in blocks),
            talk="".join(
                f"<div><b>Reader</b><p>{block}</p></div>"
                for block in generate_paragraphs(8)
            ),
            side="".join(f"<p>{block}</p>" for block in generate_paragraphs(2)),
            menu=f"<ul>{'<li><a href=x>Section</a>' * 5}</ul>",
            notice=ARTICLE_TEXT,
        )
        expected.append((len(rows), "\n\n".join(["Bridge", *blocks])))
        rows.append((len(rows), f"http://host{host}.example/", page))
    assert any(
        extract_main_text(page) != text for (*_, page), (_, text) in zip(rows, expected)
    )
    assert (
        collect_sorted_tuples(run_extraction(spark, rows), "page_id", "text")
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{ARTICLE_TEXT}</p>' * 5000}</article>"
    cases = [
        (None, "http://a.example/", "<p>\U0001f600</p>", "\U0001f600"),
        (1, None, None, ""),
        (2, "no url", "", ""),
        (3, "http://a.example/", "<nav>Home</nav><footer>End</footer>", ""),
        (4, None, "plain text", "plain text"),
        (4, None, "plain text", "plain text"),
        (5, "http://a.example/", long_page, "\n\n".join([ARTICLE_TEXT] * 5000)),
    ]
    extracted_df = run_extraction(spark, [case[:3] for case in cases])
    assert collect_sorted_tuples(
        extracted_df, "page_id", "text", "n_chars", "host"
    ) == [(page_id, text, len(text), "extra") for page_id, *_, text in cases]
    assert run_extraction(spark, []).count() == 0


def test_query_extracts_article_element_from_every_page(spark, larger_folder):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    expected_rows = sorted(map(build_expected_row, read_rows(larger_folder, "pages")))
    assert (
        collect_sorted_tuples(queries.page_articles(spark, larger_folder))
        == expected_rows
    )
