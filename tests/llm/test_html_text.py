import re
from html import unescape
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditroll.frames import create_local_df
from creditroll.llm import queries
from creditroll.llm.html_lines import strip_markup
from creditroll.llm.html_text import (
    extract_main_text,
    find_text_regions,
    with_main_text,
)
from tests.llm.checks import assert_rows
from tests.llm.corpora import generate_text

# All pages in these tests, including their adverts and reader comments, are synthetic.
A, B, C, NOISE = (" ".join(generate_text(seed, 40).split()) for seed in range(4))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(40)) + "</ul>"
)
STORY = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>End.</p>"
STORY_TEXT = f"Title {A} {B} End."

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{MENU}</header><main><article>{STORY}</article>
        <section id=comments><article><p>{NOISE * 9}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><form><p>{NOISE}<input></form><footer>{NOISE}</footer>""",
    "class names": f"""<body class="sidebar-left"><div class="cookieBanner">{NOISE}</div>
        <div class="page has-sidebar"><div class="post">{STORY}</div>
        <div class="side_widget">{NOISE}</div><div id="comment-7"><p>{NOISE * 9}</p></div></div>""",
    "no hints": f"""<div class=a>{MENU}</div><div class=b>Buy it now</div><div class=c>{STORY}</div>
        <div class=d><div><b>Reader</b><p>{NOISE}</p></div><div><p>{NOISE * 3}</p></div></div>
        <div class=e>Imprint and contact</div>""",
    "bare containers": f"<div>{MENU}</div><div>{STORY}</div><div><p>Imprint and contact</p></div>",
    "a table": f"""<table><tr><td>{MENU}<td>{STORY}<td><p>Buy it now</p></tr>
        <tr><td>Imprint and contact</table>""",
    "paragraphs as containers": f"""<div>{MENU}</div><div class=x><h1>Title</h1><div>{A}</div>
        <div>{B}</div><div>End.</div></div><div>Imprint and contact</div>""",
    "an advert in the middle": f"""<div class=top><h1>Title</h1></div><div class=x><p>{A}</p></div>
        <div class=y><p>Buy it now</p></div><div class=x><p>{B}</p><p>End.</p></div>""",
    "furniture in the article": f"""<article><header><h1><a href=/>Title</a></h1>
        <p>By someone</header>
        <div><div><p>{A}</div></div><div class="ad">{NOISE}</div><p hidden>{NOISE}<p>{B}
        <button>Like</button><div style="display: none">{NOISE}</div>End.</article>""",
    "teasers as articles": f"<article><p>{NOISE}</p></article><article>{STORY}</article>",
    "scripts and comments": f"""<title>{NOISE}</title><SCRIPT>x = "<p>{NOISE}</p>"</SCRIPT >
        <style>p > a {{}}</style><!-- <p>{NOISE}</p> --><div title="a > b">{STORY}""",
    "an unmarked comment": f"<div>{STORY}</div><div><p>{NOISE * 2}.</p></div>",
    "comments as inner articles": f"<article>{STORY}<article><p>{NOISE * 3}</article></article>",
    "a short end after an advert": f"""<div class=x><h1>Title</h1><p>{A}<p>{B}</div>
        <div class=y><p>Buy it now</p></div><div class=x><p>End.</div>
        <div class=z><p>Imprint.</div>""",
    "a short end in the same box": f"""<div><h1>Title</h1><p>{A}<p>{B}<div class=ad>{NOISE}</div>
        <p>End.</div><div><p>Imprint.</p></div>""",
    "wrapped paragraphs": f"""<div><h1>Title</h1><div><p>{A}</div><div><p>{B}</div>
        <div><p>End.</div></div><div><p>{NOISE}</div>""",
    "a lesser headline and a linked end": f"""<article><header><h2>Title</h2><p>By someone</header>
        <p>{A}</p><p>{B}</p><p><a href=/more>End.</a></p>{MENU}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == STORY_TEXT
    assert extract_main_text(LAYOUTS[layout].replace("><", ">\n\n\n\n<")) == STORY_TEXT


@pytest.mark.parametrize(
    "wrapper",
    [
        'div class="content-sidebar-wrap"',
        'div class="widget Blog"',
        'div id="sidebar"',
        "form",
        'article class="post comments-open"',
    ],
)
def test_boilerplate_hints_do_not_remove_main_content_or_inline_text(wrapper):
    article = (
        f'<p>{A}</p><p>It cost <span class="share-price">42 euros</span>.</p><p>{B}</p>'
    )
    page = f"<nav>{MENU}</nav><{wrapper}>{article}<aside>{NOISE}</aside></{wrapper.split()[0]}>"
    assert (
        extract_main_text(f"{page}<div>Imprint.</div>") == f"{A} It cost 42 euros. {B}"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_main_text(
            f"<header><h1>Site</h1>{MENU}</header><footer>Imprint.</footer>"
        )
        == ""
    )


def test_sliding_windows_find_articles_without_semantic_markup(medium_dir):
    pages = pq.read_table(f"{medium_dir}/pages.parquet")["html"].to_pylist()
    n_matches = 0
    for page in pages:
        generic_html = re.sub(
            r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page
        )
        full_text = " ".join(
            line.text for line in strip_markup(generic_html) if line.text
        )
        assert full_text != extract_main_text(page)
        n_matches += extract_main_text(generic_html) == extract_main_text(page)
    assert n_matches >= 0.98 * len(pages)


@settings(max_examples=300)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 50])))
def test_text_regions_match_brute_force_window_sums(lengths):
    sums = [sum(lengths[max(i - 2, 0) : i + 1]) for i in range(len(lengths) + 2)]
    runs = [
        list(run)
        for has_text, run in groupby(range(len(sums)), lambda i: sums[i] > 0)
        if has_text
    ]
    expected = [(run[0], run[-1] - 1, max(sums[i] for i in run)) for run in runs]
    assert list(find_text_regions(lengths)) == expected


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p>un<b>bro</b>ken &amp;lt; &#233;&#x6F22; 1 < 2\t\n "
    page += "<a href=x>link</a><br>next&nbsp;line"
    assert extract_main_text(page) == "unbroken &lt; é漢 1 < 2 link next line"


@pytest.mark.parametrize(
    "unit", ["<div>", "<b><p>", "</p>", "<a href='", '<a x="', "<!--", "<script>"]
)
def test_handles_long_runs_of_malformed_markup(unit):
    assert extract_main_text(f"<p>{C}</p>" + unit * 50_000) == C


def test_query_returns_exact_article_text_for_each_page(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, medium_dir), expected)


def test_handles_null_empty_duplicate_and_long_pages(spark):
    long_case = (f"<p>{A}</p>" * 5000, " ".join([A] * 5000))
    cases = [
        (None, ""),
        ("", ""),
        (MENU, ""),
        ("plain", "plain"),
        ("plain", "plain"),
        long_case,
    ]
    pages = create_local_df(
        spark, [(html, "theirs") for html, _ in cases], "html string, text string"
    )
    assert_rows(with_main_text(pages), cases)
    assert with_main_text(pages.limit(0)).isEmpty()
