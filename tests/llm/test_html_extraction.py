"""Tests for main text extraction on synthetic pages and on sample pages without semantic tags."""

import html
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import create_df, rows
from tonearm.llm import queries
from tonearm.llm.html_extraction import (
    max_sum_range,
    extract_main_text,
    learn_weights,
    main_text,
    weights_from_counts,
)
from tonearm.llm.tables import read_table

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, CHATTER = (
    " ".join(generate_words(random.Random(n), n)) for n in (40, 30, 200)
)
LINKS_HTML = "<ul>" + "<li><a href='/x'>More news</a>" * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1>\n<p>{FIRST}<div class='ad-slot'>Buy now</div><p>{SECOND}</p><p>End."
EXPECTED_TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."


def test_max_sum_range_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(15))]
        sums = [
            sum(scores[start:end])
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        ]
        assert sum(scores[slice(*max_sum_range(scores))]) == max(sums)
    assert max_sum_range([2, -5, 2]) == (0, 1)


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><div>{CHATTER}</div><footer>Legal</footer>",
        f"<main><article>{ARTICLE_HTML}</article><section id=comments><article>{CHATTER}</section></main>",
        f"<body class='sidebar'><form><div role=main>{ARTICLE_HTML}</div><aside>{CHATTER}</aside></form>",
        f"<div>{LINKS_HTML}</div><div class='post has-comments'>{ARTICLE_HTML}</div><div><p>All is ours</div>",
        f"<div id=cookieNotice>{CHATTER}</div><div>{ARTICLE_HTML}</div><div hidden><p>{CHATTER}</div>",
        f"<title>{CHATTER}</title><SCRIPT>x='</p>{CHATTER}'</Script ><!-- <p>{CHATTER} -->{ARTICLE_HTML}",
    ],
    ids=["article", "comments", "wrapped", "unmarked", "notices", "scripts"],
)
def test_extracts_main_text_from_common_layouts(page):
    assert main_text(page, weights_from_counts({})) == EXPECTED_TEXT


@pytest.mark.parametrize("mark", ["article", "main"])
def test_prefers_longer_untagged_story_over_tagged_teaser(mark):
    teaser = f"<{mark}><h2>Next</h2><p>Another tale</p></{mark}>"
    story = f"<div>{ARTICLE_HTML}</div>"
    for page in (teaser + story, story + teaser):
        assert main_text(page, weights_from_counts({})) == EXPECTED_TEXT


def test_extracts_story_split_across_two_articles():
    page = f"<nav>{LINKS_HTML}</nav><article><p>{FIRST}</article><article><p>{SECOND}</article>"
    assert main_text(page, weights_from_counts({})).splitlines() == [FIRST, SECOND]


def test_learned_counts_also_apply_to_pages_with_semantic_tags():
    page = f"<article><p>{FIRST}</p><div><div><p>Two words</div></div></article>"
    for box_counts, expected_lines in [
        ((0, 9_000), [FIRST]),
        ((9_000, 0), [FIRST, "Two words"]),
    ]:
        assert (
            main_text(page, weights_from_counts({"#box": box_counts})).splitlines()
            == expected_lines
        )


def test_text_outside_semantic_tags_uses_learned_weights(spark):
    labelled_df = create_df(
        spark, PAGES_SCHEMA, [(1, None, f"<main>{FIRST}</main>" + "<hr>" * 20)] * 50
    )
    page = f"<article><p>Another tale</article><div>{SECOND}</div>"
    assert main_text(page, learn_weights(labelled_df)) == SECOND


@pytest.mark.parametrize(
    "inner, text",
    [
        ("<p> a &amp;amp;\n\tb&nbsp;&#x1F3B5; &lt;p&gt; </p>", "a &amp; b 🎵 <p>"),
        (
            "<p>un<b>broken</b> <a title='a > b'>link</a><br>1 < 2</p>",
            "unbroken link\n1 < 2",
        ),
        (
            "<ul><li>one<li class=promo>two<li>three</ul><table><td>cell",
            "one\nthree\ncell",
        ),
        (f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;", "\ufffd A"),
        ("<p> </p>", ""),
    ],
    ids=["references", "inline", "lists", "overlong", "blank"],
)
def test_converts_article_markup_to_plain_text(inner, text):
    assert (
        main_text(
            f"<div>Site name</div><article>{inner}</article>", weights_from_counts({})
        )
        == text
    )


@pytest.mark.parametrize(
    "unit", ["<a b='", "<!--", "<div>", "</i><b>", "<p x=", "<style>"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 40_000, weights_from_counts({}))
    assert time.process_time() - start_time < 3


def test_learns_weights_from_labelled_pages(spark):
    divs_html = "".join(f"<div>line {n}</div>" for n in range(9))
    labelled_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, None, f"<article>{divs_html}</article>") for n in range(500)],
    )
    weights = learn_weights(labelled_df)
    assert main_text(divs_html, weights_from_counts({})) == "line 0"
    assert main_text(divs_html, weights) == "\n".join(f"line {n}" for n in range(9))
    for zone_weights in weights.values():
        assert all(
            (weight > 0) == (kind in ("#text", "#link"))
            for kind, weight in zone_weights.items()
        )


def test_handles_edge_case_rows(spark):
    long_html = f"<p>{FIRST}" * 5_000
    records = [
        (None, None, None),
        (1, None, ""),
        *[(2, "u", "plain")] * 2,
        (3, "u", long_html),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, records), "text", "kind"
    )
    actual = rows(
        extract_main_text(pages_df, learn_weights(pages_df)), "page_id", "text"
    )
    long_text = "\n".join([FIRST] * 5_000)
    assert actual == [(1, ""), (2, "plain"), (2, "plain"), (3, long_text), (None, "")]
    assert (
        extract_main_text(pages_df.limit(0), learn_weights(pages_df.limit(0))).collect()
        == []
    )


def test_query_extracts_articles_and_weights_generalize_to_untagged_pages(
    spark, sample_dir
):
    def extract_article_text(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        return "\n".join(filter(None, lines))

    pages_df = read_table(spark, sample_dir, "pages")
    expected = {
        page_id: extract_article_text(page)
        for page_id, page in rows(pages_df, "page_id", "html")
    }
    assert (
        dict(rows(queries.page_texts(spark, sample_dir), "page_id", "text")) == expected
    )

    weights = learn_weights(pages_df.filter("page_id % 2 = 1"))
    held_out_filter = "page_id % 2 = 0"
    untagged_df = pages_df.withColumn(
        "html", F.regexp_replace("html", "article>", "div>")
    )
    actual = rows(
        extract_main_text(untagged_df.filter(held_out_filter), weights),
        "page_id",
        "text",
    )
    assert sum(text == expected[page_id] for page_id, text in actual) >= 0.98 * len(
        actual
    )
