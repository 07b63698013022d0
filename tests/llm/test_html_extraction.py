"""Tests for HTML main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recallyard.llm.html_extraction import (
    default_block_tree,
    extract_main_text,
    extract_main_text_batch,
    train_block_tree,
)
from recallyard.llm.labelled_pages import generate_example_pages
from recallyard.llm.page_blocks import parse_text_blocks
from tests.llm.corpora import collect_sorted_rows
from tests.support import make_df

SENTENCE = (
    "The council met on Monday and agreed to repair the old bridge before the winter. "
)

FULL_PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style>
<script>document.write("</p><p>code")</script></head><body class="has-sidebar">
<header><h1>The Daily</h1></header><nav><ul><li><a href="/">Home<li><a href="/b">News</ul></nav>
<div id="cookieNotice">{SENTENCE}</div><main><article><header><h1>Bridge &amp; road</h1></header>
<p>Caf&eacute;  <b>own</b>ers\n\tagree.<br>So do we.<p>Yes.<div class="ad-slot">{SENTENCE}</div>
<!-- note --><ul><li>One<li>Two <a href="/x">more</a> things</ul><p hidden>Unseen</p>
<section class="comments"><article><p>{SENTENCE * 3}</p></article></section></article>
<div>{SENTENCE * 2}</div></main><aside><p>{SENTENCE * 4}</p></aside>
<form><p>{SENTENCE}</p><button>Send</button></form><footer>&copy; The Daily"""


def extracted(html):
    return extract_main_text_batch([html], default_block_tree())[0]


def test_extracts_only_article_text():
    expected = "Bridge & road\nCafé owners agree. So do we.\nYes.\nOne\nTwo more things"
    assert extracted(FULL_PAGE) == expected


def test_classifies_by_words_and_links_without_semantic_markup():
    links = "".join(f'<div><a href="/">Section {i}</a></div>' for i in range(4))
    html = f"{links}<p>{SENTENCE * 3}</p><p>{SENTENCE * 2}</p>{links}<div>All rights reserved</div>"
    assert extracted(html) == f"{(SENTENCE * 3).strip()}\n{(SENTENCE * 2).strip()}"


def test_block_classification_accuracy_on_held_out_pages():
    correct = total = 0
    for html, main_text in generate_example_pages(90, seed=1):
        total += len(blocks := parse_text_blocks(html))
        correct += len(blocks) - len(
            set(extracted(html).split("\n")) ^ set(main_text.split("\n"))
        )
    assert correct / total > 0.98


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("< > <p> </p> <a <![ ]]> <!-- &#0; &#xD800; & <svg/> x".split())
    )
)
def test_malformed_html_produces_valid_utf8(fragments):
    extracted(" ".join(fragments)).encode()


def test_returns_one_row_per_edge_case_page(spark):
    long_html = "<article>" + f"<div><p>{SENTENCE}" * 20_000
    pages = [
        (1, None, "x"),
        (2, "", None),
        (3, "<nav>Menu</nav>", "x"),
        (4, long_html, "x"),
    ]
    pages += [(None, "<article>😀 é</article>", "x")] * 2
    pages_df = make_df(spark, "page_id bigint, html string, text string", pages)
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "n_chars") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 20_000 * len(SENTENCE) - 1),
        (None, 3),
        (None, 3),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_trains_block_tree_on_custom_pages(spark):
    labelled_df = make_df(
        spark, "html string, main_text string", [("<h1>a</h1><p>b</p>", "a")] * 5
    )
    assert extract_main_text_batch(
        ["<h1>c</h1><p>d</p>"], train_block_tree(labelled_df)
    ) == ["c"]
    with pytest.raises(ValueError, match="no text"):
        train_block_tree(labelled_df.limit(0))
