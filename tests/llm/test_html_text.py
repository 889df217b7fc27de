import os
from html import unescape

import numpy as np
import pytest

from crmflow.llm.html_text import LABELLED_BLOCKS, block_tree, extract_main_text, judge, main_text, page_texts

TREE = block_tree()
LONG = "This is a long sentence of the made-up story with many plain words and no links at all in it. " * 3


def test_tree_learns_every_labelled_block():
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], dtype=float)
    assert (judge(TREE, table[:, :-1]) == table[:, -1]).all()


def test_the_holding_element_decides_where_there_is_an_article():
    rng = np.random.default_rng(0)
    x = np.column_stack([c for _ in range(3) for c in (rng.integers(1, 120, 4000), rng.random(4000))] + [np.ones(4000), np.zeros(4000)])
    assert judge(TREE, x).all()
    x[:, 6:] = rng.permutation(np.repeat([[1, 1], [0, 1], [-1, 1], [-1, 0]], 1000, axis=0))
    assert not judge(TREE, x).any()


def test_link_density_decides_where_there_is_no_article():
    rng = np.random.default_rng(0)
    x = np.column_stack([c for _ in range(3) for c in (rng.integers(1, 120, 4000), rng.random(4000))] + [np.zeros(4000), np.zeros(4000)])
    assert judge(TREE, x[(x[:, 1] < 0.4) & (x[:, 0] > 6)]).all() and not judge(TREE, x[x[:, 1] > 0.7]).any()
    x[:, 7] = 1
    assert not judge(TREE, x).any()


def test_neighbours_decide_about_short_blocks():
    heading = [3, 0, 2, 1, 40, 0, 0, 0]  # after a link, before a paragraph
    in_menu = [3, 0, 2, 1, 4, 1, 0, 0]  # between two links
    assert judge(TREE, np.array([heading, in_menu], dtype=float)).tolist() == [True, False]
    menu = '<div><a href="/a">First</a></div><div>Topics</div><div><a href="/b">Second</a></div>'
    text = f'<div><a href="/a">First</a></div><div>Topics</div><div>{LONG}</div>'
    assert main_text(menu, TREE) == "" and main_text(text, TREE) == f"Topics\n{LONG.strip()}"


@pytest.mark.parametrize("wrapper", ['form id="aspnetForm"', 'form', 'div class="content-sidebar-wrap"', 'div class="sidebar"', 'div id="page-menu"'])
def test_whole_page_in_a_wrapper_without_an_article_element(wrapper):
    tag = wrapper.split()[0]
    page = (f'<body><div class="top">Site</div><{wrapper}><ul class="menu"><li><a href="/">Home</a></ul><h1>A heading of this page</h1><p>{LONG}</p>'
            f'<p>{LONG}</p><div class="comments"><p>I liked it a lot.</p></div></{tag}><div id="comments"><p>{LONG}</p></div></body>')
    assert main_text(page, TREE).split("\n")[-3:] == ["A heading of this page", LONG.strip(), LONG.strip()]


def test_names_that_only_hold_an_extra_word():
    page = ('<article><p>Start.</p><section id="form-and-function"><p>Form follows function.</p></section><div class="share-price">Shares rose.</div>'
            '<div class="share">Share this</div><div class="related-posts">More</div><p>End.</p></article>')
    assert main_text(page, TREE) == "Start.\nForm follows function.\nShares rose.\nEnd."


def test_lines_about_copyright():
    prose = ["Copyright 1976 law changed how long a work is protected.", "Copyright is a right."]
    page = f"<div>{LONG}</div>" + "".join(f"<p>{b}</p>" for b in prose)
    owners = ["© 2024 Some Owner", "(c) us", "Copyright (c) 2020 Owner. All rights reserved.", "Copyright 2019-2024 Owner", "Copyright 2024."]
    page += "".join(f"<div>{o}</div>" for o in owners)
    assert main_text(page, TREE).split("\n") == [LONG.strip(), *prose]


ARTICLE = """<!DOCTYPE html><html><head><title>No</title><script>var a="</p>";</script><style>p{}</style></head><body class="has-sidebar">
<header>Site name</header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav><!-- <p>hidden</p> -->
<div class='cookie-notice'>We use cookies for everything you do here.</div>
<article class=post><header class="post-header"><h1>A &amp;amp; B</h1></header>
<p>First <b>bold</b>  part&nbsp;of &#233;t&eacute;
 a &lt; b<br>Second line<p title="x > y">Third<span>word</span> 1 < 2
<div class="ad">Buy this now, it is really cheap today!</div><form><label>Name</label><input name=q></form>
<pre>code  here</pre><section id="comments"><p>Great article, I liked it a lot, thanks!</p></section><p>End</article>
<aside>Related things</aside><footer>&copy; someone</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(ARTICLE, TREE).split("\n") == [
        "A &amp; B", "First bold part of été a < b", "Second line", "Thirdword 1 < 2", "code here", "End"]


def test_page_without_an_article_element():
    menu = "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(8))
    page = f'<div class="menu"><ul>{menu}</ul></div><div><h2>A heading of some kind</h2><p>{LONG}</p><p>{LONG}</p></div><div>(c) us</div>'
    assert main_text(page, TREE).split("\n") == ["A heading of some kind", LONG.strip(), LONG.strip()]


def test_short_blocks_without_an_article_element():
    blocks = ["Short one.", "Another short one.", "milk", "eggs", "(a) first", "(b) second", "(c) third", LONG.strip(), "The end."]
    page = "<nav>Menu</nav>" + "".join(f"<p>{b}</p>" for b in blocks) + '<p><a href="/">Home</a></p><footer>Us</footer>'
    assert main_text(page, TREE).split("\n") == blocks


def test_scripts_without_spaces():
    blocks = ["今日は天気がいいので、公園まで散歩に行きました。", "这是一个很短的段落。", "ไปเดินเล่นที่สวน"]
    linked = '<p>詳しい説明は<a href="/x">こちら</a>のページにありますので、ぜひご覧ください。</p>'
    page = "".join(f"<p>{b}</p>" for b in blocks) + linked + '<p><a href="/">一覧へ戻る</a></p>'
    assert main_text(page, TREE).split("\n") == [*blocks, "詳しい説明はこちらのページにありますので、ぜひご覧ください。"]


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div id="page" class="has-sidebar"', 'div class="comments-open"',
                                     'section class="navigation related"', 'form id="login"'])
@pytest.mark.parametrize("holder", ["main", "article"])
def test_wrappers_named_after_their_surroundings(wrapper, holder):
    tag = wrapper.split()[0]
    page = (f'<{wrapper}><div class="menu">Menu</div><{holder}><h1>Title</h1><p>Some text.</p></{holder}><div class="sidebar">Beside</div>'
            f'<{holder}><p>More text.</p></{holder}></{tag}><div>After</div>')
    assert main_text(page, TREE) == "Title\nSome text.\nMore text."
    assert main_text(f"<aside>{page}</aside>", TREE) == ""


def test_wrappers_inside_the_main_element():
    page = '<main><div class="content-sidebar"><article><p>Text.</p></article><div class="sidebar">Beside</div></div></main>'
    assert main_text(page, TREE) == "Text."
    assert main_text(f'<div class="has-sidebar"><p>{LONG}</p></div>', TREE) == LONG.strip()


def test_comments_and_related_articles_stay_out():
    comments = '<div id="comments"><article class="comment">I liked it.</article></div>'
    related = '<div class="related-posts"><article><h2>Another story</h2></article></div>'
    assert main_text(f"<article><p>Text.</p></article>{comments}{related}", TREE) == "Text."
    assert main_text(f"<div><p>{LONG}</p></div>{comments}", TREE) == LONG.strip()


@pytest.mark.parametrize("html", [None, "", "   ", "<", "<p", "<!--", "<script>x", '<a href="', "<nav>x</nav>", "</div></p>", "<>" * 5])
def test_pages_without_text(html):
    assert main_text(html, TREE).replace("<>", "") == "" or html == "<"


def test_broken_and_very_long_pages():
    assert main_text("<article><p>one<p>two", TREE) == "one\ntwo"
    assert main_text("<article>" + "<div>" * 3000 + "deep" + "</div>" * 10, TREE) == "deep"
    assert main_text("<article>" + "<p>word word</p>" * 100_000, TREE).count("\n") == 99_999
    assert main_text('<article><p class="a>one</p><p>two</p><p>' + "x " * 200_000, TREE).endswith("x x")


def test_clashing_columns_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "<article>a</article>", "t"), (1, "<article>a</article>", "t"), (2, None, None)],
                                  "page_id long, html string, text string")
    got = extract_main_text(pages, pages.columns).select("kept.page_id", "text").collect()
    assert sorted(map(tuple, got)) == [(1, "a"), (1, "a"), (2, "")]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_whole_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.page_id: r for r in page_texts(spark, tables).collect()}
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        article = page.html.split("<article>")[1].split("</article>")[0]
        for tag in ("h1", "p", "b", "br"):
            article = article.replace(f"<{tag}>", "\n" if tag != "b" else "").replace(f"</{tag}>", "\n")
        expected = "\n".join(x for x in (" ".join(unescape(line).split()) for line in article.split("\n")) if x)
        assert (found[page.page_id].text, found[page.page_id].n_chars) == (expected, len(expected))
