"""Tests for main-text extraction on synthetic pages with layouts not seen in training."""

import html
import re

import pytest

from stayput.llm import queries, starter_labels
from stayput.llm.html_blocks import split_blocks
from stayput.llm.html_text import train_block_tree
from stayput.session import create_small_df
from tests.llm.corpus import documents, generate_text
from tests.support import (
    get_dirty_data_dir,
    get_physical_plan,
    read_table,
    collect_sorted_tuples,
)

FIRST, SECOND, OTHER = (" ".join(generate_text(seed).split()) for seed in range(3))
MENU = "<ul><li><a href='/'>Start</a><li><a href='/a'>All topics</a><li><a href='/b'>Help</a></ul>"
ARTICLE = f"<h1>A title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p>"
EXPECTED = f"A title\n{FIRST}\nShort.\n{SECOND}"


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(starter_labels.generate_labelled_pages(spark))


def extract_main_texts(spark, tree, pages):
    return [
        text
        for _, text in collect_sorted_tuples(
            documents(spark, pages).select(
                "doc_id", tree.main_text("text").alias("main")
            )
        )
    ]


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a <b>bo</b>ld\n\t word<br>next&nbsp;line</p>tail",
            ["a bold word next line", "tail"],
        ),
        (
            "<P>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy 1 < 2",
            ["<b> &amp; é😀 © 1 < 2"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c</p> --><p>kept",
            ["kept"],
        ),
        (
            "<p hidden>a<p style='display: none'>b<p title='x>y'>c<button>d</button>",
            ["c"],
        ),
        ("</div></p><p>stray</span> tags<div class='cut", ["stray tags"]),
        ("<![odd]><![ x]>R&D", ["R&D"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_split_blocks_extracts_visible_text(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_split_blocks_computes_word_count_and_link_density():
    (block,) = split_blocks(
        "<p>one <a href='/'>two three</a> <a name='anchor'>four</a></p>"
    )
    assert (block.words, block.link_density) == (4, 0.5)


def test_extracts_article_from_unseen_layouts(spark, tree):
    pages = [
        f"<body class='has-sidebar'><header>{OTHER}</header>{MENU}<article>{ARTICLE}</article><div>{OTHER}</div>",
        f"<main>{ARTICLE}<div class='userComments'><article><p>{OTHER}</p></article></div><form>{OTHER}</form></main>",
        f"<form><div role='navigation'>{MENU}</div><div id='content'>{ARTICLE}<p class='sponsored'>{OTHER}</form>",
        f"<div>{MENU}</div><section>{ARTICLE}</section>{MENU}<div>© Somebody</div>",
        f"<article><header><h1>A title</h1>By somebody</header>{ARTICLE.partition('</h1>')[2]}<aside>{OTHER}</aside>",
    ]
    assert extract_main_texts(spark, tree, pages) == [EXPECTED] * len(pages)


def test_uses_block_length_and_neighbours_without_semantic_markup(spark, tree):
    pages = [
        FIRST,
        f"{MENU}<div>Buy now and save</div><div>{FIRST}</div>{MENU}<p>Small print</p>",
    ]
    assert extract_main_texts(spark, tree, pages) == [FIRST, FIRST]


def test_handles_edge_case_and_very_long_pages(spark, tree):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 5000 + "</article>"
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU}</nav>",
        "<p>Just this.</p>",
        "<p>Just this.</p>",
        long_page,
    ]
    assert extract_main_texts(spark, tree, pages) == [""] * 4 + ["Just this."] * 2 + [
        "\n".join([FIRST] * 5000)
    ]


def test_tree_predictions_follow_training_labels(spark):
    schema = "html string, main_text string"
    page = f"<p>{FIRST}</p><p><a href='/'>link</a></p>"
    link_tree = train_block_tree(
        create_small_df(spark, [(page, "link"), (None, None)], schema)
    )
    assert extract_main_texts(spark, link_tree, [page]) == ["link"]
    assert extract_main_texts(
        spark, train_block_tree(create_small_df(spark, [], schema)), [page]
    ) == [f"{FIRST}\nlink"]


def test_pages_are_parsed_once_and_not_shuffled(spark, tree):
    pages_df = spark.read.parquet(f"{get_dirty_data_dir()}/pages.parquet")
    plan = get_physical_plan(pages_df.select(tree.main_text().alias("text")))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_page_main_text_extracts_each_sample_article(spark):
    def build_expected_row(page):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?p>|</h1>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        return page["page_id"], page["url"], text, len(text)

    pages = read_table(get_dirty_data_dir(), "pages")
    assert collect_sorted_tuples(
        queries.page_main_text(spark, get_dirty_data_dir())
    ) == sorted(map(build_expected_row, pages))
