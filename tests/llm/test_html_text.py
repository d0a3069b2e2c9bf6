import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.decision_tree import fit_tree, predict
from starsift.llm.html_blocks import (
    FEATURES,
    compute_block_features,
    extract_text_blocks,
)
from starsift.llm.html_text import extract_main_text, fit_block_tree
from starsift.llm.starter_pages import generate_training_pages
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.support import create_df, collect_sorted, sample_dir

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    "A title",
    generate_text(60, 1),
    "Short.",
    "See this one & more",
    "Part two",
    generate_text(35, 2),
]
ARTICLE_HTML = (
    "<h1>A  title</h1><p>{1}<p>Short.</p><p>See <a href='/x'>this</a> o<i>ne</i> &amp;\nmore</p>"
    "<h2>Part two</h2><p>{5}</p>"
).format(*BLOCKS)
MENU_HTML = "<ul>" + "<li><a href='/m'>Menu item</a>" * 5 + "</ul>"
OTHER_PARAGRAPH_HTML = f"<p>{generate_text(45, 3)}</p>"
# Synthetic layouts that the tree was not trained on.
LAYOUTS = [
    f"<title>T</title><script>a='</p>'</script><style>p{{}}</style><article>{ARTICLE_HTML}",
    f"<body class='has-sidebar nav-open'><div class='page with-ads'><div role=navigation>{MENU_HTML}"
    f"</div><div class='entry-content'>{ARTICLE_HTML}</div><div class='widget-area'>{OTHER_PARAGRAPH_HTML}</div>",
    f"{MENU_HTML}<article class='post comments-open tag-cookies'>{ARTICLE_HTML}</article>",
    f"<form>{MENU_HTML}<article>{ARTICLE_HTML}</article><input><button>Send it</button>{OTHER_PARAGRAPH_HTML}</form>",
    f"<div class=sidebar-layout><main>{ARTICLE_HTML}<section class=commentList><article>{OTHER_PARAGRAPH_HTML}"
    f"</article></section></main><aside><article>{OTHER_PARAGRAPH_HTML}</article></aside></div>",
    f"<div id=gdpr>{OTHER_PARAGRAPH_HTML}</div><article><div hidden>{OTHER_PARAGRAPH_HTML}</div>{ARTICLE_HTML}<div class=ad>{OTHER_PARAGRAPH_HTML}"
    f"</div><form><label>Your name</label></form>{MENU_HTML}</article>{OTHER_PARAGRAPH_HTML}<!-- {OTHER_PARAGRAPH_HTML} -->",
    f"<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>All rights kept</div>",
    f"<div><p>We moved</p></div>{MENU_HTML}{ARTICLE_HTML}<div><h4>About</h4><p>{generate_text(20, 4)}</p></div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_training_pages(spark))


def extract_texts(spark, tree, pages: list) -> list[str]:
    df = create_df(
        spark, PAGE_SCHEMA, [(n, None, page) for n, page in enumerate(pages)]
    )
    return [
        text
        for _, text in collect_sorted(extract_main_text(df, tree), "page_id", "text")
    ]


def test_extracts_blocks_and_neighbour_features():
    blocks = extract_text_blocks(
        "<div>one<br>two<br> <br><a href=x>abc</a> d</div>&#x41;&eacute;"
    )
    assert [block.text for block in blocks] == ["one two", "abc d", "Aé"]
    assert compute_block_features(blocks)[1, :6].tolist() == [2, 0.75, 2, 0, 1, 0]


_HTML_FRAGMENTS = (
    "< > </ <p> </p> <![ <!-- --> <a <nav> <script> <svg/> &# & 9 x = ' <? <br>".split()
)


@given(
    st.lists(st.sampled_from([*_HTML_FRAGMENTS, " ", "9" * 5_000]), max_size=25).map(
        "".join
    )
)
@settings(deadline=None, max_examples=300)
def test_parses_malformed_html(page):
    assert compute_block_features(extract_text_blocks(page)).shape[1] == len(FEATURES)


def test_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).random((2_000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    model = fit_tree(features[:1_000], labels[:1_000], max_depth=2, min_leaf=5)
    assert (
        np.mean([predict(model, row) for row in features[1_000:]] == labels[1_000:])
        > 0.99
    )


def test_accuracy_on_held_out_pages_with_known_layouts(spark, tree):
    held_out_pages = generate_training_pages(spark, 100).subtract(
        generate_training_pages(spark)
    )
    pairs = collect_sorted(extract_main_text(held_out_pages, tree), "text", "main_text")
    assert np.mean([text == main_text for text, main_text in pairs]) > 0.95


def test_generalizes_to_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == ["\n".join(BLOCKS)] * len(LAYOUTS)


def test_removes_reader_comments_without_class_or_id_hints(spark, tree):
    title, body = ARTICLE_HTML.split("</h1>")
    pages = []
    for n_comments, n_words in itertools.product((1, 3, 12), (8, 40, 150)):
        # Synthetic reader comments.
        comments = [
            (f"<span>Reader {n}</span>", f"<p>{generate_text(n_words, n)}</p>")
            for n in range(n_comments)
        ]
        divs = "".join(
            f"<div><div>{author}</div><div>{text}</div></div>"
            for author, text in comments
        )
        list_items = "".join(f"<li>{author}{text}</li>" for author, text in comments)
        anonymous_comments = "".join(text for _, text in comments)
        pages += [
            f"{MENU_HTML}<div>{ARTICLE_HTML}</div><div><h2>What you said</h2>{divs}</div>",
            f"<div><h1>Site</h1>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><ol>{list_items}</ol></div>",
            f"<div>{OTHER_PARAGRAPH_HTML}</div><div>{ARTICLE_HTML}</div><div>{anonymous_comments}</div>",
            f"{MENU_HTML}<div><div>{title}</h1></div><div>{body}</div>{divs}</div>",
            f"{MENU_HTML}<main><div>{ARTICLE_HTML}</div><div><h3>What you said</h3>{divs}</div></main>",
        ]
    assert extract_texts(spark, tree, pages) == ["\n".join(BLOCKS)] * len(pages)


def test_keeps_article_inside_wrapper_with_boilerplate_name(spark, tree):
    sidebar = f"<div class=sidebar>{OTHER_PARAGRAPH_HTML * 5}</div>"
    pages = [
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article>{sidebar}</div>",
        f"<div id=nav-push><div class=sidebar-right>{MENU_HTML}<div>{ARTICLE_HTML}</div>{sidebar}</div>",
        f"<form id=page>{MENU_HTML}<div>{ARTICLE_HTML}</div>{sidebar}</form>",
        f"<div class=banner><h1>Site</h1>{OTHER_PARAGRAPH_HTML * 2}</div><article>{ARTICLE_HTML}</article>",
    ]
    assert extract_texts(spark, tree, pages) == ["\n".join(BLOCKS)] * len(pages)
    assert extract_texts(
        spark, tree, [f"<div class=banner><h1>Site</h1>Hello</div>{sidebar}"]
    ) == [""]


def test_extracts_full_article_split_across_containers(spark, tree):
    opening, rest = ARTICLE_HTML.split("<h2>")
    tag_pairs = [
        *itertools.product(("article", "main"), ("section", "div")),
        ("div", "section"),
    ]
    pages = [
        f"{MENU_HTML}<{outer}><{inner}>{opening}</{inner}><{inner}><h2>{rest}</{inner}></{outer}>"
        for outer, inner in tag_pairs
    ]
    divs = "".join(f"<div><p>{html.escape(block)}</p></div>" for block in BLOCKS[1:])
    pages.append(f"{MENU_HTML}<div><h1>{BLOCKS[0]}</h1>{divs}</div>")
    assert extract_texts(spark, tree, pages) == ["\n".join(BLOCKS)] * len(pages)
    page_with_note = f"<article>{opening}<div><div>Note</div><p>Mind this.</p></div><h2>{rest}</article>"
    expected_blocks = [*BLOCKS[:4], "Note", "Mind this.", *BLOCKS[4:]]
    assert extract_texts(spark, tree, [page_with_note]) == ["\n".join(expected_blocks)]


def test_keeps_body_when_summary_follows_title(spark, tree):
    paragraphs = [generate_text(60, seed) for seed in range(10, 15)]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    pages = [
        f"{MENU_HTML}<div><h1>A title</h1><p>{generate_text(25, 9)}</p></div><div>{body}</div>",
        f"<article><h1>A title</h1><p>{generate_text(70, 9)}</p><div><div>Monday</div>{body}</div>",
    ]
    for text in extract_texts(spark, tree, pages):
        assert text.startswith("A title\n") and text.endswith("\n".join(paragraphs))


def test_excludes_siblings_of_titled_article(spark, tree):
    teaser = f"<article><h3><a href=/x>Another story</a></h3>{OTHER_PARAGRAPH_HTML}</article>"
    article = f"<article>{ARTICLE_HTML}</article>"
    pages = [
        f"{MENU_HTML}<main><div>{OTHER_PARAGRAPH_HTML}</div>{article}</main>",
        f"{MENU_HTML}{article}<div>{teaser * 3}</div>",
        f"<div id=content>{article}<div class=rail><h3>About us</h3>{OTHER_PARAGRAPH_HTML}</div></div>",
        f"<main>{ARTICLE_HTML}<div id=disqus_thread>{OTHER_PARAGRAPH_HTML}</div></main>",
    ]
    assert extract_texts(spark, tree, pages) == ["\n".join(BLOCKS)] * len(pages)


def test_heading_anchors_and_syntax_highlighting_are_not_boilerplate(spark, tree):
    snippets = {
        "<h2 id=social-media>Social media</h2>": "Social media",
        "<h2><span id=Search_methods>Search methods</span></h2>": "Search methods",
        "<pre>x = 1 <span class=comment># one</span></pre>": "x = 1 # one",
    }
    pages = [
        f"<article>{ARTICLE_HTML}{snippet}{OTHER_PARAGRAPH_HTML}</article>"
        for snippet in snippets
    ]
    assert [text.split("\n")[-2] for text in extract_texts(spark, tree, pages)] == [
        *snippets.values()
    ]


def test_handles_edge_case_pages(spark, tree):
    pages = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>{OTHER_PARAGRAPH_HTML}</footer>": "",
        "<article><p>cut <b>off</b> <a hre": "cut off",
        "<article>" + "<div><p><b>a b" * 30_000: "\n".join(["a b"] * 30_000),
    }
    assert extract_texts(spark, tree, [*pages, *pages]) == [*pages.values()] * 2
    assert extract_texts(spark, tree, []) == []


def test_other_columns_pass_through(spark, tree):
    pages = corpus.with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, [(None, None, LAYOUTS[0])]), "text"
    )
    result = extract_main_text(pages, tree)
    corpus.assert_conflicting_columns_preserved(result)
    assert collect_sorted(result, "page_id", "text") == [(None, "\n".join(BLOCKS))]


def test_fits_tree_on_custom_labels(spark):
    labelled = create_df(
        spark,
        "html string, main_text string",
        [(MENU_HTML + ARTICLE_HTML, "Menu item")] * 3,
    )
    menu_tree = fit_block_tree(labelled)
    assert extract_texts(spark, menu_tree, [MENU_HTML + OTHER_PARAGRAPH_HTML]) == [
        "\n".join(["Menu item"] * 5)
    ]
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(
            create_df(spark, "html string, main_text string", [(None, None)])
        )


def test_main_texts_query_extracts_sample_articles(spark):
    expected = []
    for page_id, url, page in corpus.sample_rows("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.main_texts(spark, sample_dir("sf0.01"))) == expected
