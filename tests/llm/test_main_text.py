"""Test main text extraction on synthetic HTML pages with various layouts."""

from __future__ import annotations

import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.llm.main_text import extract_main_text, html_to_main_text
from tests.llm.corpus import normalize_rows

FIRST_PARAGRAPH = "The first paragraph tells, at some length, what happened, where, and to whom it happened."
SECOND_PARAGRAPH = "The second goes on, with details, quotes and figures, for those who are still reading."
COMMENTS_HTML = (
    "<p>A reader writes, at great length, with commas, more commas, and still more, that it is wrong.</p>"
    * 9
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another section, number {n}</a>' for n in range(8)
)

PAGE_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><article><header><h1>Title</h1></header>"
    f"<section><p>{FIRST_PARAGRAPH}</p></section><aside>{COMMENTS_HTML}</aside><section><p>{SECOND_PARAGRAPH}</p></section><footer>Tags</footer></article>"
    f'<section id="comments"><article>{COMMENTS_HTML}</article></section><footer>{COMMENTS_HTML}</footer>',
    "named divs": f'<div class="cookie-notice">{COMMENTS_HTML}</div><div class="page with-sidebar"><div><h1>Title</h1><p>{FIRST_PARAGRAPH}</p>'
    f'<div class="ad">Buy, buy, buy</div><p>{SECOND_PARAGRAPH}</p></div><div id="leftSidebar">{COMMENTS_HTML * 3}</div></div>',
    "unnamed divs": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><h1>Title</h1><div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div></div><div>Legal</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h2>Title</h2>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Legal</table>",
    "form around all": f"<form><div><h1>Title</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<ul>{NAV_LINKS_HTML}</ul></div><select><option>a</select></form>",
    "broken": f'<title>No</title><script>var p = "<p>no</p>"</script><article><h1>Title</h2><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i>'
    "<p hidden>no</p><!-- no --><![if x]><style>p{}</style>",
}


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        html_to_main_text(PAGE_LAYOUTS[layout])
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BOILERPLATE_TEMPLATE = f'<nav>{NAV_LINKS_HTML}</nav>{{}}<div class="sidebar">{COMMENTS_HTML}</div><div class="user-comments-x">{COMMENTS_HTML}</div><p>Legal</p>'


@pytest.mark.parametrize(
    "article",
    [
        f'<article class="post category-social tag-menu"><h2>Title</h2>{BODY_HTML}</article>',
        f'<article><header><h2>Title</h2></header><div class="content has-sidebar">{BODY_HTML}</div></article>',
        f'<article><h1>Title</h1><div class="elementor-widget-container">{BODY_HTML}</div></article>',
        f'<article><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><section id="related-work"><p>{SECOND_PARAGRAPH}</p></section></article>',
        f'<article><h2 id="cookie-recipes">Title</h2>{BODY_HTML}<div class="related-posts">{COMMENTS_HTML}</div></article>',
        f'<article><h2>Title</h2>{BODY_HTML}<form>{COMMENTS_HTML}</form><ul class="share-this">{NAV_LINKS_HTML}</ul></article>',
    ],
)
def test_boilerplate_keyword_in_class_or_id_does_not_drop_article(article):
    assert (
        html_to_main_text(article)
        == html_to_main_text(BOILERPLATE_TEMPLATE.format(article))
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<form><h2>Title</h2>{BODY_HTML}</form><div>Legal</div>",
        f'<div class="sidebar"><div><h2>Title</h2>{BODY_HTML}</div></div><div class="ad">{COMMENTS_HTML}</div><div>Legal</div>',
        f'<article><h1>Title</h1><div class="widget">{FIRST_PARAGRAPH}</div><div class="widget">{SECOND_PARAGRAPH}</div></article>',
    ],
)
def test_ignores_boilerplate_hints_when_too_little_text_remains(page):
    assert html_to_main_text(page) == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize("container", ["article", "div"])
def test_keeps_link_list_inside_article(container):
    links_html = "".join(f'<li><a href="/{name}">{name}</a>' for name in "abc")
    assert (
        html_to_main_text(
            f"<{container}><p>{FIRST_PARAGRAPH}</p><ul>{links_html}</ul><p>{SECOND_PARAGRAPH}</p>"
        )
        == f"{FIRST_PARAGRAPH}\na\nb\nc\n{SECOND_PARAGRAPH}"
    )


def test_unmatched_closing_tags_parse_in_linear_time():
    start_time = time.process_time()
    assert (
        html_to_main_text(
            "<b><div>" + "<i>" * 30_000 + "</b>" * 30_000 + FIRST_PARAGRAPH
        )
        == FIRST_PARAGRAPH
    )
    assert time.process_time() - start_time < 5


def test_random_trees_match_recursive_reference_scorer():
    """Model each tree as a list of subtrees, and each leaf as a ``(plain text, link text)`` paragraph."""
    random = Random(0)

    def generate_tree(depth: int) -> list | tuple:
        if depth and random.random() < depth / 6:
            return "x" * random.randint(1, 400) + "," * random.randint(
                0, 4
            ), "y" * random.choice((0, 0, 40))
        return [generate_tree(depth + 1) for _ in range(random.randint(1, 3))]

    def get_leaves(tree, depth: int = 0) -> list[tuple]:
        return (
            [(*tree, depth)]
            if isinstance(tree, tuple)
            else [x for child in tree for x in get_leaves(child, depth + 1)]
        )

    def to_html(tree) -> str:
        if isinstance(tree, tuple):
            return f"<p>{tree[0]}{tree[1] and f'<a>{tree[1]}</a>'}</p>"
        return f"<div>{''.join(map(to_html, tree))}</div>"

    def link_density(tree) -> float:
        return sum(len(link) for _, link, _ in get_leaves(tree)) / sum(
            len(text + link) for text, link, _ in get_leaves(tree)
        )

    def score(tree) -> float:
        depth_weights = {1: 1, 2: 1 / 2, 3: 1 / 6, 4: 1 / 9, 5: 1 / 12}
        total = 0
        for text, link, depth in get_leaves(tree):
            length = len(text + link)
            total += (
                min(length / 25, 1) + text.count(",") + min(length / 100, 3)
            ) * depth_weights.get(depth, 0)
        return total * (1 - 0.99 * link_density(tree))

    def get_node_paths(tree, ancestors: tuple = ()) -> list[tuple]:
        path = (*ancestors, tree)
        return (
            []
            if isinstance(tree, tuple)
            else [path, *(x for child in tree for x in get_node_paths(child, path))]
        )

    for page in (generate_tree(0) for _ in range(300)):
        *ancestors, best_node = max(
            get_node_paths(page), key=lambda path: score(path[-1])
        )
        min_score = 0.2 * score(best_node)
        while ancestors and len(ancestors[-1]) == 1:
            best_node = ancestors.pop()
        content_nodes = [
            tree
            for tree in (ancestors[-1] if ancestors else [best_node])
            if tree is best_node
            or (
                link_density(tree) < 0.25
                and (isinstance(tree, tuple) or score(tree) >= min_score)
            )
        ]
        assert html_to_main_text("".join(map(to_html, page))) == "\n".join(
            text + link for text, link, _ in get_leaves(content_nodes)
        )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b\n\t<i>c</i>d&nbsp; &lt;p&gt; &#x1D11E; </p><p> </p><p><a href=x>link</a></p><ul><li>e<li>f</ul></article>"
    assert html_to_main_text(page) == "a&b cd <p> 𝄞\nlink\ne\nf"


def test_prefers_short_article_over_long_boilerplate():
    assert (
        html_to_main_text(
            f'<nav>{COMMENTS_HTML}</nav><div class="ad">{COMMENTS_HTML}</div><article><p>Hi.</p></article>'
        )
        == "Hi."
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert html_to_main_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert (
        html_to_main_text("<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000).count("\n")
        == 19_999
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<a>",
                "<li>",
                "<td>",
                "<nav>",
                "<article>",
                "</b>",
                "<![",
                "<!",
                "&#",
                "x",
                " ",
                "<",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, "plain words", "old"),
        (None, "plain words", "old"),
        (3, "<nav>x</nav>", "old"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert normalize_rows(
        extract_main_text(pages_df).select("page_id", "text")
    ) == normalize_rows([(1, ""), (2, ""), (3, ""), *[(None, "plain words")] * 2])
    assert extract_main_text(pages_df.limit(0)).count() == 0
