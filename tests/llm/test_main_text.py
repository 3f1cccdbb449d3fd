"""Tests for wrapper inference and main text extraction on synthetic sites."""

from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.article import extract_article_blocks
from farelake.llm.main_text import extract_main_text, infer_wrappers
from farelake.llm.markup import parse
from farelake.llm.wrappers import (
    decoded,
    serialize_wrapper,
    expression,
    generalise,
    match_children,
    prune,
    build_page_wrapper,
)
from tests.builders import collect_rows
from tests.llm.corpora import generate_text, with_clashing_columns

TEMPLATES = {
    "semantic": """<header><h1>Daily</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1><div>{aside}</div></header>{paragraphs}<div class="ad">{aside}</div>
        <form><p>{aside}</p></form><section id="comments">{comments}</section></article></main>
        <aside>{aside}</aside><footer>{aside}</footer>""",
    "named boxes": """<form><div class="cookie-notice">Accept</div><div id="menu">{menu}</div>
        <div class="page has-sidebar"><div class="post"><h1>{title}</h1>
        <div class="body with-comments">{paragraphs}</div></div>
        <div class="sidebar"><p>{aside}</p></div><div class="comments">{comments}</div></div></form>""",
    "meaningless names": """<div class="a1">{menu}</div><div class="a2">We use biscuits.</div>
        <div class="a3"><div class="a4"><h1>{title}</h1>{paragraphs}<p class="a5">Subscribe now!</p>
        <div class="a6">{menu}</div></div><div class="a7"><h3>Your say</h3>{comments}</div></div>
        <div class="a8">{aside}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{paragraphs}<td>{aside}</table>
        <div>All rights reserved.</div>""",
    "nameless boxes": "<div>{menu}</div><div><h1>{title}</h1>{boxes}</div><div>{aside}</div>",
    "sections": """<div>{menu}</div><article><h1>{title}</h1>{sections}</article>
        <div class="x">{comments}</div>""",
}


def page(template: str, n: int) -> tuple[str, list[str]]:
    """Return a page's HTML and article blocks. Some articles are shorter than their comments."""
    title, *blocks = [
        generate_text((n, k), 3 if n % 7 == 3 or not k else 50)
        for k in range(n % 5 + 2)
    ]
    links = "".join(f'<li><a href="/">{generate_text((n, k), 2)}</a>' for k in range(4))
    body = template.format(
        menu=f"<ul>{links}</ul>",
        title=title,
        paragraphs="".join(f"<p>{block}</p>" for block in blocks),
        boxes="".join(f"<div>{block}</div>" for block in blocks),
        sections="".join(f"<section><p>{block}</p></section>" for block in blocks),
        aside=generate_text((n, "aside"), 12),
        comments="".join(
            f"<div><p>{generate_text((n, k, 0), 30)}</p></div>" for k in range(n % 4)
        ),
    )
    return f"<html><head><title>{title}</title></head><body>{body}</body></html>", [
        title,
        *blocks,
    ]


def infer_wrapper_from_pages(*pages: str):
    return reduce(generalise, (build_page_wrapper(parse(html)) for html in pages))


def extract_single_page_blocks(html: str) -> list[str]:
    return extract_article_blocks(infer_wrapper_from_pages(html), parse(html))


def test_mismatches_generalise_to_text_slots_optionals_and_repeats():
    wrapper = infer_wrapper_from_pages(
        "<h1>Books</h1><dl><dt>a<dd>the first</dl>",
        "<h1>Books</h1><aside>new</aside><dl><dt>b<dd>the second<dt>c<dd>more</dl>",
        "<h1>Books</h1><dl><dt>d<dd>the third</dl>",
    )
    assert expression(decoded(serialize_wrapper(wrapper))) == (
        "<html><h1>#fixed</>(<aside>#text</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )


@pytest.mark.parametrize("template", TEMPLATES.values(), ids=TEMPLATES)
def test_extracts_article_without_boilerplate(template):
    pages = [page(template, n) for n in range(20)]
    wrapper = infer_wrapper_from_pages(*(html for html, _ in pages))
    for html, blocks in pages:
        assert extract_article_blocks(wrapper, parse(html)) == blocks


@pytest.mark.parametrize(
    "layout", ["<div>{}</div><div class=x>{}</div>", "<div>{}<div>{}</div>"]
)
@pytest.mark.parametrize(
    ("caption", "comment"),
    [
        ("", "<div class=y><div class=z>{name}</div><p>{text}</p></div>"),
        ("<h3>{count} voices</h3>", '<div><p>{text}</p><a href="/">{name}</a></div>'),
        ("<h2>Kommentare ({count})</h2>", "<p>{text}</p>"),
    ],
)
def test_excludes_long_comment_thread_without_semantic_class_names(
    layout, caption, comment
):
    pages = []
    for n in range(6):
        blocks = [generate_text((n, "title"), 4), generate_text(n, 30)]
        comments = (
            comment.format(name=generate_text(k, 2), text=generate_text((n, k)))
            for k in range(1 + 9 * n)
        )
        thread = caption.format(count=1 + 9 * n) + "".join(comments)
        pages.append(
            (layout.format("<h1>{}</h1><p>{}</p>".format(*blocks), thread), blocks)
        )
    wrapper = infer_wrapper_from_pages(*(html for html, _ in pages))
    for html, blocks in pages:
        assert extract_article_blocks(wrapper, parse(html)) == blocks


@pytest.mark.parametrize(
    "section",
    [
        "<section><h2>{}</h2><p>{}</p></section>",
        "<div><p>{}</p><p>{}</p></div>",
        "<table><tr><th>{}<td>{}</table>",
    ],
)
def test_repeated_article_sections_are_not_treated_as_comments(section):
    pairs = [(generate_text((n, "short"), 2), generate_text(n)) for n in range(6)]
    body = "".join(section.format(*pair) for pair in pairs)
    html = f"<article><h1>Title</h1><p>{generate_text('lead')}</p>{body}</article>"
    assert extract_single_page_blocks(html) == [
        "Title",
        generate_text("lead"),
        *(text for pair in pairs for text in pair),
    ]


def test_decodes_entities_and_strips_markup():
    html = f"""<article><p title="a>b">One <b>bo</b>ld&nbsp; &amp;lt; 1 < 2<br>line&#{"0" * 5000}33;
        <script>var end = "</p>";</script><!-- <p>hidden --><button>Like</button>
        <P>Two<br> <br/>Three<ul><li>x<li>x</ul><p>Two</article><style>p{{}}"""
    assert extract_single_page_blocks(html) == [
        "One bold &lt; 1 < 2 line!",
        "Two",
        "Three",
        "x",
        "x",
        "Two",
    ]


def test_keeps_all_blocks_inside_article_element():
    html = f"<article><h1>Title</h1><div class=lead>Lead</div><div><p>{generate_text(0)}</div></article>"
    assert extract_single_page_blocks(html) == ["Title", "Lead", generate_text(0)]


def test_duplicate_pages_are_not_treated_as_boilerplate():
    html, blocks = page(TEMPLATES["semantic"], 4)
    assert (
        extract_article_blocks(infer_wrapper_from_pages(*[html] * 5), parse(html))
        == blocks
    )


def test_pruned_wrapper_still_extracts_text_for_removed_terms():
    pages = [
        f"<article><p>{generate_text(n)}<p class={generate_text(n, 1)}>own {n}</article>"
        for n in range(50)
    ]
    wrapper = prune(infer_wrapper_from_pages(*pages), max_terms=10)
    assert expression(wrapper) == "<html><article><p>#text</></></>"
    assert extract_article_blocks(wrapper, parse(pages[7])) == [
        generate_text(7),
        "own 7",
    ]


def test_template_with_thousands_of_terms_is_not_pruned(spark):
    divs = "".join(
        f'<div class="{generate_text(n, 2).replace(" ", "")}">{n}</div>'
        for n in range(1100)
    )
    template = TEMPLATES["meaningless names"] + f"<div>{divs}</div>"
    site_pages = [page(template, n) for n in range(12)]
    rows = [
        (n, f"https://large.example/{n}", html)
        for n, (html, _) in enumerate(site_pages)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = collect_rows(
        extract_main_text(pages_df, infer_wrappers(pages_df)), "page_id", "text"
    )
    assert actual == [
        (n, "\n\n".join(blocks)) for n, (_, blocks) in enumerate(site_pages)
    ]


def test_pruning_preserves_rare_fixed_text_terms():
    pages = [
        f"<article><p>{generate_text(n)}<p class=zz>Subscribe now!</article>"
        for n in range(3)
    ]
    pages += [f"<article><p>{generate_text(n)}</article>" for n in range(3, 100)]
    assert extract_article_blocks(
        prune(infer_wrapper_from_pages(*pages), max_terms=4), parse(pages[0])
    ) == [generate_text(0)]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<div> </div> <p> <h1> </h1> <ul> </ul> <li> <nav> </nav> a b".split()
            )
        ).map("".join),
        min_size=2,
    )
)
def test_wrapper_matches_all_training_pages(pages):
    def matches_recursively(term, node) -> bool:
        member_ids = [id(member) for child in term.terms for member in child.members]
        return all(
            id(pair[0]) in member_ids and matches_recursively(*pair)
            for pair in match_children(term, node)
        )

    wrapper = generalise(
        infer_wrapper_from_pages(*pages[::2]), infer_wrapper_from_pages(*pages[1::2])
    )
    for html in pages:
        assert matches_recursively(wrapper, parse(html))
        assert set("".join(extract_article_blocks(wrapper, parse(html)))) <= set("ab")


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(pages_df)


def test_handles_sites_across_partitions_and_edge_case_rows(spark):
    templates = list(TEMPLATES.values())
    pages = [
        (n, f"https://Site{n % 6}.test/{n}", *page(templates[n % 6], n // 6))
        for n in range(90)
    ]
    edge_cases = [
        (None, None, "<p>no address", ["no address"]),
        (90, "https://site0.test/", None, []),
        *[(91, "", "", [])] * 2,
        (92, "x://deep", "<div>" * 5000 + "deep", ["deep"]),
        (93, "x://long", "<p>line" * 30_000, ["line"] * 30_000),
    ]
    rows = [edge_cases[0], *pages, *edge_cases[1:]]
    pages_df = make_pages_df(spark, [row[:3] for row in rows])
    texts_df = extract_main_text(pages_df, infer_wrappers(pages_df))
    assert collect_rows(texts_df) == [
        (n, url, "\n\n".join(blocks)) for n, url, _, blocks in rows
    ]


def test_handles_empty_input_and_host_without_wrapper(spark):
    empty_wrappers_df = infer_wrappers(make_pages_df(spark, []))
    assert extract_main_text(make_pages_df(spark, []), empty_wrappers_df).count() == 0
    unseen_host_df = make_pages_df(
        spark, [(1, "x://new", "<nav>Home</nav><article>Text</article>")]
    )
    assert extract_main_text(unseen_host_df, empty_wrappers_df).first().text == "Text"
