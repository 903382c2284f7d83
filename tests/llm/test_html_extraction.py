"""Tests for extracting article text from synthetic HTML sites."""

import random
from collections import defaultdict
from itertools import product, starmap
from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list, struct

from nightledger import scaling
from nightledger.llm.html_extraction import (
    MIN_TEMPLATE_PAGES,
    infer_templates,
    extract_main_text,
    outline_pages,
)
from nightledger.llm.page_outline import ROOT_TOKEN_ID, TokenKind, outline_of
from nightledger.llm.page_template import TemplateMember, Template
from nightledger.llm.workspace import ScratchDir
from tests.llm.corpus import random_words, table
from tests.support import rows_of

SCHEMA = "page_id long, url string, html string"

SEMANTIC_PAGE_TEMPLATE = """<!DOCTYPE html><title>{0}</title><style>p{{}}</style><script>x="</p>"</script><body class=sidebar>
<header><h1>The Site</h1></header><nav><a href=/>{noise}</a></nav><div class=cookie-notice>{noise}</div>
<main><article><header><h1>{0}</h1><span>by {noise}</span></header><p>{1}<div class=ad>{noise}</div><p>{2}
<p>Thanks for reading!</p><section id=comments><p>{noise}</section></article></main>
<aside>{noise}</aside><form><label>{noise}</label></form><footer>&copy; {noise}</footer>"""

# This markup has no semantic hints, so boilerplate can only be detected by its repetition across pages.
PLAIN_PAGE_TEMPLATE = """<div class=a><a href=/1>{noise}</a></div><div class=b>{welcome}</div>
<div class=c><h1>{0}</h1><div class=d><p>{1}</p><p>{2}</p><p>Tell your friends.</p></div>
<div class=e><div class=f><p>{noise}</p><p>Answer</p></div><div class=f><p>{noise}!</p><p>Answer</p></div></div></div>
<div class=g>{noise}</div>"""


def test_removes_boilerplate_and_preserves_shared_article_lines(spark):
    rng, rows, expected = random.Random(4), [], []
    welcome, duplicate_text = (
        " ".join(random_words(rng, n_words)) for n_words in (400, 30)
    )
    sites = {
        "news": [SEMANTIC_PAGE_TEMPLATE] * 12,
        "plain": [PLAIN_PAGE_TEMPLATE] * 12,
        "copies": ["<article><p>{0}<p>{1}<p>{2}"] * 5,
    }
    for host, layouts in sites.items():
        for i, layout in enumerate(layouts):
            noise, *blocks = (
                " ".join(random_words(rng, n_words)) for n_words in (25, 4, 30, 30)
            )
            blocks[2] = "A line that every other article has." if i % 2 else blocks[2]
            blocks = [duplicate_text] * 3 if host == "copies" else blocks
            html = layout.format(*blocks, noise=noise, welcome=welcome)
            rows.append((len(rows), f"https://{host}.example/{i}", html))
            expected.append("\n".join(blocks))
    actual = rows_of(extract_main_text(table(spark, SCHEMA, rows)))
    assert actual == [
        (page_id, url, text, len(text))
        for (page_id, url, _), text in zip(rows, expected)
    ]


@pytest.mark.parametrize(
    "row_limit", [scaling.BROADCAST_ROW_LIMIT, 0], ids=["broadcast", "shuffled"]
)
def test_infers_separate_template_for_rare_layout_on_host(
    spark, monkeypatch, row_limit
):
    monkeypatch.setattr(scaling, "BROADCAST_ROW_LIMIT", row_limit)
    rng, rows, expected = random.Random(4), [], []
    welcome = " ".join(random_words(rng, 400))
    for page_id, layout in enumerate(
        [PLAIN_PAGE_TEMPLATE] * 12 + [SEMANTIC_PAGE_TEMPLATE] * 388
    ):
        noise, *blocks = (
            " ".join(random_words(rng, n_words)) for n_words in (25, 4, 30, 30)
        )
        rows.append(
            (
                page_id,
                f"https://large.example/{page_id}",
                layout.format(*blocks, noise=noise, welcome=welcome),
            )
        )
        expected.append((page_id, "\n".join(blocks)))
    # Duplicate rows are preserved. The template is not applied to identical markup with a different or missing host.
    html = rows[0][2]
    fallback_text = "\n".join(Template().article(outline_of(html)))
    rows += [
        rows[-1],
        (400, "https://other.example/", html),
        (401, None, html),
        (402, "https://large.example/", None),
    ]
    expected += [expected[-1], (400, fallback_text), (401, fallback_text), (402, "")]
    assert (
        rows_of(extract_main_text(table(spark, SCHEMA, rows)), "page_id", "text")
        == expected
    )


STEP_TEMPLATES = {
    "list": "<ol>" + "<li><p>Step<p>{}" * 3 + "</ol>",
    "boxes": "<div class=step><div class=label>Step</div><p>{}</div>" * 3,
    "lines": "<section><h3>Step</h3>{}</section>" * 3,
}
RECIPE_PAGE_TEMPLATE = """<div class=a>Made with love since 1999</div><article><h1>{0}</h1><p>{1}<div>Ingredients</div>
<table><tr><td>Flour<td>{2}</table><div class=b><p>{notice}</div><h2>Method</h2>{steps}{comments}</article>"""
UNLABELED_COMMENT_TEMPLATES = [
    "<div class=c><p>{0}<p>Answer</div>",
    "<div class=c><h4>A guest wrote</h4><p>{0}</div>",
]


@pytest.mark.parametrize("container", ["article", "div"])
def test_preserves_recipe_headings_and_step_labels_for_any_host_size(spark, container):
    rng = random.Random(6)
    layout = RECIPE_PAGE_TEMPLATE.replace("article", container)
    rows = []
    expected = []
    notices = {3: "", 4: "Buy our book.", 400: "Advertisement"}
    for (style, steps), n_pages in product(STEP_TEMPLATES.items(), notices):
        for _ in range(n_pages):
            title, lead, amount, *texts = (
                " ".join(random_words(rng, n_words))
                for n_words in (3, 12, 2, 9, 9, 9, 30, 30)
            )
            # Without a template, unlabelled comments are indistinguishable from recipe content.
            comments = "".join(
                map(UNLABELED_COMMENT_TEMPLATES[n_pages == 4].format, texts[3:])
            ) * (n_pages > 3)
            format_kwargs = {
                "steps": steps.format(*texts),
                "comments": comments,
                "notice": notices[n_pages],
            }
            rows.append(
                (
                    len(rows),
                    f"//{style}{n_pages}.example",
                    layout.format(title, lead, amount, **format_kwargs),
                )
            )
            step_blocks = [block for text in texts[:3] for block in ("Step", text)]
            expected.append(
                [title, lead, "Ingredients", "Flour", amount, "Method", *step_blocks]
            )
    actual = rows_of(extract_main_text(table(spark, SCHEMA, rows)), "page_id", "text")
    assert [text.split("\n") for _, text in actual] == expected


def test_equivalence_classes_match_explicit_occurrence_vectors(spark):
    rng = random.Random(2)
    fragments = [
        "<div class=a><p>One<p>Two</div>",
        "<ul><li>Three</ul>",
        "<div class=b><h2>Four</h2></div>",
    ]
    pages = [
        "".join(fragment * rng.randint(0, 3) for fragment in fragments)
        + f"<h1>{i}</h1>"
        for i in range(30)
    ]
    outlines = list(map(outline_of, pages))
    expected = defaultdict(set)
    actual = defaultdict(set)
    for token in {token for outline in outlines for token in outline.tokens}:
        vector = tuple(
            outline.tokens[token].count if token in outline.tokens else 0
            for outline in outlines
        )
        if sum(map(bool, vector)) >= MIN_TEMPLATE_PAGES:
            expected[vector].add(token)
    rows = [(page_id, "//host.example", html) for page_id, html in enumerate(pages)]
    for member in infer_templates(outline_pages(table(spark, SCHEMA, rows))).collect():
        actual[member.class_id].add(member.token)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )
    assert len(actual) == 5


def test_scratch_dir_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("*/**/*.parquet"))
    with ScratchDir(spark) as scratch:
        texts_df = extract_main_text(
            table(spark, SCHEMA, [(1, "//host.example", "<p>text")]), keep=scratch.table
        )
        assert rows_of(texts_df, "text") == [("text",)]
    assert set(checkpoint_dir.glob("*/**/*.parquet")) == files_before


def test_returns_one_row_per_edge_case_input(spark):
    long_html = "<p>" + "\U0001f3e0 " * 200_000
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "::", "<p>a"),
        (2, "::", "<p>a"),
        (3, "http://x.example", long_html),
    ]
    actual = rows_of(
        extract_main_text(table(spark, SCHEMA, rows)), "page_id", "n_chars"
    )
    assert actual == [(None, 0), (1, 0), (2, 1), (2, 1), (3, 399_999)]
    assert extract_main_text(table(spark, SCHEMA, [])).count() == 0


def test_inconsistently_ordered_tokens_form_no_equivalence_class(spark):
    layouts = {
        "steady": ["<p>One<p>Two"] * 6,
        "restless": ["<p>One<p>Two", "<p>Two<p>One"] * 3,
    }
    rows = [
        (n, f"//{host}/", html)
        for host, pages in layouts.items()
        for n, html in enumerate(pages)
    ]
    members_df = infer_templates(outline_pages(table(spark, SCHEMA, rows)))
    hosts = (
        members_df.groupBy("host")
        .agg(collect_list(struct(*TemplateMember._fields)).alias("members"))
        .collect()
    )
    templates = [Template(starmap(TemplateMember, host.members)) for host in hosts]
    kinds = [
        sorted(member.kind for member in template.members.values())
        for template in templates
    ]
    assert sorted(kinds) == [
        [],
        [TokenKind.TEXT, TokenKind.TEXT, TokenKind.PROSE, TokenKind.GROUP],
    ]


def test_drops_improperly_nested_class_and_its_descendants():
    nodes = [
        (ROOT_TOKEN_ID, ROOT_TOKEN_ID, 1),
        (5, ROOT_TOKEN_ID, 1),
        (6, 5, 2),
        (7, 99, 2),
        (8, 6, 3),
    ]
    members = [
        TemplateMember(token, parent, TokenKind.GROUP, class_id, 1, 0, 0)
        for token, parent, class_id in nodes
    ]
    assert Template(members).members.keys() == {ROOT_TOKEN_ID, 5}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>A&amp;B &#233;&nbsp;\n c<b>d</b>e<!-- <p>no --> &lt;i&gt;",
            ["A&B é cde <i>"],
        ),
        (
            "<article><h1>T</h1><p><b>a<br><p>b<ul><li>c<li>d</ul><table><tr><td>e<td>f</table>",
            list("Tabcdef"),
        ),
        ("<form><div class=sidebar-layout><main><p>kept</main></div></form>", ["kept"]),
        (
            "<p>a<span hidden>x</span><span class=ad>y</span><svg><title/></svg> b</p></div></td>",
            ["a b"],
        ),
        ("<nav><p>menu</nav><footer>end</footer>", []),
        ("<![if !IE]><p>1 < 2<![unknown[ x ]]>", ["1 < 2"]),
        (
            "<header><h1>Site</h1></header><div><header><h1>T</h1><p>by</header><div class=a><p>aaa</div>",
            ["T", "aaa"],
        ),
        (
            "<main><div class=a><p>long one</div><div class=b><p>b</div></main><div class=c>c</div>",
            ["long one", "b"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=[
        "entities",
        "omitted ends",
        "wrappers",
        "unseen",
        "no article",
        "sections",
        "header",
        "main",
        "deep",
    ],
)
def test_falls_back_to_markup_heuristics_without_template(html, blocks):
    assert Template().article(outline_of(html)) == blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<h1 id=social-life>Social life</h1><h2><b id=side-effects>Effects</b></h2>",
            ["Social life", "Effects"],
        ),
        (
            "<pre><code>x = 1 <span class='token comment'># why</span><i hidden>no</i></code></pre>",
            ["x = 1 # why"],
        ),
        ("<h2 class=widget-title>More</h2><p>text<span id=ad>no</span>", ["text"]),
    ],
    ids=["anchors", "syntax colours", "true furniture"],
)
def test_anchors_and_syntax_highlighting_are_not_boilerplate(html, blocks):
    assert Template().article(outline_of(html)) == blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        ("<div>one</p>two</br>three</div>", ["one", "two", "three"]),
        ("<p>a<!-->b<!--->c<!-- no --!>d", ["abcd"]),
        ("<p>Q&A &amp", ["Q&A &"]),
        ("<p>whole<a href='/cut", ["whole"]),
        ("<p>whole<!-- <p>cut", ["whole"]),
        ("<p>whole" + "<a " * 50_000, ["whole"]),
        ("<b><div>" + "<i>" * 50_000 + "</b>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "long references",
        "stray ends",
        "comments",
        "last text",
        "cut tag",
        "cut comment",
        "open tags",
        "misnested",
    ],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert Template().article(outline_of(html)) == blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<article class='post comments-open'><h2>T</h2><p>text</article>",
            ["T", "text"],
        ),
        (
            "<article><h1>T</h1><div class='entry-content share-enabled'><p>text</div></article>",
            ["T", "text"],
        ),
        (
            "<article><p>long text<section id=side-effects><h2>H</h2><p>a</section></article>",
            ["long text", "H", "a"],
        ),
        (
            "<article><p>long text<section id=discussion><p>a</section></article>",
            ["long text", "a"],
        ),
        (
            "<article><p>long text<div id=related-work><h2>H</h2><p>a</div></article>",
            ["long text", "H", "a"],
        ),
        (
            "<p>The <span class=side>left</span> <a class=related-term>flank</a> <b class=menu>x",
            ["The left flank x"],
        ),
        (
            "<article><p>text<section><header><h2>H</h2></header><p>a</section></article>",
            ["text", "H", "a"],
        ),
        (
            "<article><header><h1>T</h1><p>lead</p><span>by X</span></header><p>text</article>",
            ["T", "lead", "text"],
        ),
        (
            "<div class=a><p>long text</div><h2>H</h2><div class=b><p>b</div><div>no</div>",
            ["long text", "H", "b"],
        ),
        (
            "<article><p>text<table><tr><td>a<td><a href=/x>a link</a></table></article>",
            ["text", "a", "a link"],
        ),
        (
            "<div class='content right-sidebar'><h2>T</h2><p>long text<div class=sidebar>no</div>",
            ["T", "long text"],
        ),
    ],
    ids=[
        "state",
        "body",
        "subject",
        "section",
        "heading",
        "sentence",
        "header",
        "lead",
        "siblings",
        "cell",
        "layout",
    ],
)
def test_preserves_article_text_in_common_markup(html, blocks):
    assert Template().article(outline_of(html)) == blocks


@pytest.mark.parametrize(
    "name",
    [
        "comments",
        "comment-list",
        "relatedPosts",
        "share_buttons",
        "social-links",
        "side",
        "promo-blue",
        "ad-2",
    ],
)
def test_removes_boilerplate_inside_article_by_class_name(name):
    html = f"<article><p>The first half.<div class={name}><p>Not this.</div><p>The second half.</article>"
    assert Template().article(outline_of(html)) == [
        "The first half.",
        "The second half.",
    ]


def test_tie_break_is_independent_of_element_order():
    elements = ["<div class=a>one</div>", "<div class=b>two</div>"]
    assert (
        len(
            {
                tuple(Template().article(outline_of("".join(order))))
                for order in (elements, elements[::-1])
            }
        )
        == 1
    )
