"""Test main-text extraction on synthetic pages with known article text."""

import html
import random
import re
from statistics import geometric_mean

import pytest

from tantiem.llm import queries
from tantiem.llm.main_text import extract_main_text, extract_article_text
from tests.llm.support import (
    collect_sorted,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_rows

LONG_PARAGRAPH = "The ferry left at dawn, as it always does. Nobody aboard, not even the cook, was awake."
BLOCKS = [
    "The ferry",
    LONG_PARAGRAPH,
    "Later",
    LONG_PARAGRAPH + " Twice.",
    "one item",
    "Short.",
    "A quote",
    LONG_PARAGRAPH,
]
HEADLINE = "<h1>{}</h1>".format(*BLOCKS)
BODY = (
    "<p>{1}</p><h2>{2}</h2><p class=wide>{3}<ul><li>{4}</ul><p>{5}</p>"
    "<blockquote><p>{6}</blockquote><p>{7}</p>"
).format(*BLOCKS)
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long and tempting title.</a></li>" * 12
    + "</ul>"
)
USER_COMMENTS = (
    "<div><p>I was there too, and I must say, it was not like that at all. Really.</p></div>"
    * 9
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>"
        f"<header>{HEADLINE}</header>{BODY}<aside>{LONG_PARAGRAPH}</aside><form><p>{LONG_PARAGRAPH}</p></form>"
        f"</article></main><footer>{LONG_PARAGRAPH}</footer>"
    ),
    "named": (
        f"<div class='page has-sidebar'><div id=cookieNotice>{LONG_PARAGRAPH}</div><div class=post>{HEADLINE}"
        f"<div class=entry>{BODY}<div class='ad-slot'>{LONG_PARAGRAPH}</div></div></div>"
        f"<div id=comments>{USER_COMMENTS}</div></div>"
    ),
    "nameless": (
        f"<div class=qa>{LINKS}</div><div class=qb><div class=qc>{HEADLINE}{BODY}"
        f"<div class=qd>Buy now</div></div><div class=qe>{USER_COMMENTS}</div></div>"
        "<div class=qf>All rights reserved. No copying, please.</div>"
    ),
    "nested": (
        f"<div class=x1>{LINKS}</div><article>{HEADLINE}<div class=x2>{BODY}</div>"
        f"<div class=x3>Try our ferries!</div></article><div class=x4>{LONG_PARAGRAPH}</div>"
    ),
    "flat": (
        f"<h1><a href=/self>{BLOCKS[0]}</a></h1><div class=k1>{BODY}{LINKS}"
        f"<div class=k2>{USER_COMMENTS}</div></div><div class=k3><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>"
    ),
    "table": (
        f"<table><tr><td>{LINKS}<td>{HEADLINE}{BODY}<tr><td colspan=2>All rights reserved.</table>"
    ),
    "wrapped": (
        f"<form><div class='layout sidebar-left'>{LINKS}<div>{HEADLINE}{BODY}</div></div></form>"
    ),
    "bare": (
        f"<div><div>{LINKS}</div><div>{HEADLINE}{BODY}</div><div>{USER_COMMENTS}</div>"
        "<div>Imprint</div></div>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_including_short_blocks(layout):
    page = f"<html><head><title>{LONG_PARAGRAPH}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_article_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize("wrapper", ["form", "div class=content-sidebar-wrap"])
def test_main_element_wrapper_is_not_boilerplate_when_comments_dominate(wrapper):
    page = f"<{wrapper}><main>{BODY}</main><div id=comments>{USER_COMMENTS * 3}</div>"
    assert extract_article_text(page).split("\n\n") == BLOCKS[1:]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n\t <b>bo</b>ld &lt;p&gt;",
            "a &lt; b é bold <p>",
        ),
        ("<P title='a>b'>one<br>two<br> <BR>three", "one two\n\nthree"),
        (
            "<script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><p>yes<svg/> so",
            "yes so",
        ),
        (
            "<p>kept</p><p hidden>no</p><p style='display: none'>no<script>cut off",
            "kept",
        ),
        ("</div></p>1 < 2 and <p>more</p></p><a href=", "1 < 2 and\n\nmore"),
        ("<p>See <a href=x>this</a> for more.", "See this for more."),
        (f"<nav>{LINKS}</nav>{LINKS}<footer>{LONG_PARAGRAPH}</footer>", ""),
        (
            "<p>a<span hidden>no<span>no</span>no</span> b<img hidden> c<i hidden/> d",
            "a b c d",
        ),
        ("<p>a <a class='x ad-link' href=x>no</a><b class=adjective>b</b>", "a b"),
        ("<body style='display:none'><p>a<span hidden>never closed<p>b", "a\n\nb"),
        ("<p>a<svg><svg><text>no</text></svg><svg/><text>no</text></SVG> b", "a b"),
        (
            f"<div class=cookie-banner><p>{LONG_PARAGRAPH}</div><form><p>{LONG_PARAGRAPH}</form>",
            "",
        ),
        ("<p>a<video><source src=x>Cannot play this.</video>", "a"),
    ],
)
def test_parses_html_like_a_browser(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("headline", [HEADLINE, ""])
def test_prefers_short_semantic_article_over_long_unlabelled_sidebar(tag, headline):
    page = f"<div class=q1><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div><{tag}>{headline}<p>Cancelled</p></{tag}>"
    assert extract_article_text(page).split("\n\n") == [
        *BLOCKS[: bool(headline)],
        "Cancelled",
    ]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("sizes", [(2, 2), (40, 2, 300, 1, 40)])
def test_extracts_full_article_split_across_containers(tag, sizes):
    parts = [
        [f"{LONG_PARAGRAPH} {part}-{i}" for i in range(size)]
        for part, size in enumerate(sizes)
    ]
    body = "".join(f"<div><p>{'<p>'.join(part)}</div>" for part in parts)
    page = f"<{tag}>{HEADLINE}<div class=body>{body}</div></{tag}><div class=q1>{USER_COMMENTS}</div>"
    assert extract_article_text(page).split("\n\n") == sum(parts, BLOCKS[:1])


def test_keeps_sections_with_different_classes_and_drops_nested_comments():
    page = (
        f"<article><div class=lead><p>{LONG_PARAGRAPH}</div><div class=body>{BODY * 50}</div>"
        f"<div class=q1>Buy now</div><article>{USER_COMMENTS}</article></article>"
    )
    assert extract_article_text(page).split("\n\n") == [
        LONG_PARAGRAPH,
        *BLOCKS[1:] * 50,
    ]


def test_keeps_short_trailing_article_container():
    page = f"<article>{HEADLINE}<div class=body><div>{BODY}</div><div><p>End</div></div></article>"
    assert extract_article_text(page).split("\n\n") == [*BLOCKS, "End"]


def test_comment_in_article_tag_does_not_replace_text_under_headline():
    page = f"<div class=q1>{HEADLINE}{BODY}</div><article><p>Well said.</p></article>"
    assert extract_article_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f"<main>Top<article class='post comments-open'><h2>{BLOCKS[0]}</h2>{BODY}</article></main>",
        f"<main>{HEADLINE}<div class='prose overflow-hidden'>{BODY}<p class=hidden>no</div></main>",
        f"<article>{HEADLINE}{BODY}<section id=comments>{USER_COMMENTS}</section><p class=ad>{LONG_PARAGRAPH}",
        f"<main>{HEADLINE}{BODY}<div class=responses>{USER_COMMENTS * 20}</div></main>",
        f"<main>{HEADLINE}{BODY}<section id=newsletter><p>{LONG_PARAGRAPH}</section></main>",
        f"<div>{HEADLINE}<div class='ad flex mx-auto'><p>{LONG_PARAGRAPH}</div><div class=q1>{BODY}</div>",
        f"<div>{HEADLINE}{BODY}<div class=comments-area>{('<p>' + LONG_PARAGRAPH) * 300}</div></div>",
        f"<main><div class=q1>{HEADLINE}{BODY}</div><div class=q2>{USER_COMMENTS}</div></main>",
    ],
)
def test_class_and_id_heuristics_keep_article_and_drop_comments(page):
    assert extract_article_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "part",
    [
        "<section id=discussion><p>{}</section>",
        "<section id=related-work><p>{}</section>",
        "<h2 id=social-history>{}</h2>",
        "<h2><a href='#s'>{}</a></h2>",
        "<div class=highlight><div class=code><pre>{}</pre></div></div>",
    ],
)
def test_keeps_anchored_sections_and_wrapped_code_blocks(part):
    page = f"<article>{HEADLINE}<div class=body>{BODY}{part.format('x = 1')}</div></article>"
    assert extract_article_text(page).split("\n\n") == [*BLOCKS, "x = 1"]


@pytest.mark.parametrize("lead", [LONG_PARAGRAPH, f"<p>{LONG_PARAGRAPH}</p>"])
@pytest.mark.parametrize("start", ["<div class=lead>", f"{HEADLINE}<div class=q1>"])
def test_keeps_sibling_lead_paragraph_without_semantic_tags(start, lead):
    page = (
        f"{start}{lead}</div><div class=body>{BODY * 9}</div><div class=q2>{lead}</div>"
    )
    expected = [*BLOCKS[: HEADLINE in start], LONG_PARAGRAPH, *BLOCKS[1:] * 9]
    assert (
        extract_article_text(page).split("\n\n")
        == extract_article_text(f"<div>{page}").split("\n\n")
        == expected
    )


def test_unlabelled_container_selection_matches_reference_scores():
    def compute_features(texts):
        length = sum(map(len, texts))
        n_punctuation = sum(text.count(".") for text in texts)
        return [
            length,
            length / len(texts),
            n_punctuation + 1,
            n_punctuation / len(texts) + 1,
        ]

    def score_paths(container):
        path_features = {
            tag: compute_features(texts) for tag, texts in container.items()
        }
        length, _, n_punctuation, _ = map(sum, zip(*path_features.values()))
        means = [
            sum(features[i] * features[0] for features in path_features.values())
            / length
            for i in (1, 3)
        ]
        pooled = [length, means[0], n_punctuation, means[1]]
        return {
            tag: geometric_mean(
                0.1 * value + 0.9 * pooled_value
                for value, pooled_value in zip(features, pooled)
            )
            for tag, features in path_features.items()
        }

    def make_random_texts():
        sizes = rng.sample(range(1, 40), rng.randint(1, 5))
        return [" ".join(rng.choices(["word", "end."], k=size)) for size in sizes]

    rng, outcomes = random.Random(0), set()
    for _ in range(200):
        containers = [
            {tag: make_random_texts() for tag in ("p", "h3")} for _ in range(4)
        ]
        max_score, page, expected = (
            max(max(score_paths(container).values()) for container in containers),
            "",
            [],
        )
        for index, container in enumerate(containers):
            blocks = [(tag, text) for tag in container for text in container[tag]]
            markup = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
            page += f"<div class=q{index}>{markup}</div>"
            proximity = 1 if max_score in score_paths(container).values() else 0.25
            selected_tags = {
                tag
                for tag, score in score_paths(container).items()
                if score * proximity >= 0.2 * max_score
            }
            expected += [text for tag, text in blocks if tag in selected_tags]
            outcomes.add((proximity, len(selected_tags)))
        assert extract_article_text(page, threshold=0.2).split("\n\n") == expected
    assert outcomes >= {(0.25, 0), (0.25, 1), (0.25, 2)}


def test_decodes_character_references_of_any_length():
    assert (
        extract_article_text(f"&#{'0' * 5000}65; &#{'1' * 5000}; &#{'0' * 5000};")
        == "A \ufffd \ufffd"
    )


def test_long_deeply_nested_and_unterminated_pages_are_fully_parsed():
    assert (
        extract_article_text(f"<p>{LONG_PARAGRAPH}" * 20_000).count(LONG_PARAGRAPH)
        == 20_000
    )
    assert extract_article_text("<div>" * 20_000 + LONG_PARAGRAPH) == LONG_PARAGRAPH
    assert extract_article_text(LONG_PARAGRAPH + "<a x=' " * 50_001) == LONG_PARAGRAPH


def test_returns_text_for_null_empty_and_duplicate_pages(spark):
    rows = [(1, None), (None, ""), (2, "<p>Hi.</p>"), (2, "<p>Hi.</p>")]
    pages = with_conflicting_columns(
        make_df(spark, rows, "page_id long, html string"), "text"
    )
    assert sorted_rows(extract_main_text(pages), "page_id", "text") == [
        (None, ""),
        (1, ""),
        *[(2, "Hi.")] * 2,
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, regular_sources):
    pages = (
        read_sample_table(regular_sources, "pages")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    for page, row in zip(
        pages,
        collect_sorted(queries.page_texts(spark, regular_sources), "page_id"),
        strict=True,
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert (row["text"], row["n_chars"]) == (text, len(text))
