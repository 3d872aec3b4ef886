"""Test main-text extraction on HTML pages with synthetic articles and comments."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastfive.llm import queries
from lastfive.llm.extraction.blocks import Block
from lastfive.llm.extraction.main_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    BlockRules,
    classify_block,
    extract_main_text,
    reclassify_by_context,
    main_text,
)
from tests.llm.texts import make_documents_df, read_local_table

ENGLISH_PARAGRAPH = (
    "The home side was behind for most of the night, and it took a late run to " * 3
    + "win."
)
GERMAN_PARAGRAPH = (
    "Der Trainer war mit dem Spiel nicht zufrieden und sagte das auch in der " * 3
    + "Kabine."
)
USER_COMMENT = (
    "I was at the game and I think that this is the best thing that I have " * 3
    + "seen."
)
BODY = f"<h1>Late win</h1><p>{ENGLISH_PARAGRAPH}</p><p>It was close.</p><p>{GERMAN_PARAGRAPH}</p>"
EXPECTED_TEXT = (
    f"Late win\n\n{ENGLISH_PARAGRAPH}\n\nIt was close.\n\n{GERMAN_PARAGRAPH}"
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/scores'>Scores</a></ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section><p>{USER_COMMENT}</p></section></main><aside>{USER_COMMENT}</aside><footer>{USER_COMMENT}</footer>",
    "named": f"<div id='cookieNotice'>{USER_COMMENT}</div><div class='has-sidebar'><div class='post'>"
    f"{BODY}</div><div class='comment-list'><p>{USER_COMMENT}</p><p>{USER_COMMENT}</p></div></div>",
    "unnamed": f"<div>{USER_COMMENT}</div><div>{MENU}</div><div>{BODY}</div><div><p>{USER_COMMENT}</p></div>",
    "flat": f"{MENU}<p>Sign in</p>{MENU}{BODY}<p>Share</p>{MENU}<p>&copy; Site</p>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>All rights reserved</table>",
    "inside the article": f"<article>{BODY}<div class='ad'>{USER_COMMENT}</div><form>{USER_COMMENT}</form>"
    f"{MENU}<article>{USER_COMMENT}</article><p hidden>{USER_COMMENT}</p></article>",
    "teasers": f"<article><h2>Other</h2><p>{USER_COMMENT}</p></article><article>{BODY}</article>",
    "layout named after its sidebar": f"<div class='notice'>{USER_COMMENT}</div>"
    f"<div class='sidebar-left'><article>{BODY}</article><aside>{USER_COMMENT}</aside></div>",
    "anchor that is no link": f"<article><a name='top'>{BODY}</article>",
    "page in a form": f"<form>{MENU}<div>{BODY}</div><button>Send</button></form>",
}
TAGS = re.findall("<[^>]*>", "".join(LAYOUTS.values()))

A, B, C, D = (f"<p>{ENGLISH_PARAGRAPH} Part {name}.</p>" for name in "ABCD")
OPENING = f"<h1>Late win</h1>{A}{B}"
SEQUEL = f"<h2>Overtime</h2>{C}{D}"
FINNISH_HTML = f"<p>{'Kotijoukkue voitti ottelun viimeisellä heitolla. ' * 4}</p>"
SPLIT_ARTICLE_LAYOUTS = {
    "sections": f"<main><section>{OPENING}</section><section>{SEQUEL}</section></main>",
    "no common parent": f"<div>{OPENING}</div><div>{C}{D}<p>The end.</p></div>",
    "short sequel": f"<div><div>{OPENING}{C}</div><div>{D}</div></div>",
    "headed sequel": f"<div>{OPENING}{C}</div><div><h2>Overtime</h2>{D}</div>",
    "a box per paragraph": f"<div>{OPENING}</div><div>{C}</div><div>{D}</div>",
    "lead": f"<h1>Late win</h1><div>{A}</div><article>{B}{C}{D}</article>",
    "partly named": f"<div class='story'>{OPENING}</div><div>{SEQUEL}</div>",
    "partly tagged": f"<article>{OPENING}{A}</article><section>{SEQUEL}</section>",
    "tagged lead": f"<article><h1>Late win</h1>{A}</article><main>{B}{C}{D}</main>",
    "live entries": f"<main><div>{OPENING}{C}</div><article>{D}</article></main>",
    "closing table": f"<section>{OPENING}</section><section><table><td>98<td>97</table></section>",
    "no stop words": f"<div><h1>Voitto</h1>{FINNISH_HTML * 2}</div><div>{FINNISH_HTML * 2}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Site</title><style>p{}</style><script>var a = '</p>';</script></head>"
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html>{head}<body><!-- note -->{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


def extract_all_blocks(page: str) -> str:
    return "\n\n".join(filter(None, map(str.strip, re.split("<[^>]*>", page))))


@pytest.mark.parametrize("layout", SPLIT_ARTICLE_LAYOUTS)
def test_extracts_full_article_split_across_sibling_containers(layout):
    article = SPLIT_ARTICLE_LAYOUTS[layout]
    page = f"<body>{MENU}{article}{MENU}<p>Sign in</p><footer>{USER_COMMENT}</footer>"
    assert (
        extract_main_text(article)
        == extract_main_text(page)
        == extract_all_blocks(article)
    )


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(("tag", "cards"), [("main", 1), ("main", 5), ("div", 1)])
def test_prefers_main_article_over_teaser_cards(tag, cards, heading):
    article = f"<{tag}>{BODY}</{tag}>"
    teasers = (
        f"<article><{heading}>Other</{heading}><p>{USER_COMMENT}</p></article>" * cards
    )
    assert (
        extract_main_text(article + teasers)
        == extract_main_text(teasers + article)
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_retains_short_article_next_to_longer_text(heading):
    article = f"<article><{heading}>Late win</{heading}>{A}<p>The end.</p></article>"
    assert extract_main_text(
        f"{article}<div>{f'<p>{USER_COMMENT}' * 4}</div>"
    ).startswith(extract_all_blocks(article))


@pytest.mark.parametrize(
    ("text", "link_density", "label"),
    [
        (ENGLISH_PARAGRAPH, 0, GOOD),
        (ENGLISH_PARAGRAPH, 0.5, BAD),
        (ENGLISH_PARAGRAPH[:100], 0, NEAR_GOOD),
        (ENGLISH_PARAGRAPH[:30], 0, SHORT),
        ("Scores Tables Tickets Shop " * 9, 0, BAD),
    ],
)
def test_classifies_blocks_by_length_stop_words_and_link_density(
    text, link_density, label
):
    assert classify_block(Block(text, link_density, "p"), BlockRules()) == label


def test_reclassifies_blocks_by_nearest_good_or_bad_neighbours():
    labels = [SHORT, NEAR_GOOD, SHORT, GOOD, SHORT, SHORT, GOOD, SHORT, BAD, NEAR_GOOD]
    assert reclassify_by_context(labels, edge=BAD) == [BAD, *[GOOD] * 6, BAD, BAD, BAD]


def test_decodes_html_entities_and_normalizes_whitespace():
    page = (
        "<article><header><h1> A &amp;amp; B </h1></header><p><b>caf&eacute;\n\t&#x1F3C0;<br>"
        "<p>in<i>line</i> <a href='#'>link</a> one<br>two<br> <br>a | b | c &lt;p&gt;</article>"
    )
    assert (
        extract_main_text(page)
        == "A &amp; B\n\ncafé 🏀\n\ninline link one two\n\na | b | c <p>"
    )


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([*TAGS, *"<!&#[x ", ENGLISH_PARAGRAPH])))
def test_handles_malformed_html(fragments):
    text = extract_main_text("".join(fragments))
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark):
    long_page = f"<article>{f'<p>{ENGLISH_PARAGRAPH}' * 5000}</article>"
    pages = [
        None,
        "",
        MENU,
        BODY,
        BODY,
        "<div>" * 20_000 + BODY,
        long_page,
        f"&#{'9' * 5000};{BODY}",
    ]
    pages_df = make_documents_df(spark, enumerate(pages), extra=["html"])
    result = sorted(pages_df.select("doc_id", main_text("text")).collect())
    expected = [
        "",
        "",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "\n\n".join([ENGLISH_PARAGRAPH] * 5000),
        EXPECTED_TEXT,
    ]
    assert [text for _, text in result] == expected
    assert make_documents_df(spark, []).select(main_text("text")).collect() == []


def test_report_matches_article_element_text(spark, corpus_dir):
    expected = []
    for page in read_local_table(corpus_dir, "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(spark, corpus_dir).collect()) == sorted(expected)
