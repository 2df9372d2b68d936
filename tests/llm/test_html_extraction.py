"""Articles are taken whole and alone. All pages are made up for the tests."""

import random
import time

import pytest

from spanledger.llm.html_extraction import extract_main_text
from spanledger.llm.html_page import Page
from tests.llm.made_up import collect_by_id, generate_text
from tests.support import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
MAIN_CONTENT = "A sentence that goes on for long enough to be the story of this page."
BOILERPLATE_TEMPLATE = """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="cookie-banner"><p>We use cookies for a great many different purposes.</p></div>{}
<aside><p>Popular</p></aside><section id=comments><article><p>{}</p></article></section>
<form><label>Mail</label><input></form><footer>Imprint</footer>"""

CASES = {
    "": "",
    "just  text": "just text",
    BOILERPLATE_TEMPLATE.format("", MAIN_CONTENT): "",
    BOILERPLATE_TEMPLATE.format(
        "<div class=post><h1>T</h1><p>Short.</div>", MAIN_CONTENT * 9
    ): "T\nShort.",
    "<article><h1>A &amp; B</h1><p><b>one\n two<br><p>&lt;p&gt; &#233;<i>t</i>é</p></article>": (
        "A & B\none two\n<p> été"
    ),
    '<title>x</title><script>var a="</p><p>no";</script><style>p{}</style><p>a < b<!-- <p>no -->': (
        "a < b"
    ),
    f"<main><p>{MAIN_CONTENT}<div class=ad>Buy</div><p title='a>b'>See <a href=x>this</a>.</main>": (
        f"{MAIN_CONTENT}\nSee this."
    ),
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p>e<button>x</button>f</article>": (
        "a\nb\nc\nd\nef"
    ),
    f"<article><header><h1>T</h1>By X</header><p>{MAIN_CONTENT}<p>{MAIN_CONTENT}<p hidden>x</article>": (
        f"T\n{MAIN_CONTENT}\n{MAIN_CONTENT}"
    ),
    f"<form><div class=has-sidebar><h1>T</h1><div><p>{MAIN_CONTENT}</div></div></form>": f"T\n{MAIN_CONTENT}",
    f"<div><a href=a>a</a> <a href=b>b</a> <a href=c>c</a></div><div>{MAIN_CONTENT}</div><div>2020</div>": (
        MAIN_CONTENT
    ),
    f"<div class=part>{MAIN_CONTENT}</div><div class=x>Also</div><div class=part>End.</div>": (
        f"{MAIN_CONTENT}\nEnd."
    ),
    f"<article><p>{MAIN_CONTENT}<p class='cut": MAIN_CONTENT,
    BOILERPLATE_TEMPLATE.format(
        "<article class=comments-open><h1>T</h1></article>", MAIN_CONTENT
    ): "T",
    "<p>a <span class=ad>Buy</span><span class=comment># b</span>": "a # b",
}


@pytest.mark.parametrize(("markup", "expected"), CASES.items(), ids=range(len(CASES)))
def test_extracts_main_text_from_single_page(markup, expected):
    page = Page(markup)
    assert page.text(page.containers(())) == expected


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>x</i>", "<", "<a b='", "<!--", "&#1", "9", "<td>x"]
)
def test_parses_pathological_html_within_time_limit(piece):
    start_time = time.process_time()
    page = Page("&#" + piece * 50_000)
    page.text(page.containers(()))
    assert time.process_time() - start_time < 5


def test_host_level_container_overrides_page_level_choice(spark, any_size):
    rng = random.Random(0)
    boilerplate = generate_text(rng, 60)

    def render_page(page_id, article):
        return f'<div id="p-{page_id}"><div class="x1">{article}</div></div><div class="x2">{boilerplate}</div>'

    articles = [
        *(generate_text(rng, 300) for _ in range(3)),
        *(f"Brief {n}." for n in range(9)),
        "",
    ]
    rows = [
        (n, f"https://A.example.org/{n}", render_page(n, article))
        for n, article in enumerate(articles)
    ]
    rows += [
        (20, "https://a.example.org/other", f"<main>{MAIN_CONTENT}</main>"),
        (21, None, None),
    ]
    rows += [(22, "https://b.example.org/", render_page(0, "Brief."))]
    actual = collect_by_id(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA)), "text", "container"
    )
    assert actual == {
        n: (article, "body>div#p-*>div.x1") for n, article in enumerate(articles)
    } | {
        20: (MAIN_CONTENT, "body>main"),
        21: ("", "body"),
        22: (boilerplate, "body>div.x2"),
    }
