"""Tests for main text extraction from HTML. All pages are synthetic."""

from backissue.llm.tag_paths import extract_main_text
from tests.llm.support import documents

FIRST_PARAGRAPH = "The council met on Monday, and after a long debate, it chose a bridge. Work starts soon."
SECOND_PARAGRAPH = "Critics, however, say that the cost is too high. The mayor, for now, has not replied."
STORY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
STORY_TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World", "Sport")
)

CASES = {
    # With no semantic markup, only the ratios distinguish main content from boilerplate.
    f"<div class=a><ul>{MENU_HTML}</ul><div>Log in</div></div><div class=b><h2>A bridge</h2>{STORY_HTML}"
    "<ul><li>Steel<li>Stone</ul></div><div class=c><p>Buy shoes</p><p>Imprint</p></div>": (
        f"A bridge {STORY_TEXT} Steel Stone"
    ),
    f"<header><p>{FIRST_PARAGRAPH}</p></header><nav>{STORY_HTML}</nav><div class='top ad'>{STORY_HTML}</div>"
    "<article><header><h1>Short</h1></header><p>One line.</p><aside>Also read this.</aside>"
    f"<section id=userComments>{STORY_HTML * 5}</section></article><footer>{STORY_HTML}</footer>": (
        "Short One line."
    ),
    f"<body class='sidebar'><div class='post has-comments'>{STORY_HTML}</div><form>{STORY_HTML}</form>": STORY_TEXT,
    "<head><title>T</title><style>p{}</style><script>x='</p><p>no'</script><body><!-- no -->"
    "<p>Fish &amp; chips,\n\t caf&eacute;&#33; <b>W</b>ord<br>next<span hidden>no</span>": (
        "Fish & chips, café! Word next"
    ),
    f"<article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</p></i></div></article><![odd[ x ]]><p": STORY_TEXT,
    f"<p>See <a href='/'>this page</a> for more. {FIRST_PARAGRAPH}": f"See this page for more. {FIRST_PARAGRAPH}",
    f"<form><p>{FIRST_PARAGRAPH}</p><main class='beside-sidebar'>{STORY_HTML}</main></form>": STORY_TEXT,
    f"<form><nav><p>{FIRST_PARAGRAPH}</nav><div><h1>Bridge</h1>{STORY_HTML}</div></form>": f"Bridge {STORY_TEXT}",
    f"<div class=content-sidebar-wrap><article><h1>Bridge</h1>{STORY_HTML}</article>"
    f"<div class=sidebar>{STORY_HTML}</div><div id=comments>{STORY_HTML * 9}</div></div>": f"Bridge {STORY_TEXT}",
    f"<h1>Bridge</h1>{STORY_HTML}<div id=comments><h1>Replies</h1>{STORY_HTML * 9}</div>": f"Bridge {STORY_TEXT}",
    f"<div class=banner><h1>{STORY_TEXT} {STORY_TEXT}</h1></div><div>{STORY_HTML}</div>": STORY_TEXT,
    f"<div class=ad>{STORY_HTML}</div>": "",
    "<div>" * 20_000 + STORY_HTML: STORY_TEXT,
    STORY_HTML * 3000: " ".join([STORY_TEXT] * 3000),
    "plain, 1 < 2": "plain, 1 < 2",
    f"<ul>{MENU_HTML}</ul>": "",
    "": "",
    None: "",
}


def test_extracts_main_text(spark):
    rows = (
        documents(spark, [*CASES] * 2)
        .select("doc_id", extract_main_text("text"))
        .collect()
    )
    assert [text for _, text in sorted(rows)] == [*CASES.values()] * 2


def test_handles_empty_input(spark):
    assert documents(spark, []).select(extract_main_text("text")).collect() == []
