"""Articles inside wrappers whose names sound like boilerplate, on made-up pages."""

from __future__ import annotations

import pytest

from barvault.llm.html_text import main_text

STORY = "<p>One long paragraph, with a comma and many more words.</p><p>And a second one, nearly as long as the first.</p>"
TEXT = "One long paragraph, with a comma and many more words.\nAnd a second one, nearly as long as the first."


@pytest.mark.parametrize("page", [
    "<div class='content no-sidebar'>{}</div>",
    "<div class='site has-header'><article>{}</article><div class=comments><p>Hi</div></div>",
    "<form id=page><div class=ad>Buy</div><div>{}</div></form>",
    "<main><div class='content no-sidebar'>{}</div></main>",
    "<article>{}</article><div id=comments><article><p>Nice</article></div><form><p>Write to us</form>",
])
def test_wrappers_keep_their_article(page):
    assert main_text(f"<body>{page.format(STORY)}</body>") == TEXT


def test_unknown_declarations_are_dropped():
    page = "<article><p>One<![foo bar]]>two<![if IE]>three<p>Four<![CDATA[x]]></article><![endif"
    assert main_text(page).startswith("One") and "Four" in main_text(page)
