"""Main text of pages made up for the test."""

import time

from tidepool.llm import html_text

ARTICLE = ("<article><h1>A &amp;  title</h1><p>First <b>bold</b>\n line<br>goes on &lt;here&gt;."
           "<p>Second&nbsp;one.<ul><li>x<li>y</ul><div class='comments'><p>Nice!</p></div></article>")
TEXT = "A & title\nFirst bold line goes on <here>.\nSecond one.\nx\ny"
PAGE = ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body>"
        "<header>Site</header><nav><a href='/'>Home</a></nav><!-- <p>no</p> -->"
        f"<div class=\"ad x\">Buy</div>{ARTICLE}<aside>More</aside><form>Name</form>"
        "<footer>&copy; us</footer></body></html>")


def test_odd_pages():
    assert html_text.text_below(PAGE, None) == TEXT
    assert html_text.text_below(PAGE, "/html/body/missing") == TEXT
    for html in (None, "", "<p", "<!-- open", "<script>x", "<div class='a", "</p></div>"):
        assert html_text.text_below(html, None) == ""
    assert html_text.text_below("just &amp text", None) == "just & text"
    assert html_text.text_below("<p>a</p>" * 3, None) == "a\na\na"
    assert html_text.text_below("<p>" + "word " * 100_000, None) == ("word " * 100_000).strip()


def test_the_host_decides_where_the_article_is(spark):
    """One page of the host has a teaser longer than its article."""
    page = lambda body, teaser: (f"<body><div class='box-{len(body)}'><p>{teaser}</p></div>"
                                 f"<div class='text'><p>{body}</p></div></body>")
    rows = [(i, "https://A.example.com/1", page("long text " * 30, "tease"), "old") for i in range(5)]
    rows += [(5, "http://a.example.com:80/x", PAGE, "old"), (6, None, None, "old"),
             (7, "https://a.example.com/2", page("short text", "teaser " * 40), "old"),
             (8, "https://b.example.com", "<p>free</p>", "old")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert got[0] == ("long text " * 30).strip()
    assert got[7] == "short text"
    assert (got[5], got[6], got[8]) == (TEXT, "", "free")
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_headline_and_lead_stay_with_the_article():
    body = "<div class='entry-content'><p>" + "word " * 200 + "</p></div>"
    text = "Headline\nLead\n" + ("word " * 200).strip()
    for around in ("article", "div class='post'"):
        page = f"<body><{around}><h1>Headline</h1><p>Lead</p>{body}</{around.split()[0]}></body>"
        assert html_text.text_below(page, None) == text
        agreed = html_text.best_container(html_text.blocks(page.replace("<h1>Headline</h1><p>Lead</p>", "")))
        assert html_text.text_below(page, agreed) == text


def test_only_hidden_elements_are_hidden():
    for shown in ('style="overflow:hidden"', 'aria-hidden="false"', "title='a hidden gem'", "data-hidden=1"):
        assert html_text.text_below(f"<body {shown}><p>text</p></body>", None) == "text"
    for hidden in ("hidden", 'class="x" hidden=""', 'aria-hidden="true"', "HIDDEN"):
        assert html_text.text_below(f"<body><p>text</p><div {hidden}>gone</div></body>", None) == "text"


def test_a_class_word_does_not_drop_the_article():
    long = "word " * 50
    assert html_text.text_below(f"<div class='content has-sidebar'><p>{long}</p>"
                                "<div class='sidebar'>More</div></div>", None) == long.strip()
    assert html_text.text_below(f"<p>short</p><div class='comments'><article class='comment'>{long}"
                                "</article></div>", None) == "short"


def test_reader_comments_never_stand_for_the_article():
    comments = "<div class='comments'>" + "".join(
        f"<div class='comment'><div class='content'><p>{'nice ' * 40}</p></div></div>" for _ in range(9)) + "</div>"
    for page in (f"<article><h1>Title</h1><p>text</p>{comments}</article>",
                 f"<article><h1>Title</h1><p>text</p></article>{comments}"):
        assert html_text.text_below(page, None) == "Title\ntext"


def test_forms_go_unless_they_hold_the_page():
    article = "<article><h1>Title</h1><p>" + "word " * 50 + "</p></article>"
    text = "Title\n" + ("word " * 50).strip()
    search = "<form><label>Search</label></form>"
    assert html_text.text_below(f"<body><form id='aspnetForm'>{article}</form></body>", None) == text
    assert html_text.text_below(f"<body>{search}{article}{search}</body>", None) == text


def test_closed_drawings_hide_nothing():
    assert html_text.text_below("<p>before <svg width='1' /> after</p><p>x <math/> y</p>", None) == "before after\nx y"
    assert html_text.text_below("<p>before <svg><text>no</text></svg> after</p>", None) == "before after"


def test_deep_nesting_keeps_all_blocks_and_takes_little_time():
    page = "<div>word " * 5000
    start = time.process_time()
    found = html_text.blocks(page)
    assert [text for _, text, _ in found] == ["word"] * 5000
    assert html_text.text_below(page, html_text.best_container(found))
    assert time.process_time() - start < 2
