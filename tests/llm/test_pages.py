import time

import pytest

from squall.llm.pages import extract_text, main_text

LONG = "This sentence is long enough to look like the text of an article. " * 4
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(12)) + "</ul>"

PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header class="top"><h2>Site</h2></header><nav>{MENU}</nav><div class="cookie-notice">We use cookies</div>
<article><h1>Caf&eacute; &amp; more</h1><p><b>Short.<br><p>{LONG}</p><div class="ad">Buy!</div>
<p>a&nbsp;&lt;b&gt;
  c</p><form><input name="q">Search</form><p>End.</p></article>
<aside>Related</aside><section id="comments"><p>{LONG}</p></section><footer>&copy; Site</footer></body></html>"""


def test_takes_the_article_and_nothing_else():
    assert main_text(PAGE).split("\n\n") == ["Café & more", "Short.", LONG.strip(), "a <b> c", "End."]


def test_finds_content_without_an_article_element():
    page = f"<body><div>{MENU}</div><div><h1>Head</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div>{MENU}</div></body>"
    assert main_text(page).split("\n\n") == ["Head", LONG.strip(), "Short.", LONG.strip()]


def test_keeps_the_references_of_an_article():
    links = '<div class="reflist"><ol><li><a href="/1">First source</a><li><a href="/2">Second source</a></ol></div>'
    page = f"<article><p>{LONG}</p><p>{LONG}</p>{links}<nav>{MENU}</nav></article>"
    assert main_text(page).split("\n\n") == [LONG.strip(), LONG.strip(), "First source", "Second source"]


def test_keeps_what_stands_beside_the_content():
    page = f"""<body><div>{MENU}</div><div><h1>A title of its own</h1></div><div><p>{LONG}</p><p>{LONG}</p></div>
        <div><p>The end.</p></div><div>{MENU}</div></body>"""
    assert main_text(page).split("\n\n") == ["A title of its own", LONG.strip(), LONG.strip(), "The end."]


@pytest.mark.parametrize("around", ['class="content has-sidebar"', 'class="elementor-widget"', 'class="widget"', 'id="sidebar"'])
def test_names_around_an_article_do_not_drop_it(around):
    for tag in "article", "main":
        assert main_text(f"<body><p>Site</p><div {around}><{tag}><p>{LONG}</p></{tag}></div></body>") == LONG.strip()


def test_names_made_from_text_drop_nothing():
    page = """<article><h2 id="related-work">Related work</h2><p>a</p><h3 id="social">Social</h3><p>b</p>
        <h2><span id="Comments">Comments</span></h2><section id="cookie-recipes"><p>c</p></section>
        <pre><code>x = 1 <span class="token comment"># one</span></code></pre></article>"""
    assert main_text(page).split("\n\n") == ["Related work", "a", "Social", "b", "Comments", "c", "x = 1 # one"]


@pytest.mark.parametrize("name", ["comments", "comments-area", "related_posts", "widget ad-slot-3"])
def test_side_parts_go_with_the_articles_in_them(name):
    side = f'<div class="{name}">Side<article><p>{LONG}</p></article></div>'
    assert main_text(f"<main><article><p>Short.</p>{side}</article>{side}</main>") == "Short."
    assert main_text(f"<body><div><p>{LONG * 2}</p></div>{side}</body>") == (LONG * 2).strip()


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>", ""), ("<p>a<p>b", "a\n\nb"), ("<article></article>", ""), ("a &amp", "a &"),
    ("<script>x", ""), ("</div></p>x", "x"), ("<p hidden>x</p><p>y</p>", "y")])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "v", "<p>x " * 50_000)], "page_id long, url string, html string")
    rows = extract_text(pages).collect()
    assert sorted(r.page_id for r in rows) == [1, 1, 2, 3]
    assert {r.page_id: len(r.text) for r in rows}[3] == 50_000 + 2 * 49_999
    assert extract_text(pages.limit(0)).count() == 0


def test_malformed_sections_do_not_stop_the_page():
    for broken in ("<![foo[x]]>", "<![CDATA[x]]>", "<![if !IE]>", "<![", "<!---->", "<!-->", "<!-- a > b -->", "<!x>", "<?x>"):
        assert main_text(f"<p>a</p>{broken}<p>b</p>").startswith("a") and (broken == "<![" or main_text(f"<p>a</p>{broken}<p>b</p>") == "a\n\nb")
    assert main_text("<p>a</p><!-- <p>b</p>") == "a" and main_text('<p>a</p><a href="') == "a" and main_text("<p>a < b") == "a < b"


def test_a_form_around_the_page_is_read_without_its_controls():
    controls = '<label>Name</label><input name="q"><select><option>One</select><button>Send</button>'
    for body in f"<article><p>{LONG}</p></article>", f"<div><p>{LONG}</p></div>":
        assert main_text(f"<body><form action='/'>{controls}{body}</form><footer>x</footer></body>") == LONG.strip()
    assert main_text(f"<article><p>{LONG}</p><form><p>Write to us</p>{controls}</form></article>") == LONG.strip()


@pytest.mark.parametrize("name", ["user-comments", "reader-comments", "article-sidebar", "post-comments list"])
def test_names_of_several_words(name):
    assert main_text(f'<article><p>{LONG}</p><div class="{name}"><p>Side {LONG}</p></div></article>') == LONG.strip()


def test_links_and_paragraphs_are_found_at_any_depth():
    menu = "".join(f'<li><a href="/{i}">{"<span>" * 9}Topic number {i}{"</span>" * 9}</a></li>' for i in range(12))
    assert main_text(f"<body><div><ul>{menu}</ul></div><div><p>{LONG}</p><p>{LONG}</p></div></body>") == f"{LONG.strip()}\n\n{LONG.strip()}"
    assert main_text("<p>" + "<b>" * 9 + "a<div>b</div>") == "a\n\nb"


def test_a_small_marked_article_beside_the_content():
    page = f"<body><article><p>A teaser.</p></article><div><h1>Head</h1><p>{LONG}</p><p>{LONG}</p></div></body>"
    assert main_text(page).endswith(f"{LONG.strip()}\n\n{LONG.strip()}")


def test_time_grows_with_the_page_not_with_its_depth():
    n = 30_000
    start = time.process_time()
    for page in ("<span>" * n + "<p>x</p>" * n, "<b>" * n + "</i>" * n, "<ul>" + "<span>" * n + "<li></li>" * n, "<!--" * n, "<a " * n, "<form><div>" * n):
        main_text(page)
    assert time.process_time() - start < 60  # takes minutes if each tag looks through the open ones
