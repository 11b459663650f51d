import time

from panelshock.llm.html_text import extract_main_text, main_text

ASIDE = "<p>Menus, links, and more, and more, and yet more of it, all of no use.</p>"


def test_only_the_article_is_kept():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice">{ASIDE}</div>
    <article><h1>Head &amp; line</h1><p>First,\n  with <b>bold</b> words<p>second<br>line<ul><li>one<li>two</ul>
    <aside>{ASIDE}</aside><form>{ASIDE}</form><section><p>third</p></section><div id="comments">{ASIDE * 9}</div></article>
    <div class="sidebar">{ASIDE}</div><footer>{ASIDE}</footer></body></html>"""
    assert main_text(page).split("\n") == ["Head & line", "First, with bold words", "second line", "one", "two", "third"]


def test_wrappers_named_after_an_aside_are_kept():
    text = "<p>Words, and words, and more of them.</p><p>The end.</p>"
    for name in ("layout has-sidebar", "no-sidebar", "sidebar-layout", "banner"):
        for inner in (f"<article>{text}</article>", f"<main>{text}</main>", f"<div>{text}</div>", text):
            page = f"<body><nav>{ASIDE}</nav><div class='{name}'>{inner}<div class=sidebar><p>Aside.</p></div></div><div id=footer><p>Imprint.</p></div></body>"
            expected = ["Words, and words, and more of them.", "The end."]
            assert main_text(page).split("\n") == expected, page


def test_comments_that_are_articles_are_dropped():
    comments = f"<div id=comments><article>{ASIDE}</article></div>"
    assert main_text(f"<main><article><p>Words, and words.</p></article>{comments}</main>") == "Words, and words."


def test_text_beside_the_best_container_is_kept():
    long = "<p>" + "Words, and words, " * 20 + "</p>"
    links = "<ul><li><a href=x>One</a></li><li><a href=y>Two</a></li></ul>"
    body = f"<div class=body><div>{long}{long}</div><h3>Notes</h3><section><p>Short, but with a source.</p><p><a href=s>Source</a></p></section></div>"
    page = f"<body><div>{links}</div><h1>Head</h1><p>Lead, with a <a href=z>link</a>.</p>{body}<blockquote>Quote.</blockquote>Loose text.<div>{links}</div></body>"
    lines = main_text(page).split("\n")
    assert [line for line in lines if len(line) < 100] == ["Head", "Lead, with a link.", "Notes", "Short, but with a source.", "Source", "Quote.", "Loose text."]
    assert len(lines) == 9


def test_container_with_most_points_is_kept_with_its_siblings():
    long = "<p>" + "Words, and words, " * 20 + "</p>"
    page = f"<body><div><a href=x>{'link text ' * 30}</a></div><div>{long}{long}</div><div>{long}</div><div><p>short</p></div></body>"
    assert main_text(page).split("\n") == [("Words, and words, " * 20).strip()] * 3 + ["short"]


def test_headings_and_sections_named_after_their_words_are_kept():
    page = "<main><article><h2 id='notice-period'>Notice</h2><p>Words, and words.</p><section id=related-work><h3 id=search>Search</h3><p>Text.</p></section><section id=replies class=comments><p>First!</p></section></article></main>"
    assert main_text(page).split("\n") == ["Notice", "Words, and words.", "Search", "Text."]


def test_text_around_an_article_is_kept():
    menu = "<div><a href=x>One</a> <a href=y>Two</a></div>"
    page = f"<body>{menu}<p>Before.</p><article><p>Words, and words, and more.</p></article><p>After.</p><article><p>Short.</p></article>{menu}</body>"
    assert main_text(page).split("\n") == ["Before.", "Words, and words, and more.", "After.", "Short."]


def test_formulas_buttons_and_pictures_stay_in_their_line():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math>"
    assert main_text(f"<p>See {formula} here, press <button type=button>Save</button> now.</p><button>Share</button>") == "See x=2 here, press Save now."
    assert main_text("<p>A <picture><source srcset=x><img src=y></picture>photo, <nobr>no break</nobr>.</p>") == "A photo, no break."


def test_broken_markup_is_read_in_little_time():
    start = time.time()
    for page in ('<p "' * 100_000, "<script " * 50_000, "<div>a," * 20_000, "<div>" * 20_000 + "</ul>" * 20_000, "<" * 100_000, "<!--" * 50_000):
        main_text(page)
    assert time.time() - start < 30
    assert main_text("plain text") == "plain text" and main_text("a < b") == "a < b"


def test_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "<p>a</p>", "x"), (3, "u", "<p>a</p>", "x")], "page_id bigint, url string, html string, text string")
    found = sorted(tuple(row) for row in extract_main_text(pages).collect())
    assert found == [(1, None, "", 0), (2, "u", "", 0), (3, "u", "a", 1), (3, "u", "a", 1)]
    assert extract_main_text(pages.where("false")).count() == 0
