"""Extraction from made-up pages whose article is known."""

from vaxlake.llm.html_text import extract_text, main_text, second_pass

PROSE = "This is the story of a man who went to the sea and found that it was gone."


def test_article_is_kept_whole():
    html = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="ad">Buy the best of the best in all of the world now, it is for you.</div>
    <div>We use the data of the visitors to this page for the good of all of them.</div>
    <article><h1>Sea &amp; shore</h1><p><b>{PROSE}<br>Yes&nbsp;it
      was.<p>Short.</p><ul><li>One</li><li>Two</li></ul><p>&lt;i&gt; &#233;</p><div id="comments"><p>{PROSE}</p></div></article>
    <aside>{PROSE}</aside><form><p>{PROSE}</p></form><footer>The end of the page and of all that is on it, for now.</footer>"""
    assert main_text(html) == f"Sea & shore\n\n{PROSE} Yes it was.\n\nShort.\n\nOne\n\nTwo\n\n<i> é"


def test_pages_without_an_article_element():
    links = "".join(f'<p><a href="/{k}">Read about thing number {k}</a></p>' for k in range(4))
    assert main_text(f"<div>{links}<p>More</p></div><div><h2>Title</h2><p>{PROSE}</p><p>End.</p></div>") == f"Title\n\n{PROSE}\n\nEnd."
    assert main_text("") == main_text("<nav>x</nav>") == main_text("<!-- x -->") == ""
    assert main_text("only words") == "only words"


def test_wrappers_around_the_article_stay():
    article = f"<article><h1>Title</h1><p>{PROSE}</p></article>"
    notice = "<div class='cookie-notice'>We use the data of the visitors to this page for the good of all of them.</div>"
    comments = f"<div id='comments'>{f'<article class=comment-body><p>{PROSE}</p></article>' * 5}</div>"
    want = f"Title\n\n{PROSE}"
    for start, end in (
        ("<div class='content-sidebar-wrap'>", "</div>"),
        ("<div class='site has-sidebar'>", "</div>"),
        ("<form id='aspnetForm' action='/'>", "</form>"),
        ("<form><div class='sidebar'><main>", "</main></div></form>"),
    ):
        assert main_text(start + article + end) == want
        assert main_text(start + article + "<div class='ad'>Buy it</div>" + comments + end) == want
    assert main_text(f"<form><div><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></div></form>{notice}") == f"{want}\n\n{PROSE}"
    assert main_text("<div class='content-sidebar-wrap'><article><p>Short.</p></article></div>") == "Short."
    posts = f"<article class='post comment-open tag-social'><p>{PROSE}</p></article>" * 3
    assert main_text(posts + notice) == "\n\n".join([PROSE] * 3)


def test_advert_beside_a_short_article_goes():
    advert = f"<div class='ad'>{PROSE}</div>"
    assert main_text(f"{advert}<article><h1>Title</h1><p>Short.</p></article>") == "Title\n\nShort."
    assert main_text(f"{advert}<div><h1>Title</h1><p>Short.</p></div>") == "Title\n\nShort."


def test_story_beside_article_elements_that_are_teasers():
    teasers = "".join(f"<article><a href='/{k}'>Read about the thing with number {k}</a></article>" for k in range(3))
    story = f"<div><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></div>"
    assert main_text(story + teasers) == f"Title\n\n{PROSE}\n\n{PROSE}"
    assert main_text(f"{story}<article><p>{PROSE}</p></article>") == f"Title\n\n{PROSE}\n\n{PROSE}\n\n{PROSE}"


def test_open_blocks_follow_the_nearest_decided():
    assert second_pass([None, False, None, None, True, None]) == [False, False, False, True, True, True]
    assert second_pass([False, None, True]) == [False, True, True]
    assert second_pass([None, None]) == [True, True]


def test_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (None, None, "<p>ü</p>", "x"), (1, "u", None, "x")], "page_id long, url string, html string, text string")
    assert sorted(map(str, extract_text(pages).collect())) == sorted(map(str, spark.createDataFrame([(1, "u", "", 0), (None, None, "ü", 1), (1, "u", "", 0)], "page_id long, url string, text string, n_chars long").collect()))
    assert extract_text(pages.limit(0)).count() == 0


def test_articles_with_links_and_lists_stay_whole():
    for page in ("<p>Kot śpi na dachu domu.</p><p><a href='/1'>Czytaj więcej</a></p><p>Pies też.</p>", "<p>猫在屋顶上睡觉。</p><p><a href='/1'>阅读更多</a></p>",
                 f"<h1>Soup</h1><p>{PROSE}</p><ul><li><a href='/salt'>Salt</a></li><li>Water</li><li><a href='/oil'>Oil</a></li></ul>",
                 f"<p class='social'>{PROSE}</p><blockquote class='share-price'>It rose.</blockquote>"):
        texts = [t for t in page.replace("<", ">").split(">")[::2] if t]
        assert main_text(f"<article>{page}</article>") == "\n\n".join(texts)
    assert main_text("<div><p>Kot śpi na dachu domu.</p><p><a href='/1'>Czytaj więcej</a></p><p>Pies też.</p></div>") == "Kot śpi na dachu domu.\n\nPies też."
    assert main_text(f"<article><p>{PROSE}</p><p class='ad'>Buy it</p></article>") == PROSE


def test_unclosed_and_very_long_pages():
    assert main_text("<article>" + "<b>x " * 30_000) == " ".join("x" * 30_000)
    assert main_text(f"<article>{f'<p>{PROSE}</p>' * 20_000}</article>") == "\n\n".join([PROSE] * 20_000)
