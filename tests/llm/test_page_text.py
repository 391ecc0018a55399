"""Main text of small pages written for these tests."""

from shoplens.llm.page_text import extract_texts, main_container, text_at, text_blocks

LONG = "Some words of the story go here and on, until the line is long enough."


def own_text(page):
    blocks = text_blocks(page)
    return text_at(blocks, main_container(blocks))


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
      <body class="has-sidebar"><header><p>Site</p></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
      <div class="cookie-notice">We use cookies</div><div class="ad">Buy!</div><!-- <p>old</p> -->
      <article><h1>Fish &amp; chips</h1><p><b>{LONG}<br><p>a &lt; b\n\t c&nbsp;d<br>e <i>f</i>g
      <div class="share">Share this</div><ul><li>one<li>two</ul><form><p>Name</p></form></article>
      <section id="comments"><article class="comment"><p>{LONG * 5}</p></article></section>
      <aside>More</aside><footer>&copy; x</footer>"""
    assert own_text(page).split("\n\n") == ["Fish & chips", LONG, "a < b c d e fg", "one", "two"]


def test_pages_without_article_element():
    page = f"<body><div id=top>Hello</div><div class='post-17'><p>{LONG}</p><p>{LONG}</p></div><div>x</div>"
    assert own_text(page) == f"{LONG}\n\n{LONG}"
    assert own_text("plain text only") == "plain text only"
    assert own_text("") == "" and own_text("<p>a<b>b") == "ab" and own_text("1 < 2 <a href='x") == "1 < 2 <a href='x"


def test_headline_and_lead_beside_the_text():
    page = f"""<body><div id=top>Hello</div><div class=post><h1>Title</h1><div class=lead>{LONG}</div>
      <div class=entry><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div></div><div>x</div>"""
    assert own_text(page).split("\n\n") == ["Title", LONG, LONG, LONG, LONG]


def test_articles_in_elements_with_doubtful_names():
    text = f"<p>{LONG}</p><p>{LONG}</p>"
    for page in (f'<article class="post category-social">{text}</article>', f'<div class="content has-sidebar">{text}</div>',
                 f'<form id=aspnet><input name=a><select><option>b</select><div>{text}</div></form>',
                 f'<article class="post comments-open">{text}</article>'):
        assert own_text(f"<body>{page}<div class=ad>Buy!</div>") == f"{LONG}\n\n{LONG}"


def test_host_consensus_decides(spark):
    usual = f"<body><div class=story><p>{LONG}</p></div><div class=box><p>short</p></div>"
    odd = f"<body><div class=story><p>Brief.</p></div><div class=box><p>{LONG * 3}</p></div>"
    rows = [(i, "http://a.org/x", usual, "t") for i in range(5)] + [
        (5, "http://A.org/y", odd, "t"), (6, "http://b.org/y", odd, "t"), (7, None, None, "t"), (8, "http://a.org", "", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in extract_texts(pages).collect()}
    assert got[0]["text"] == LONG and got[5]["text"] == "Brief." and got[6]["text"] == LONG * 3
    assert got[7]["text"] == got[8]["text"] == "" and got[5]["n_chars"] == 6
    assert extract_texts(pages.limit(0)).count() == 0
