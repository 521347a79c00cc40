import html
import re

from spillway.llm.main_text import PageModel, extract, extract_main_texts, page_texts, train_model

MODEL = PageModel()
STORY = "<h1>A title</h1><p>First &amp; foremost,<br>a <b>bo</b>ld\n\n word.</p><p>The second paragraph is longer than that.</p>"
TEXT = "A title First & foremost, a bold word. The second paragraph is longer than that."


def test_furniture_is_left_out():
    page = ("<html><head><title>Site</title><style>p{}</style></head><body><header><a>Logo</a> slogan</header><nav><ul><li>Menu item</ul></nav>"
            "<div class='cookie-notice'>We use cookies</div><!-- <p>hidden</p> --><article>" + STORY.replace("<p>The", "<div class=ad>Buy this"
            "<div>now</div></div><script>var x='</p>';</script><p>The") + "</article><section id=comments><p>A reader says something "
            "rather long about this</p></section><aside>See also</aside><form><label>Mail</label></form><footer>&copy; Site</footer>")
    assert extract(page, MODEL) == TEXT


def test_wrappers_with_telling_names_keep_their_text():
    for name in ("overflow-hidden", "has-sidebar", "no-comments", "content-sidebar", "hidden md:block"):
        assert extract(f"<div class='{name}'>{STORY}</div><footer>Site</footer>", MODEL) == TEXT
        assert extract(f"<nav>menu</nav><main class='{name}'>{STORY}</main>", MODEL) == TEXT
    assert extract(f"<form id=aspnetForm><div class=menu>Home</div><div>{STORY}</div><div class=site-footer>Site</div></form>", MODEL) == TEXT
    comments = "<p>A reader says something rather long about this</p>" * 12
    assert extract(f"<div>{STORY}</div><div class=comments-area>{comments}</div><div class=cookie-bar>We use cookies</div>", MODEL) == TEXT


def test_adverts_do_not_cut_off_short_texts_beside_them():
    model = PageModel({"<div ad": -6.0})
    advert = "<div class=ad>Buy this now</div>"
    assert extract(f"<article><h1>A headline</h1>{advert}{STORY}{advert}<p>The end.</p></article>", model) == f"A headline {TEXT} The end."


def test_links_lists_and_tables_of_an_article_stay(spark):
    menu = "<nav><ul>" + "<li><a href=x>Go there</a></li>" * 9 + "</ul></nav>"
    rows = [(i, "u", f"{menu}<article>{STORY}</article>") for i in range(20)]
    model = train_model(spark.createDataFrame(rows, "page_id long, url string, html string"))
    prose = " ".join(f"word{i}" if i % 10 else f"<a href=x>link{i}</a>" for i in range(160))
    items = "".join(f"<li>item {i} of many</li>" for i in range(30)) + "<li>last</li>"
    cells = "<table><tr><td>one two</td><td>3</td></tr><tr><td>end</td></tr></table>"
    for body in (f"<p>{prose}</p>", f"<ul>{items}</ul>", f"<p>Some words before it</p>{cells}", f"<h2>Top</h2>{STORY}<h2>Bottom</h2>"):
        plain = " ".join(html.unescape(re.sub("<[^>]+>", " ", body.replace("<b>", "").replace("</b>", ""))).split())
        for page in (f"<article>{body}</article>", f"<main><p>Beside it</p><article>{body}</article></main>"):
            assert extract(menu + page + menu, model) == ("Beside it " if "main" in page else "") + plain


def test_odd_pages():
    assert extract("", MODEL) == extract("<p></p><nav>menu</nav>", MODEL) == ""
    assert extract("just  text & more", MODEL) == "just text & more"
    assert extract(f"<nav><ul><li>left open<article>{STORY}</article>", MODEL) == TEXT
    assert extract(f"<div>{STORY}</div>", MODEL) == TEXT
    assert extract("<p>a < b and <3 c</p>", MODEL) == "a < b and <3 c"
    assert extract("<article><header><h1>Inner</h1></header><p>text</p></article>", MODEL) == "Inner text"


def test_sample_pages_give_exactly_their_articles(spark, mid_dir):
    """The sample pages mark their articles, so a plain cut between the marks is the expected text."""
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{mid_dir}/pages.parquet").collect()}
    for r in page_texts(spark, mid_dir).collect():
        found = re.search(r"<article>(.*?)</article>", pages[r.page_id], re.S)
        inner = re.sub(r"</?b>", "", found[1]) if found else ""
        assert r.text == " ".join(html.unescape(re.sub(r"<[^>]+>", " ", inner)).split())
        assert r.n_chars == len(r.text)


def test_labels_teach_unknown_furniture(spark):
    rows = [(i, "u", f"<div class=zq7>links {i} to other sites and pages</div><article>{STORY}</article>", 1) for i in range(20)]
    pages = spark.createDataFrame(rows + [(99, None, None, 1)], "page_id long, url string, html string, text int")
    model = train_model(pages)
    assert "div zq7" in model.furniture
    assert extract(f"<div class=zq7>links to other sites</div><div>{STORY}</div>", model) == TEXT
    assert {r.text for r in extract_main_texts(pages, model).collect()} == {TEXT, ""}
    assert extract_main_texts(pages.limit(0), train_model(pages.limit(0))).count() == 0
