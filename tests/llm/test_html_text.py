"""Main texts of made-up pages."""

import pytest

from paddock.llm.html_text import Weights, extract_main_text, learn_weights, main_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head><body>
<nav><ul><li><a href="/x">one</a></li><li>two three four five six seven eight</li></ul></nav><!-- <p>no</p> -->
<div class="ad">Buy this thing now and save a lot of money today friends</div>
<article><header><h1>Title &amp; more</h1></header><p><b>First
  line.<br><p>Second &lt;b&gt; line<div class="ad">Buy more</div><ul><li>a</li><li>b &amp;amp; c</li></ul>
<form><input value=">">Your name</form></article>
<div id="comments"><p>I like this very very much and have a lot to say about it.</p></div>
<footer>&copy; someone, all rights reserved</footer>"""
TEXT = "Title & more\nFirst line.\nSecond <b> line\na\nb &amp; c"


@pytest.mark.parametrize("weights", [Weights(), learn_weights([PAGE] * 30)])
def test_finds_the_article_alone(weights):
    assert main_text(PAGE, weights) == TEXT
    unmarked = PAGE.replace("<article>", "<div>").replace("</article>", "</div>").replace("header>", "section>")
    assert main_text(unmarked, weights) == TEXT


@pytest.mark.parametrize("weights", [Weights(), learn_weights([PAGE] * 30)])
def test_wrappers_of_the_article_do_not_hide_it(weights):
    unmarked = PAGE.replace("<article>", "<div>").replace("</article>", "</div>").replace("header>", "section>")
    for page in (PAGE, unmarked):
        for start, end in [('<div class="page with-sidebar">', "</div>"), ("<form>", "</form>")]:
            assert main_text(page.replace("<body>", "<body>" + start) + end, weights) == TEXT
        assert main_text(page.replace("</head>", ""), weights) == TEXT
        assert main_text(page.replace("</head><body>", ""), weights) == TEXT


def test_short_blocks_at_the_edges_of_the_article_stay():
    """The pages learned from wrap their articles in plain blocks, and have none inside."""
    wrapped = PAGE.replace("<article>", "<div><div><article>").replace("</article>", "</article></div></div>")
    weights = learn_weights([wrapped.replace('<div class="ad">Buy more</div>', "")] * 30)
    inner = "<div><h1>Title</h1></div><p>" + "Some words of text. " * 9 + "</p><div>The end</div>"
    text = "Title\n" + ("Some words of text. " * 9).strip() + "\nThe end"
    menu = "<nav>one two three</nav>"
    assert main_text(f"<body>{menu}<div><article>{inner}</article></div>", weights) == text
    assert main_text(f"<body>{menu}<section>{inner}</section>", weights) == text
    apart = learn_weights([wrapped.replace("<footer>", "<div>more</div><footer>")] * 30)
    assert main_text(f"<body>{menu}<div><article>{inner}</article></div>", apart) == text


def test_comments_marked_as_articles_are_left_out():
    comments = '<div class="comments">' + "<article><p>I like this very much indeed.</p></article>" * 9 + "</div>"
    assert main_text(PAGE + comments, Weights()) == TEXT


def test_names_inside_an_article_have_to_fit_as_a_whole():
    matter = '<section class="related-work"><p>Others did this.</p></section><div class="social-policy">On money.</div>'
    left_out = "".join(f'<div class="{n}">Buy or say more</div>' for n in ("ad", "ad-slot", "social share-buttons", "comment-list"))
    for weights in (Weights(), learn_weights([PAGE] * 30)):
        assert main_text(PAGE.replace("</article>", matter + left_out + "</article>"), weights) == TEXT + "\nOthers did this.\nOn money."


def test_odd_pages(spark):
    html = [None, "", "plain words only", "<p>cut off", "<p " + 'a="' * 2_000, "<article>" + "<p>x y" * 20_000, "<", "</p></div>"]
    rows = [(i, "u", h, "t") for i, h in enumerate(html)] + [(0, "u", None, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [r.text for r in extract_main_text(pages).orderBy("page_id").collect()]
    assert found[:5] == ["", "", "", "plain words only", "cut off"]
    assert found[6] == "\n".join(["x y"] * 20_000)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_all_pages_have_one_text(spark, small_root):
    rows = page_texts(spark, small_root).collect()
    assert all(r.n_chars == len(r.text) > 0 and "<" not in r.text for r in rows)
