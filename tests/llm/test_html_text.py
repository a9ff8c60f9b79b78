"""Main text of pages: what belongs to the article, in order, and nothing around it."""

import random
import re

from farebox.llm.html_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy, buy, buy.</div>
<article><h1>A &amp; B</h1><p><b>First,\n one<br>more.<br><p>Of.</p><p>Third <a href="x>y">link</a>, text &lt;p&gt;.
</article><div class="comments"><p>Nice, really, so nice, very nice indeed, thanks.</p></div><footer>&copy; x</footer>"""


def test_article_only():
    assert main_text(PAGE) == "A & B\n\nFirst, one more.\n\nOf.\n\nThird link, text <p>."


def test_text_beside_the_longest_part():
    long = "".join(f"<p>Part {i}, with commas, and more, of the long body.</p>" for i in range(20))
    body = "\n\n".join(f"Part {i}, with commas, and more, of the long body." for i in range(20))
    menu = "<p><a href='/'>Home</a> <a href='/b'>Back</a></p><ul><li><a href='/c'>More</a></li></ul>"
    nested = f"<h1>Title</h1><p>Lead.</p><div>{long}</div><p>End.</p>"
    for page in (f"<body>{menu}<article>{nested}</article>", f"<body>{menu}<main><div>{nested}</div></main>", f"<body>{menu}{nested}",
                 f"<body>{menu}<h1>Title</h1>Lead.<article>{long}<p>End.</article>"):
        assert main_text(page) == f"Title\n\nLead.\n\n{body}\n\nEnd."
    sections = f"<section>{long}</section><section><h2>Short</h2><p>Few words.</p></section>"
    for page in (f"<main>{sections}</main>", f"<article>{sections}</article>", f"<body>{menu}{sections}<section>{menu}</section>"):
        assert main_text(page) == f"{body}\n\nShort\n\nFew words."


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, "u", ""), (3, None, "plain text"), (4, "u", "<p>cut &am"), (5, "u", "<p>a</p><p title='b"),
             (6, "u", "<div>" * 3000 + "deep" + "<p>x, y</p>" * 5), (7, "u", "<script>never closed <p>x</p>")]
    found = extract_main_text(spark.createDataFrame([(*p, "clash") for p in pages],
                                                    "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert [texts[i] for i in (1, 2, 3, 4, 5, 7)] == ["", "", "plain text", "cut &am", "a", ""]
    assert texts[6] == "deep" + "\n\nx, y" * 5
    assert all(r.n_chars == len(r.text) for r in found)


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_classes_and_frames_that_drop_no_article():
    text = "<p>One, two, three.</p><p>Four, five, six.</p>"
    for page in (f'<body class="single has-sidebar sidebar"><article>{text}</article>', f'<article class="post comments">{text}</article>',
                 f'<div><span class="comments">3</span>{text}</div>', f"<body><div><form>{text}</form></div>",
                 f'<div class="has-comments"><nav>Menu</nav>{text}</div>', f'<article>{text}</article><div id="comments"><p>{"Long, long. " * 50}'):
        assert main_text(page) == "One, two, three.\n\nFour, five, six."
    assert main_text('<p>One two <a class="share">Share <b>it</b></a> three<span class="ad"><div>Buy</div> four.</p><p>Five.') == "One two three\n\nFive."
    assert main_text(f"<body><form><nav>Menu</nav><h1>Title</h1>{text}</form>") == "Title\n\nOne, two, three.\n\nFour, five, six."
    assert main_text(f"<header>Site</header><article><header><h1>Title</h1></header>{text}</article>").startswith("Title\n\nOne")


def _random_part(draw, texts, depth):
    """Markup of a random part of an article; what it should give is added to ``texts``."""
    kind = draw.choice(["p", "p", "p", "h2", "list", "div", "section", "aside", "inline"])
    words = " ".join(draw.choice(["red", "blue,", "green", "&amp;", "<b>bold</b>", "<i>\n slanted</i>"]) for _ in range(draw.randrange(5, 30)))
    if kind == "aside":
        return draw.choice(['<div class="share-buttons">{}</div>', "<aside><p>{}</p></aside>", "<form>{}</form>", "<script>{}</script>",
                            '<ul class="menu x"><li>{}</li></ul>']).format(words)
    if kind in ("div", "section") and depth < 4:
        inner = "".join(_random_part(draw, texts, depth + 1) for _ in range(draw.randrange(1, 5)))
        return f'<{kind} class="part-{depth}">{inner}</{kind}>'
    texts.append(" ".join(re.sub("</?[bi]>", "", words).replace("&amp;", "&").split()))
    if kind == "list":
        return f"<ul><li>{words}</ul>"
    if kind == "inline":
        return f'<p><a class="follow">Follow</a>{words}<span class="ads">Buy</span></p>'
    return f"<h2>{words}</h2>" if kind == "h2" else f"<p>{words}</p>"


def test_random_articles_are_whole():
    draw = random.Random(12)
    for _ in range(300):
        texts = []
        article = "".join(_random_part(draw, texts, 0) for _ in range(draw.randrange(3, 12)))
        if texts:
            page = f"<body><nav><a href='/'>Home</a></nav><article>{article}</article><footer><p>Address, phone</p></footer></body>"
            assert main_text(page) == "\n\n".join(texts), page
