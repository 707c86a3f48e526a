from pyspark.sql import functions as F

from tabreg.llm.fingerprints import add, fingerprint, likeness
from tabreg.llm.wrappers import extract_text


def test_pages_of_a_site_give_their_articles(spark):
    # Pages made up for the test; the second site marks no article.
    marked = "<nav><a>Home</a></nav><article><h1>T{0}</h1><p>One &amp;  two {0}<p>Three<div class='comments'>No</div></article><footer>F</footer>"
    plain = "<div class='top'>Site name</div><div class='text'><p>Long story number {0} of many<p>Its end {0}</div><div class='sidebar'>Links</div>"
    rows = [(i, f"http://a.example/{i}", marked.format(i)) for i in range(4)] + [(10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(4)]
    rows += [(20, None, None), (21, "http://a.example/x", "")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[2] == "T2\nOne & two 2\nThree"
    assert found[12] == "Long story number 2 of many\nIts end 2"
    assert found[20] == found[21] == ""


def texts_of(spark, pages):
    """The text of each page of one site."""
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_long_notices_of_a_site_are_not_its_articles(spark):
    # Pages made up for the test: a notice longer than the articles, and a long passage that one page alone has.
    page = "<div class='legal'><p>{1}</p></div><div class='text'><p>Story {0} is short but new</p>{2}</div>"
    notice, passage = "All rights are reserved. " * 40, " ".join(["Only here."] * 30)
    pages = [page.format(i, notice, f"<div><h2>More</h2><p>{passage}</p></div>" if i == 3 else "") for i in range(6)]
    assert texts_of(spark, [*pages, ""]) == [f"Story {i} is short but new" + (f"\nMore\n{passage}" if i == 3 else "") for i in range(6)] + [""]
    copies = [f"<div><p>{passage}</p></div><p>{i}</p>" for i in range(4)]
    assert all(passage in text for text in texts_of(spark, copies))


def test_class_names_alone_drop_nothing_from_articles(spark):
    # Pages made up for the test.
    page = (
        "<html class='no-search'><body class='home has-sidebar'><div class='sidebar'>Links</div><{1}><h1>T{0}</h1><section id='related-work'><p>Others {0}</section>"
        "<h2 id='discussion'>Discussion</h2><p class='notice'>Mind the {0}<p>See <a class='share'>shares</a> too<p class='notice'>Sign up"
        "<p><a class='share'>Share</a></p><div class='comments'>Comment {0}</div></{1}></body></html>"
    )
    text = "T{0}\nOthers {0}\nDiscussion\nMind the {0}\nSee shares too"
    assert texts_of(spark, [page.format(i, "article") for i in range(4)]) == [text.format(i) for i in range(4)]
    assert texts_of(spark, [page.format(7, "article")]) == [text.format(7) + "\nSign up\nShare"]
    assert texts_of(spark, ["<main><div class='ad'>Car {0}</div></main>".format(i) for i in range(3)]) == ["Car 0", "Car 1", "Car 2"]


def test_reader_comments_are_left_out_by_longer_names_too(spark):
    # Pages made up for the test.
    page = (
        "<article class='has-comments'><div class='comments-open'><p>Story {0}</p></div><section class='user-comments'><p>I like {0}</p></section>"
        "<div id='comments-section'><p>Me too {0}</p></div><p>End {0}</p></article>"
    )
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Story {i}\nEnd {i}" for i in range(4)]


def test_marked_articles_come_from_the_places_of_the_site(spark):
    # Pages made up for the test: the site presents itself in an article of its own, and one page has another layout.
    page = "<div class='intro'><article><p>Who we are</article></div><div class='story'><article class='topic{0}'><h2>Summary</h2><p>Story {0}</article></div>"
    pages = [*(page.format(i) for i in range(5)), "<article>Who we are</article>"]
    assert texts_of(spark, pages) == [*(f"Summary\nStory {i}" for i in range(5)), "Who we are"]


def test_unusual_tags_lose_no_text(spark):
    # Pages made up for the test.
    page = (
        "<article><p data-x=it's>One {0}<svg class='i'/> goes on<p>Two<title-card>Three</title-card><p>With <math><mi>x</mi><mo>=</mo><mn>{0}</mn></math> inside"
        "<p>Press <button type='button'>OK</button>here<svg width='1'><text>No</text></svg> now<p title=\"a > b\">Last</article>"
    )
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"One {i} goes on\nTwo\nThree\nWith x={i} inside\nPress here now\nLast" for i in range(4)]


def test_fingerprints_add_up_in_any_order(spark):
    rows = spark.createDataFrame([("a b\nc d", "c d\na b", "a b", "c d"), (None, "", "", "x")], "t string, u string, p string, q string")
    t, u, p, q = (fingerprint(F.col(c)) for c in "tupq")
    out = rows.select((t == u).alias("same"), (add(p, q) == t).alias("sum"), (add(t, q, -1) == p).alias("less"), likeness(t, u).alias("like")).collect()
    assert tuple(out[0]) == (True, True, True, 1.0)
    assert out[1]["same"] and out[1]["like"] == 1.0


def test_likeness_holds_for_millions_of_phrases(spark):
    rows = spark.createDataFrame([("a, b, c\nd", "a, b, x\ny")], "t string, u string").select(*(fingerprint(F.col(c)).alias(c) for c in "tu"))
    # Each count times 2**22, as in texts that repeat these that often.
    many = rows.select("t", "u", *(F.transform(c, lambda x, i: F.when(i < 4, x).otherwise(x * (1 << 22))).alias(f"many_{c}") for c in "tu"))
    few, most = many.select(likeness(F.col("t"), F.col("u")), likeness(F.col("many_t"), F.col("many_u"))).first()
    assert 0 < few < 1 and abs(few - most) < 1e-9
