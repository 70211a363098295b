"""Main text of pages: known articles, page furniture of several kinds, and pages without an article element."""

import random
import re
import time
from html import unescape

from tableworks.llm.pages import Blocks, extract_text, page_text_job, without_shared


def texts(spark, *rows):
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as host")).collect()}


def test_all_pages(spark, folder):
    """The given pages hold one article each, of headings and paragraphs, so a plain pattern finds its text as well."""
    found = {(r.page_id, r.url): r for r in page_text_job(spark, folder).collect()}
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(pages) and {(p.page_id, p.url) for p in pages} == set(found)
    for p in pages:
        article = re.search(r"<article>(.*?)</article>", p.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        plain = [" ".join(unescape(re.sub(r"<[^>]*>", " " if "<br" in b else "", b)).split()) for b in blocks]
        r = found[p.page_id, p.url]
        assert r.text == "\n\n".join(b for b in plain if b) and r.n_chars == len(r.text)


def test_page_furniture():
    html = """<html><head><title>t</title></head><body><header>Site</header><nav>a<nav>b</nav>c</nav><div class="cookie-notice">ok?</div><div class=sidebar>s
    <main><header><h1>Head&shy;line &amp;amp; more</h1></header><p>One <b>two</b>\n three<br>four<ul><li>x<li>y</ul><form>f<p>g</form><aside>h</aside>
    <div id="comments"><p>first!</p><div>nested</div></div><script>"</main>"</script><p>end</main><footer>z</footer>"""
    assert [t for t, main in Blocks(html).found if main] == ["Head\xadline &amp; more", "One two three four", "x", "y", "end"]


def test_left_out_elements_without_end_tag():
    def main(html):
        return [t for t, _ in Blocks(f"<article>{html}</article>").found]

    assert main("<p class=ad>Buy<p>Text</p><p>More</p>") == ["Text", "More"]
    assert main("<p class=ad>Buy <b>now<h2>Text</h2>") == ["Text"]
    assert main("<ul><li class=ad>Buy<ul><li>this<li>that</ul>now<li>Text</ul>") == ["Text"]
    assert main("<ul><li>One<li class=ad>Buy</ul><p>Text") == ["One", "Text"]
    assert main("<dl><dt class=ad>Buy<dd>Text</dl>") == ["Text"]
    assert main("<table><tr><td class=ad>Buy<td>Text<tr class=ad><td>Buy<td>now<tr><td>More</table>") == ["Text", "More"]
    assert main("<div class=ad><p>Buy<p>now</div><p>Text") == ["Text"]
    assert [t for t, _ in Blocks("<head><title>t</title><body><p>Text").found] == ["Text"]


def test_shared_blocks_go_where_no_article_is_named(spark):
    page = "<div>Our shop</div><p>{}</p><p>Call us</p>"
    rows = [(k, f"http://a.example/en/{k}", page.format(f"story {k}")) for k in range(5)]
    rows += [(9, "http://b.example/", page.format("alone")), (10, None, None), (11, "x", ""), (12, "http://c.example/1", "<p>same"), (13, "http://c.example/2", "<p>same")]
    rows += [(14, "http://d.example/", "<article><p>" + "long " * 50_000)]
    found = texts(spark, *rows)
    assert [found[k] for k in range(5)] == [f"story {k}" for k in range(5)]
    assert found[9] == "Our shop\n\nalone\n\nCall us" and found[10] == found[11] == "" and found[12] == found[13] == "same"
    assert len(found[14]) == 249_999
    assert texts(spark) == {}


def test_copies_of_a_page_get_the_same_text(spark):
    page = "<div>Our shop</div><p>{}</p><p>Call us</p>"
    rows = [(k, "http://a.example/en/1", page.format("story")) for k in range(5)] + [(5, "http://a.example/en/2", page.format("other"))]
    rows += [(6, "http://a.example/en/1", page.format("story") + "<p>late news")]
    rows += [(k, f"http://many.example/{k}", page.format(f"story {k}")) for k in range(10, 60)]
    found = texts(spark, *rows)
    assert [found[k] for k in range(7)] == ["story"] * 5 + ["other", "story\n\nlate news"]
    assert all(found[k] == f"story {k}" for k in range(10, 60))


def test_nearest_page_has_most_folders_in_common(spark):
    page = "<div>{}</div><p>{}</p>"
    rows = [(1, "http://a.example/en/1", page.format("Shop", "one")), (2, "http://a.example/en/2", page.format("Shop", "two"))]
    rows += [(3, "http://a.example/de/1", page.format("Laden", "eins")), (4, "http://a.example/de/2", page.format("Laden", "zwei"))]
    assert texts(spark, *rows) == {1: "one", 2: "two", 3: "eins", 4: "zwei"}


def test_broken_pages_take_time_in_proportion():
    """Made-up pages of nothing but elements that are never closed: eight times the size takes far less than 64 times as long."""
    for unit in ("<a ", "<!-- x > ", "<div class=ad>", "<div class=ad></b>", "<li class=ad><ul>", "<title> x ", "<p class=ad><b>x<p>"):
        times = []
        for size in (20_000, 160_000):
            begin = time.process_time()
            Blocks(unit * (size // len(unit)))
            times.append(time.process_time() - begin)
        assert times[1] < 25 * times[0] + 0.2, unit


def textbook(own, other):
    """Length of the longest common subsequence by the plain recurrence."""
    table = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
    for i, a in enumerate(own):
        for j, b in enumerate(other):
            table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_longest_common_subsequence():
    rng = random.Random(6)
    cases = [([rng.randint(0, 9) for _ in range(rng.randint(0, 25))], [rng.randint(0, 9) for _ in range(rng.randint(0, 25))]) for _ in range(300)]
    for own, other in [([1, 10, 2, 11, 3, 12, 4, 20, 21], [20, 21, 1, 13, 2, 14, 3, 15, 4]), *cases]:
        keep = without_shared(own, other)
        shared = iter(other)
        gone = [mark for mark, kept in zip(own, keep) if not kept]
        assert len(gone) == textbook(own, other) and all(mark in shared for mark in gone)
