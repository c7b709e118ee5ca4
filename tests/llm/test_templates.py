"""Main text of pages made up for the test, with and without article elements."""

from __future__ import annotations

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from phasewise.llm import templates
from tests.conftest import data_dir


def test_deduced_slot_without_article_elements(spark):
    page = ("<html><head><title>T {i}</title><script>if (a < b) '</div>'</script></head><body class='has-sidebar'>"
            "<div class=top>Site name</div><div class='menu'><a>Home</a></div><div id=x7><h1>Title {i}</h1>"
            "<p>Some <b>bo</b>ld text &amp; more,\n number {i}.<br>It goes on for a while<p>and on.</p>"
            "<div class='ad'>Buy</div><p>The end.</p></div><div class='comments'>First!</div></body></html>")
    rows = [(i, f"http://h/{i}", page.replace("{i}", str(i))) for i in range(6)] + [
        (10, "http://h/none", "<p>Only text</p>"), (11, None, None), (12, "http://h/e", ""), (13, "x", "a < b <!-- c")]
    got = {r.page_id: r for r in templates.extract_articles(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert got[i].text == f"Title {i} Some bold text & more, number {i}. It goes on for a while and on. The end."
        assert got[i].n_chars == len(got[i].text) and got[i].url == f"http://h/{i}"
    assert [got[i].text for i in (10, 11, 12, 13)] == ["Only text", "", "", "a < b"]


def test_all_parts_of_an_article_stay_and_site_text_goes(spark):
    page = ("<html><body><div class=x1>The site's own motto</div><div class=a>Intro {i}.</div><div class=b>" + "Story {i} goes on. " * 20
            + "</div><ul><li>First</li><li>Second</li></ul></body></html>")
    rows = [(i, f"http://h/{i}", page.replace("{i}", str(i))) for i in range(6)]
    rows += [(10 + i, f"http://copies/{i}", page.replace("{i}", "7")) for i in range(6)]  # one page only, so nothing tells site from text
    got = {r.page_id: r.text for r in templates.extract_articles(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = lambda i: f"Intro {i}. " + " ".join([f"Story {i} goes on."] * 20)
    assert [got[i] for i in range(6)] == [story(i) for i in range(6)]
    assert all(story(7) in got[10 + i] for i in range(6))


def test_small_table(spark):
    pages = spark.read.parquet(data_dir("sf0.01") + "/pages.parquet")
    got = {r.page_id: r.text for r in templates.extract_articles(pages).collect()}
    for r in pages.collect():
        article = re.search("<article>(.*)</article>", r.html, re.DOTALL)[1]
        plain = re.sub("<[^>]+>", " ", re.sub("</?b>", "", article))
        assert got[r.page_id] == " ".join(html.unescape(plain).split())


def test_empty_table(spark):
    assert templates.extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<div class='layout has-sidebar'><article><p>Story</p></article><div class=sidebar>Side</div></div>", "Story"),
    ("<body class='modal-open'><div class='modal-open'><article>Story</article></div>", "Story"),
    ("<div class=no-sidebar><p>Story</p></div>", "Story"),
    ("<div class=banner><article>Story</article></div><div class=banner>Buy</div>", "Story"),
    ("<form id=f1><div class=site-header>Site</div><h1>Title</h1><p>Story</p><form>Search</form></form>", "Title Story"),
    ("<article><div class=entry-header><h1>Title</h1></div><p>Story</p></article>", "Title Story"),
    ("<article><p class=share-price>Up 3%</p><p class='share buttons'>Send</p></article>", "Up 3%"),
    ("<article><p class=related-work>Others</p><div class=comment-list>First!</div></article>", "Others"),
    ("<article>Story</article><section class=related><article>Another</article></section>", "Story"),
    ("<p>One<p>Two<li>Three</b></div><li>Four", "One Two Three Four"),
])
def test_names_tell_only_what_they_say(page, text):
    assert templates.main_text(page, None) == text


def made_up_hosts() -> list[tuple[int, str, str]]:
    draw, rows = random.Random(5), []
    for host in range(12):
        article = draw.choice(["div", "article", "article class=post"])
        for i in range(draw.choice([1, 2, 3, 9])):
            parts = [f"<div class=x{host}>Motto {host}</div>" * draw.choice([1, 1, 1, 2]),
                     "<ul><li>Home<li>About</ul>" * (draw.random() < 0.8), "<div class=note>Closed today</div>" * (draw.random() < 0.6)]
            story = " ".join(draw.choice("abcdefgh") * 3 for _ in range(draw.choice([1, 30])))
            parts.append(f"<{article}><p>{story}</p></{article.split()[0]}>" * draw.choice([1, 1, 1, 2]))
            rows += [(len(rows), f"http://h{host}/{i}", "".join(parts))] * draw.choice([1, 1, 2])
    return rows


def test_templates_agree_with_whole_occurrence_vectors(spark):
    rows, hosts = made_up_hosts(), defaultdict(set)
    for _, url, page in rows:
        hosts[url.split("/")[2]].add(page)
    expected = {}
    for host, pages in hosts.items():
        vectors, about, total = defaultdict(Counter), {}, 0
        for page in pages:
            for token, article, is_text, n, depth, size in templates.page_tokens(page):
                if token == 0:
                    total += size
                    continue
                vectors[token][page] = n
                about.setdefault(token, (article, is_text, []))[2].append((depth, size))
        classes = defaultdict(list)
        for token, vector in vectors.items():
            if len(vector) > len(pages) / 2:
                classes[frozenset(vector.items())].append(token)
        site = {t for vector, own in classes.items() if len(own) > 1 and len(vector) > 1 for t in own if about[t][1]}
        slots = []
        for vector, own in classes.items():
            for article, _, seen in (about[t] for t in own):
                size = sum(s for _, s in seen)
                if article and max(n for _, n in vector) == 1 and size >= 0.8 * total:
                    slots.append((sum(d for d, _ in seen) / len(seen), size, article))
        expected[host] = (max(slots)[2] if slots else None, site)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").select(
        F.split("url", "/")[2].alias("host"), F.xxhash64("html").alias("page"), "html")
    got = {r.host: (r.slot, set(r.site)) for r in templates.host_templates(pages).collect()}
    assert got == {h: e for h, e in expected.items() if h in got} and all(e == (None, set()) for h, e in expected.items() if h not in got)
    assert any(slot for slot, _ in got.values()) and any(site for _, site in got.values())


def test_hosts_with_few_pages_repeated_rows_and_long_pages(spark):
    page = "<div class=x>Motto</div><div class=y>Story {i}</div>"
    rows = [(1, "http://one/", page.format(i=1)), (2, "http://two/1", page.format(i=1)), (3, "http://two/2", page.format(i=2)),
            (3, "http://two/2", page.format(i=2)), (4, "http://long/", "<p>word " * 200_000)]
    got = sorted((r.page_id, r.text) for r in templates.extract_articles(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert got == [(1, "Motto Story 1"), (2, "Story 1"), (3, "Story 2"), (3, "Story 2"), (4, " ".join(["word"] * 200_000))]
