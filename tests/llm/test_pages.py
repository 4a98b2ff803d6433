"""Archives, page text and URL lists over small pages that are made up for the tests."""

import base64
import hashlib
import itertools
import re
import time
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlake.llm.html_text import PageTree, choose_blocks, extract_text
from scanlake.llm.url_filter import filter_urls
from scanlake.llm.warc import _chunks, END, MARKER, read_archives, write_archives


@pytest.mark.parametrize("split", ["128m", "700"])
def test_archive_round_trip(spark, tmp_path, split):
    fake = f"x{MARKER}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 0{END}{END}"
    html = ["a", fake, fake, None, MARKER * 2 + "é", "z" * 5000, ""]
    pages = spark.createDataFrame([(k, "http://a/ b" if k else None, h, "c") for k, h in enumerate(html)], "page_id long, url string, html string, digest string")
    write_archives(pages.coalesce(1), str(tmp_path / "a"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = {r.page_id: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == list(range(7))
    for k, h in enumerate(html):
        payload = (h or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {1: 2, 3: 6}


def test_archive_rows_do_not_repeat_the_path(spark, tmp_path):
    pages = spark.createDataFrame([(k, "http://a.example/", "<p>a</p>") for k in range(40)], "page_id long, url string, html string")
    sizes = []
    for name in ("a", "a" * 200):
        write_archives(pages.coalesce(1), f"{tmp_path}/{name}")
        kept = _chunks(spark, f"{tmp_path}/{name}").drop("value").toArrow()
        sizes.append(kept.nbytes)
    assert sizes[0] == sizes[1]


def test_payloads_without_a_copy_are_written_where_they_are_read(spark, tmp_path):
    html = [f"<p>{k}</p>" for k in range(60)] + ["<p>copied</p>"] * 3
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("url", F.lit("http://a.example/"))
    write_archives(pages.coalesce(1), str(tmp_path / "a"))
    written = [re.findall(r"Record-ID: <urn:page:(\d+)>", f.read_text()) for f in sorted((tmp_path / "a").glob("part-*"))]
    assert [int(k) for k in written[0] if int(k) < 60] == list(range(60))
    assert {r.page_id: r.refers_to for r in read_archives(spark, str(tmp_path / "a")).collect()} == {k: 62 if k in (60, 61) else None for k in range(63)}


def test_main_text(spark):
    menu, foot = '<nav><a href="/">Home</a><a href="/b">News</a></nav>', "<footer>&copy; all rights</footer>"
    page = lambda k: f"<html><body>{menu}<article><h1>Title {k}</h1><p>First  part of the\n story &amp; more of it to read.<p>Second <b>part</b> with some more words.</article><div class=\"ad\">Buy now</div>{foot}</body></html>"
    rows = [(k, "u", page(k), "t") for k in range(60)] + [(100, None, None, "t"), (101, "u", "", "t"), (102, "u", page(102).replace("</article>", '<div class="comments"><p>Nice one, I liked it a lot.</p></div></article>'), "t")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    story = "\nFirst part of the story & more of it to read.\nSecond part with some more words."
    assert all(found[k] == f"Title {k}{story}" for k in (*range(60), 102)) and found[100] == found[101] == ""


MENU = '<nav><a href="/">Home</a><a href="/b">News</a></nav>'


@pytest.mark.parametrize("page", [
    "<title>T</title><p>First line of the story.<p>See <a class='related' href=x>this</a> paper.",
    "<head><title>T</title><style>p{}</style><p>First line of the story.<p>See <b class=promo>this</b> paper.",
    "<html><head><meta charset=utf-8><div><p>First line of the story.</p><span class=ad>Buy</span></div><p>See this paper.",
    "<head><title>T</title>First line of the story.<p>See this paper.</p><!-- unfinished <p>more"])
def test_pages_without_marks_or_with_tags_left_out(spark, page):
    pages = spark.createDataFrame([(k, f"u{k}", page.replace("<p>First", f"{MENU}<p>First") + "<footer>All rights</footer>" * ("<!--" not in page)) for k in range(40)] + [(99, "v", page)],
                                  "page_id long, url string, html string")
    assert {r.text for r in extract_text(pages).collect()} == {"First line of the story.\nSee this paper."}


def test_menus_go_even_where_nothing_is_marked(spark):
    pages = spark.createDataFrame([(1, "u", "<div><a href=a>Home</a> <a href=b>News</a></div><div>All of the story is here.</div>")], "page_id long, url string, html string")
    assert extract_text(pages).first().text == "All of the story is here."
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html", ["<div>" * 50_000, "<a " * 50_000, "<!--" * 50_000, "</a " * 50_000, "<p><table><td>" + "<div>" * 50_000, "<p>" + "<span>x" * 50_000 + "<div>" * 50_000])
def test_hostile_pages_take_time_in_proportion(html):
    start = time.process_time()
    PageTree(html)
    assert time.process_time() - start < 10


def test_likeliest_consistent_choice():
    rng = np.random.default_rng(4)
    for n in range(1, 8):
        page = SimpleNamespace(parent=[-1, *(int(rng.integers(0, k)) for k in range(1, n))])
        likely = rng.random(n)
        chance = lambda kept: np.prod(np.where(kept, likely, 1 - likely))
        choices = [kept for kept in itertools.product([True, False], repeat=n) if kept[0] and all(kept[page.parent[k]] or not kept[k] for k in range(1, n))]
        assert choose_blocks(page, likely).tolist() == list(max(choices, key=chance))


@pytest.mark.parametrize("mark", ["<![ x>", "<![foo[ y ]>", "<![if !IE]>", "<![endif]>", "<![>"])
def test_marked_sections_are_skipped(mark):
    assert "".join(text for _, text in PageTree(f"<p>before{mark} after</p>").pieces) == "before after"


def test_case_counts_in_the_path_of_a_rule(spark):
    at = datetime(2024, 1, 1)
    listed = spark.createDataFrame([(" Example.COM/Ads", "add", at), ("BAD.org", "add", at)], "rule string, action string, dated timestamp")
    urls = ["http://example.com/Ads/x", "http://EXAMPLE.com/Ads", "http://example.com/ads/x", "http://bad.org/A"]
    rows = spark.createDataFrame([(k, u, at) for k, u in enumerate(urls)], "page_id int, url string, fetched_at timestamp")
    assert [r.rule for r in filter_urls(rows, listed).orderBy("page_id").collect()] == ["example.com/Ads", "example.com/Ads", None, "bad.org"]


def test_list_as_it_stood(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = [("bad.org", "add", day(5)), ("bad.org", "remove", day(10)), ("bad.org", "add", day(20)), ("ok.com/x", "add", day(1)), ("bad.org", "add", day(5)), (None, "add", day(1))]
    captures = [("http://www.BAD.org:80/a", d) for d in (4, 5, 9, 10, 20, 30)] + [("https://ok.com/x/y?q", 2), ("https://ok.com/xy", 2), ("https://notbad.org/", 6), (None, 6), ("http://bad.org", None)]
    rows = spark.createDataFrame([(k, u, d and day(d), "r") for k, (u, d) in enumerate(captures)], "page_id int, url string, fetched_at timestamp, rule string")
    listed = spark.createDataFrame(entries, "rule string, action string, dated timestamp")
    assert [r.blocked for r in filter_urls(rows, listed).orderBy("page_id").collect()] == [False, True, True, False, True, True, True, False, False, False, False]
    assert filter_urls(rows, listed.limit(0)).where("blocked").count() == 0 and filter_urls(rows.limit(0), listed).count() == 0
