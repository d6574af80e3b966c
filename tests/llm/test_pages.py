import base64
import hashlib
import struct
import time

import pytest
import zstandard
from pyspark.sql import functions as F

from joblog.llm.html_text import extract_text, main_text
from joblog.llm.warc import DICTIONARY_FRAME, archive_folder, read_pages, write_pages

PROSE = "The river rose in the night and the people of the village went to the hill with what they had."


def test_marked_article_is_taken_whole():
    page = f"""<!DOCTYPE html><html><head><title>No</title><script>var a = "</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="top ad">Buy it now</div>
    <article><header><h1>A &amp; B</h1></header><p><b>Bold</b>ly  said<br>twice<p>{PROSE}<p>Yes.
    <div id="newsletter">Sign up</div><p>&eacute;&#33;<!-- no --></article>
    <section class="comments"><p>{PROSE}</p></section><footer>&copy; Us</footer>"""
    assert main_text(page) == f"A & B Boldly said twice {PROSE} Yes. é!"


def test_unmarked_page_by_density_and_neighbours():
    links = "".join(f'<p><a href="/{i}">A longer headline of another story on this site, number {i}</a></p>' for i in range(4))
    page = f"<body><div>{links}</div><h2>Flood</h2><p>{PROSE}</p><p>Then it fell.</p><p>{PROSE}</p>{links}<p>Top</p></body>"
    assert main_text(page) == f"Flood {PROSE} Then it fell. {PROSE}"


def test_story_beside_marked_cards_is_taken():
    cards = "".join(f'<article><h3><a href="/{i}">Another story, number {i}</a></h3><p>Read it</p></article>' for i in range(3))
    assert main_text(f"<body><div><p>{PROSE}</p><p>Then it fell.</p><p>{PROSE}</p></div>{cards}</body>") == f"{PROSE} Then it fell. {PROSE}"


def test_long_blocks_without_common_words_follow_their_neighbours():
    technical = "Kernel 6.1.0, glibc 2.36, gcc 12.2.0, cmake 3.25.1, openssl 3.0.11, python 3.11.2, zstd 1.5.4, curl 7.88.1"
    links = '<p><a href="/">A longer headline of another story on this site</a></p>'
    assert main_text(f"{links}<p>{PROSE}</p><p>{technical}</p><p>{PROSE}</p>{links}") == f"{PROSE} {technical} {PROSE}"


@pytest.mark.parametrize(
    "story",
    [
        "Ночью река вышла из берегов, и жители деревни ушли на холм, а с собой они взяли только то, что было у них дома.",
        "O rio subiu durante a noite e as pessoas da aldeia foram para o monte com o que tinham em casa.",
        "Joki nousi yöllä, ja kylän asukkaat lähtivät mäelle mukanaan vain se, mitä heillä sattui olemaan kotona.",
    ],
)
def test_stories_in_other_languages_are_taken(story):
    links = '<p><a href="/">www.example.com</a></p>'
    assert main_text(f"{links}<p>{story}</p>{links}") == story


@pytest.mark.parametrize(
    "wrapper", ['div class="content no-sidebar"', 'div class="header-fixed"', 'form action="/"', 'div id="comments-page"><h1>Flood</h1', 'div title="ad hidden"']
)
def test_names_of_page_wide_wrappers_do_not_hide_the_article(wrapper):
    page = f"<{wrapper}><p>{PROSE}</p><div class='sidebar'><p>Short note</p></div></{wrapper.split()[0]}><footer>Us</footer>"
    assert main_text(page).removeprefix("Flood ") == PROSE


def test_titles_captions_and_single_links_belong_to_the_article():
    page = f"""<article><div class="article-header"><h2>Flood</h2></div><figure><img src="x"><figcaption>The hill</figcaption></figure>
    <p>{PROSE}</p><p><a href="/report">Read the whole report</a></p></article>"""
    assert main_text(page) == f"Flood The hill {PROSE} Read the whole report"
    assert main_text(f"<p>{PROSE}</p><p><a href='/'>The report</a></p><p>{PROSE}</p>") == f"{PROSE} The report {PROSE}"


def test_longer_reader_comments_and_notices_stay_out():
    comments = f'<div id="comments"><article class="comment"><p>{PROSE} {PROSE}</p></article></div>'
    assert main_text(f"<p>{PROSE}</p>{comments}") == PROSE
    assert main_text(f'<div class="cookie-notice"><h2>Hello</h2><p>{PROSE}</p></div>') == ""


@pytest.mark.parametrize("piece", ["<a ", "<!", "<span hidden>", '<p ="', "<i class=ad>", "<script"])
def test_long_broken_pages_take_linear_time(piece):
    begun = time.process_time()
    main_text(f"<p>{PROSE}</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - begun < 10  # a quadratic search takes many minutes


@pytest.mark.parametrize("page", ["", "<", "<p", "<!-- open", "<script>x", "</div></div>", "<a href='x>y", "<div " * 3000])
def test_broken_markup_does_not_fail(page):
    main_text(page)


def test_extraction_keeps_other_columns_and_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, f"<p>{PROSE}</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string").selectExpr("*", "2 as n")
    out = extract_text(pages)
    assert out.columns == ["page_id", "n", "text"]
    assert sorted((r.page_id or 0, r.text) for r in out.collect()) == [(0, PROSE), (1, ""), (1, "")]
    assert extract_text(pages.limit(0)).count() == 0


def test_archives_give_back_what_was_written(spark):
    rows = [(i, f"http://a/{i}", f"<p>{PROSE} {i % 40}</p>" * 3) for i in range(100)]
    rows += [(200, None, None), (150, "http://b\n", ""), (None, "http://c", rows[7][2]), (300, "u", "é\r\n\r\n" * 90_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4).selectExpr("*", "1 as digest")
    archives = write_pages(pages, archive_folder(spark))
    got = {r.page_id: r for r in read_pages(archives).collect()}
    first = {}
    for page_id, url, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        payload = (html or "").encode()
        r, expected = got[page_id], first.get(payload) if page_id is not None else None
        first.setdefault(payload, page_id)
        assert (r.record_type, r.refers_to) == (("response", None) if expected is None else ("revisit", expected))
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload is None if expected is not None else r.payload == payload
    assert sum(r.n_records for r in archives.collect()) == len(got) == len(rows)
    assert read_pages(write_pages(pages.limit(0), archive_folder(spark))).count() == 0


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.createDataFrame([(i, "u", f"{PROSE}{i}") for i in range(64)], "page_id long, url string, html string")
    archives = write_pages(pages.repartition(8), archive_folder(spark))
    read = read_pages(archives).groupBy(F.spark_partition_id()).count().collect()
    assert len(read) > 1 and sum(r["count"] for r in read) == 64


def test_archive_starts_with_its_dictionary_and_records_stand_alone(spark):
    pages = spark.createDataFrame([(i, "u", f"{PROSE}{i}") for i in range(50)], "page_id long, url string, html string")
    path = write_pages(pages.coalesce(1), archive_folder(spark)).first().archive.removeprefix("file://")
    with open(path, "rb") as file:
        raw = file.read()
    magic, size = struct.unpack("<II", raw[:8])
    assert magic == DICTIONARY_FRAME
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw[8 : 8 + size])).decompressobj()
    one = reader.decompress(raw[8 + size :])
    assert one.startswith(b"WARC/1.1\r\n") and one.count(b"WARC/1.1\r\n") == 1 and reader.unused_data
