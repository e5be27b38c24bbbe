"""Page archives and main-text extraction."""

import gzip
import hashlib
import time

import pytest
from pyarrow import fs

from pitchside.llm import main_text, warc
from pitchside.llm.html_blocks import leaf_blocks
from pitchside.llm.labelled_pages import labelled_pages

PAGES = "page_id long, url string, html string, file string"
SAME = "<p>" + "é same page " * 20 + "</p>\r\n\r\n"


@pytest.fixture(scope="module")
def model():
    return main_text.train_chain(labelled_pages())


def test_archives_round_trip(spark):
    rows = [(1, "http://www.b.example.com/x?y=1#z", "<p>one</p>"), (2, "https://a.example.com/ü", None), (3, None, ""),
            (9, "http://c.example/3", SAME), (4, "http://c.example/1", SAME), (7, "http://c.example/2", SAME), (5, "http://[bad", "<p>one</p>")]
    pages = spark.createDataFrame([(*r, "f") for r in rows], PAGES)
    folder, index = warc.write_archives(pages)
    found = warc.resolve_revisits(warc.read_captures(folder, index)).collect()
    expected = {(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                 "revisit" if i in (7, 9) else "response", 4 if i in (7, 9) else None) for i, _, h in rows}
    assert len(found) == len(rows)
    assert {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found} == expected
    one = warc.read_captures(folder, index, ["https://b.example.com/x?y=1", "http://nowhere.example/"]).collect()
    assert [(r["page_id"], r["html"]) for r in one] == [(1, "<p>one</p>")]
    files, root = fs.FileSystem.from_uri(folder)
    for info in files.get_file_info(fs.FileSelector(root)):
        assert gzip.decompress(files.open_input_file(info.path).read()).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_lookups_read_only_the_blocks_of_their_urls(spark):
    rows = [(i, f"http://h{i % 7}.example/{i % 40}", f"<p>{i}</p>") for i in range(150)]
    rows += [(200 + i, "http://hot.example/", f"<p>hot {i}</p>") for i in range(90)] + [(400, None, "x"), (400, None, "x")]
    folder, directory = warc.write_archives(spark.createDataFrame([(*r, "f") for r in rows], PAGES), block_entries=4)
    assert directory.count() >= len(rows) / 4
    urls = ["http://hot.example/", "http://h3.example/3", "http://h3.example/3#again", "http://absent.example/", None]
    wanted = spark.createDataFrame([(u,) for u in urls], "url string")
    found = sorted((r["page_id"], r["html"]) for r in warc.read_captures(folder, directory, wanted).collect())
    assert found == sorted((i, h) for i, u, h in rows if u in urls)
    few = warc.find_blocks(directory, wanted.where("url like '%h3%'"))
    assert 1 <= few.count() <= 3
    everything = warc.read_captures(folder, directory, spark.createDataFrame(rows, "id long, url string, html string"))
    assert sorted(r["page_id"] for r in everything.collect()) == sorted(r[0] for r in rows)


def test_no_pages_no_records(spark):
    folder, index = warc.write_archives(spark.createDataFrame([], PAGES))
    assert warc.read_captures(folder, index).count() == 0
    assert warc.read_captures(folder, index, ["http://a.example/"]).count() == 0


def test_blocks_close_what_pages_leave_open():
    blocks = leaf_blocks("<div class='Side-Bar'>a &amp; b<br>c<p>d<p>e <b>f</b></div><script>var t='</p>';</script>g<li>h<li>i")
    assert [b.text for b in blocks] == ["a & b c", "d", "e f", "g", "h", "i"]
    assert blocks[0].element.around == {"tag div", "name side", "name bar"}
    assert blocks[0].element.section == {"section div", "section side", "section bar"}
    assert blocks[3].element.around == frozenset() and blocks[3].element.section == {"section "}
    assert leaf_blocks(None) == leaf_blocks("") == []


def test_labels_of_unseen_pages(model):
    wrong = total = 0
    for page in labelled_pages(200, seed=11):
        blocks = leaf_blocks(page)
        wrong += sum(a != bool(b.element.main) for a, b in zip(model.labels(blocks), blocks))
        total += len(blocks)
    assert wrong < 0.03 * total


def test_article_without_its_surroundings(spark, model):
    html = """<html><head><title>No</title><style>p{}</style></head><body><header><h2>Site name</h2></header>
      <nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies. Agree.</div>
      <article><h1>The  title</h1><p>First &lt;part&gt;
      of it.</p><div class="ad">Buy this now, it is cheap.</div><p>Second part, with <a href="/x">a link</a>.</article>
      <aside><p>Other stories that you may like.</p></aside><form><label>Your mail</label><button>Send</button></form>
      <section class="comments"><p>I read this and liked it a lot.</p></section><footer>&copy; The site</footer>"""
    pages = spark.createDataFrame([(1, "u", html, "f"), (2, None, None, "f"), (3, "v", "", "f"), (4, "w", "plain words, no markup.", "f")], PAGES)
    found = {r["id"]: r["text"] for r in main_text.extract_main_text(pages, model).collect()}
    assert found == {1: "The title\n\nFirst <part> of it.\n\nSecond part, with a link.", 2: "", 3: "", 4: "plain words, no markup."}


@pytest.mark.parametrize("page, texts", [
    ("<p>a</p><![foo[x]]><p>b", ["a", "b"]), ("a<![ foo", ["a"]), ("a<![CDATA[x]]>b", ["ab"]), ("a<![", ["a"]),
    ("<!>a</>b</p>", ["ab"]), ("<p class>a<p id=''>b</x></p></p>", ["a", "b"]), ("&#0;&#x110000;&bogus;c", ["\ufffd\ufffd&bogus;c"])])
def test_malformed_pages_are_read(page, texts):
    assert [b.text for b in leaf_blocks(page)] == texts


def test_deep_and_unbalanced_pages_take_time_in_proportion(model):
    def seconds(depth):
        page = "".join(f"<div class='c{letters(i)}'>text " for i in range(depth)) + "</section>" * depth
        start = time.process_time()
        assert main_text.main_text(page, model).count("text") in (0, depth)
        return time.process_time() - start

    def letters(n):
        return "".join(chr(97 + int(d)) for d in str(n))

    seconds(1000)
    assert seconds(40_000) < 30 * max(seconds(4_000), 0.01)
