"""URL, page and archive operations on small made-up sites."""

from __future__ import annotations

import pytest

from tessera.llm.broadcasts import counted_side
from tessera.llm.html_blocks import text_blocks
from tessera.llm.site_style import extract_main_text
from tessera.llm.url_templates import judge_urls
from tessera.llm.warc_records import derive_records, derive_warc, digest, read_record, write_record

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_and_url_parts(spark):
    cases = {
        None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.COM": ("a.example.com", "", None),
        "https://x.example.com/en/1?q=/": ("x.example.com", "/en/1", "example.com/en/"),
        "https://WWW.example.com/en/1#a": ("www.example.com", "/en/1", "www.example.com/en/"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/"), "http://a.net/es": ("a.net", "/es", None),
        "http://a.net/es/x\ny": ("a.net", "/es/x\ny", "net/es/"), "http://b.org?x=http://c.com/": ("b.org", "", None)}
    pages = spark.createDataFrame([(u, None, "own") for u in cases] * 2, "url string, good boolean, extra string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert (r["host"], r["path"], r["rule"]) == cases[r["url"]]
        assert r["verdict"] == (RULES[r["rule"]] if r["rule"] else "allow")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_with_bad_labels_are_rejected(spark):
    rows = [(f"http://h.org/{kind}/{i}", label if i % 2 else None)
            for kind, label in (("spam", False), ("news", True), ("blog", True)) for i in range(60)]
    judged = judge_urls(spark.createDataFrame(rows, "url string, good boolean"), {}).collect()
    assert {r["template"] for r in judged if "spam" in r["url"]} == {"/spam/*"}
    assert all((r["verdict"] == "block") == ("spam" in r["url"]) for r in judged)


def test_deep_branches_are_judged_apart(spark):
    rows = [(f"http://h.org/a/b/c/d/e/{kind}/f/{i}", kind == "news") for kind in ("spam", "news") for i in range(40)]
    judged = judge_urls(spark.createDataFrame([*rows, ("http://h.org" + "/x" * 300, None)], "url string, good boolean"), {}).collect()
    assert all((r["verdict"] == "block") == ("spam" in r["url"]) for r in judged)


def test_text_blocks_of_broken_html():
    assert text_blocks(None) == [] and text_blocks("") == []
    html = ("<title>t</title><script>var a='<p>no</p>'</script><div class='Item-42 x'>a&amp;b<b>c</b>\n d<p>one<br>two<p>three</div>"
            "tail <!-- <p>hidden</p> --> &copy; <a href='x>y'>link</a><style>p{")
    assert text_blocks(html) == [(("div.item-0.x",), "a&bc d"), (("div.item-0.x", "p"), "one two"),
                                 (("div.item-0.x", "p"), "three"), ((), "tail © link")]


def test_nothing_that_a_browser_shows_is_lost():
    def shown(html):
        return [text for _, text in text_blocks(html)]

    assert shown("<svg-icon></svg-icon><title-bar>Top</title-bar><p>The story.</p>") == ["Top", "The story."]
    assert shown("<img alt=Don't><p title = \"a>b\" class='x>'>It is a story and isn't short</p>") == ["It is a story and isn't short"]
    assert shown('<p>2 < 3 and a <3 b</p><a href="x>y">c</a>') == ["2 < 3 and a <3 b", "c"]
    assert shown("<svg><title>no</title></svg ><p>yes") == ["yes"]


def test_deeply_nested_pages_take_time_by_their_size():
    blocks = text_blocks("<div>x" * 20000)
    assert len(blocks) == 20000 and {len(path) for path, _ in blocks} == set(range(1, 61))
    assert text_blocks("<div>" * 100 + "a" + "</div>" * 99 + "b")[1] == (("div",), "b")


def test_long_unlabelled_paths_need_no_rounds(spark):
    rows = [("http://h.org" + "".join(f"/{kind}{i}x" for i in range(300)), None) for kind in "ab"]
    rows += [(f"http://h.org/{kind}/{i}", kind == "news") for kind in ("spam", "news") for i in range(40)]
    frame = spark.createDataFrame([(u, g, 1, "x") for u, g in rows], "url string, good boolean, purity int, merged string")
    judged = {r["url"]: r["verdict"] for r in judge_urls(frame, {}).collect()}
    assert len(judged) == 82 and all((v == "block") == ("spam" in u) for u, v in judged.items())


def test_head_may_lack_its_end_tag():
    assert text_blocks("<html><head><title>t</title><style>p{}</style><body><p>Shown</p>") == [(("html", "body", "p"), "Shown")]


def test_main_text_drops_site_furniture(spark):
    def page(i):
        return (f"<html><body><div class=top>Welcome to the site</div><nav><ul><li>Menu {i}</ul></nav><article><h1>Title {i}</h1>"
                f"<p>Story&nbsp;{i}  goes\non.</article><div class='user-comments'><p>Nice {i}</div><footer>Contact</footer>")

    rows = [(i, "http://a.org/x", page(i)) for i in range(30)] + [(30, None, None), (31, "http://b.org/", page(31)), (31, "http://b.org/", page(31))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert all(got[i] == f"Title {i}\n\nStory {i} goes on." for i in range(30))
    # With one page to compare, only the styles tell.
    assert got[30] == "" and got[31] == "Welcome to the site\n\nTitle 31\n\nStory 31 goes on."
    assert extract_main_text(pages.limit(0)).count() == 0


def _main_texts(spark, pages):
    rows = [(i, "http://a.org/x", html) for i, html in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_shared_blocks_do_not_outvote_the_text(spark):
    menu = "".join(f"<li>Entry {k}</li>" for k in range(30))
    stories = [[f"Story {i} part {k}" for k in range(10)] for i in range(40)]
    pages = [f"<html><body><div class=links><ul>{menu}</ul></div><div>{''.join(f'<p>{p}</p>' for p in s)}</div></body></html>" for s in stories]
    assert _main_texts(spark, pages) == ["\n\n".join(s) for s in stories]


def test_copies_of_a_page_keep_their_text(spark):
    copied, other = ("<html><body><article><p>Told {0} times</p><p>and {0} more</p></article></body></html>".format(n) for n in ("five", "no"))
    assert _main_texts(spark, [copied] * 5) == ["Told five times\n\nand five more"] * 5
    assert _main_texts(spark, [copied] * 20 + [other])[-1] == "Told no times\n\nand no more"


@pytest.mark.parametrize("wrapper", ["form", "div class=has-sidebar"])
def test_a_wrapper_is_not_judged_by_its_name(spark, wrapper):
    pages = [f"<html><body><{wrapper}><nav><ul><li>Menu {i}</ul></nav><div><h1>Title {i}</h1><p>The long story number {i} goes on.</p></div>"
             f"</{wrapper.split()[0]}></body></html>" for i in range(8)]
    assert _main_texts(spark, pages) == [f"Title {i}\n\nThe long story number {i} goes on." for i in range(8)]


@pytest.fixture
def response():
    body = "<p>Café</p><a href='/next'>on</a>".encode("latin-1")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Long: a\r\n b\r\n\r\n" + body
    return write_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2026-01-01T00:00:00Z",
                         "WARC-Target-URI": "http://a.org/", "WARC-Payload-Digest": digest(body)}, http)


def test_derived_records_refer_to_their_source(spark, response):
    (_, meta_id, source, target, metadata), (_, text_id, _, _, conversion) = derive_records(response)
    assert source == "<urn:uuid:1>" and target == "http://a.org/" and meta_id != text_id
    headers, text = read_record(conversion)
    assert text.decode() == "Café\non" and headers["warc-refers-to"] == source and headers["warc-block-digest"] == digest(text)
    fields = read_record(metadata)[1].decode()
    assert "source-header-x-long: a b\r\n" in fields and "outlink: /next\r\n" in fields and "source-payload-digest: sha1:" in fields
    rows = spark.createDataFrame([(1, response), (1, response), (2, None), (3, b""), (4, b"WARC/1.1\r\n\r\n"), (None, metadata)],
                                 "page_id bigint, record binary")
    assert [r["warc_type"] for r in derive_warc(rows).collect()] == ["metadata", "conversion"] * 2


def test_few_but_long_rows_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, ["a branch"] * 100) for i in range(3)], "host int, dropped array<string>")
    hinted = ["broadcast" in counted_side(rows, most_bytes=n)._jdf.queryExecution().analyzed().toString() for n in (1000, 10000)]
    assert hinted == [False, True]


def _response(headers, payload):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    return write_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.org/"}, block)


def test_payloads_are_decoded_or_left_out():
    import gzip
    import zlib

    def text(headers, payload):
        records = {kind: read_record(r)[1] for kind, _, _, _, r in derive_records(_response(headers, payload))}
        assert b"source-status: HTTP/1.1 200 OK" in records["metadata"]
        return records.get("conversion")

    page, html = b"<p>One</p><p>Two</p>", "Content-Type: text/html"
    chunks = b"5;x=1\r\n<p>On\r\nF\r\ne</p><p>Two</p>\r\n0\r\n\r\n"
    assert text(html, page) == text("X: y", page) == b"One\nTwo"
    assert text(f"{html}\r\nContent-Encoding: gzip", gzip.compress(page)) == b"One\nTwo"
    assert text(f"{html}\r\nContent-Encoding: deflate", zlib.compress(page)) == b"One\nTwo"
    assert text(f"{html}\r\nContent-Encoding: deflate", zlib.compress(page)[2:-4]) == b"One\nTwo"
    assert text(f"{html}\r\nTransfer-Encoding: chunked", chunks) == b"One\nTwo"
    assert text("Content-Type: text/plain", b"a <b> c\nd") == b"a <b> c\nd"
    assert text("Content-Type: image/png", b"\x89PNG\r\n") is None
    assert text(f"{html}\r\nContent-Encoding: br", b"\x0b\x02") is None
    assert text(f"{html}\r\nContent-Encoding: gzip", page) is None
