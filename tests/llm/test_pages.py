"""Archives and url judgements of small made-up pages."""

import hashlib

from provender.llm.url_filter import Rule, judge_pages
from provender.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, key string, shard string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_archives_hold_every_page_and_point_copies_to_the_first(spark, scratch):
    long, short = "é" * 80, "hi"
    rows = [(3, "http://a/ b", long), (1, "http://a/1", long), (1, "http://a/1", long), (2, None, short), (4, "http://c", short), (5, "", None), (None, "http://d", long), (6, "http://e", "")]
    write_archives(pages(spark, rows), f"{scratch}/a", file_bytes=300, shard_bytes=200)
    found = read_archives(spark, f"{scratch}/a", payloads=True).collect()
    size, digest = len(long.encode()), hashlib.sha256(long.encode()).hexdigest()
    copies = [(r.page_id, r.record_type, r.refers_to) for r in found if r.payload_digest == digest and r.payload_bytes == size]
    assert sorted(copies, key=str) == sorted([(1, "response", None), (1, "revisit", 1), (3, "revisit", 1), (None, "revisit", 1)], key=str)
    assert sorted((r.page_id, r.record_type, r.payload.decode()) for r in found if r.payload_digest != digest) == [
        (2, "response", short), (4, "response", short), (5, "response", ""), (6, "response", "")]


def test_archives_of_no_pages(spark, scratch):
    write_archives(pages(spark, []), f"{scratch}/a")
    assert read_archives(spark, f"{scratch}/a").count() == 0


def test_longest_rule_wins_and_links_judge_the_rest(spark):
    rules = [Rule("allow", "good.com", "/"), Rule("block", "good.com", "/ads/"), Rule("block", "bad.net", "/")]
    link = '<p><a class="x" href="http://{}/">x</a>'
    rows = [
        (1, "http://www.GOOD.com/a?b", link.format("friend.org")), (2, "http://good.com/ads/1#x", None), (3, "https://bad.net/", ""),
        (4, "http://friend.org", None), (5, "http://farm.org/x", link.format("bad.net")), (6, "http://alone.org/?/", "<a href=/x>"), (7, None, None), (8, "no host", None), (9, "http://notgood.com/", None)]
    found = {r.page_id: tuple(r)[1:] for r in judge_pages(pages(spark, rows), rules).collect()}
    assert found == {
        1: ("www.good.com", "/a", "good.com/", "allow"), 2: ("good.com", "/ads/1", "good.com/ads/", "block"), 3: ("bad.net", "/", "bad.net/", "block"),
        4: ("friend.org", "", None, "allow"), 5: ("farm.org", "/x", None, "block"), 6: ("alone.org", "/", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notgood.com", "/", None, "allow")}
    assert judge_pages(pages(spark, []), rules).count() == 0
