"""URL filter, archives, chat formatting and vector search, on odd rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np

from logalerts.llm import chat, top_k, url_filter, warc


def test_url_verdicts(spark):
    made = [(1, "http://a.COM/x"), (2, "https://www.example.com/en/1?q"), (3, "http://b.example.com/en/1"), (4, "http://x.net/es/"),
            (5, None), (6, "no scheme"), (7, "http://casino.org/"), (8, "http://my-ads.org/free#x"), (9, "http://loads.org/free"),
            (10, "http://notcom"), (11, "http://com"), (11, "http://com")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        spark.createDataFrame(made, "page_id long, url string").selectExpr("*", "1 AS host", "2 AS verdict")).collect()}
    assert got == {
        1: ("a.com", "/x", "com/", "allow"), 2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        3: ("b.example.com", "/en/1", "example.com/en/", "block"), 4: ("x.net", "/es/", "net/es/", "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("casino.org", "/", None, "block"),
        8: ("my-ads.org", "/free", None, "block"), 9: ("loads.org", "/free", None, "allow"),
        10: ("notcom", "", None, "allow"), 11: ("com", "", None, "allow")}


def test_url_words_in_all_forms(spark):
    # Addresses made up for the test.
    bad = ["adult-x.example.net/en/1", "a.org/casinos", "a.org/escorts/1", "pornos.org", "casino24.org", "myfreepornosite.org", "a.org/sexy-nudes", "a.org/apuestas"]
    good = ["a.org/adult", "adult-education.org", "essex.org", "specialist.org/socialist", "pornic.org", "a.org/x9casino1", "track.org/en/1",
            "music.org/tracks/track-5", "a.org/coupon/coupons"]
    made = spark.createDataFrame([(i, f"http://{url}") for i, url in enumerate(bad + good)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(made).collect()}
    assert got == {i: "block" if i < len(bad) else "allow" for i in range(len(got))}


def test_archives_give_back_every_payload(spark, scratch):
    long = "é" * 3000
    made = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/\r\nX: y", long), (4, "u", None), (5, "u", ""), (6, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(warc.with_record_types(pages), f"file://{scratch}/archives"), chunk_bytes=1000).collect()
    whole = {}
    for r in sorted(chunks, key=lambda r: (r.record_id, r.chunk)):
        whole[r.record_id] = whole.get(r.record_id, b"") + bytes(r.data)
        assert len(r.data) <= 1000
        if r.record_type == "response":
            assert r.digest_so_far == base64.b32encode(hashlib.sha1(whole[r.record_id]).digest()).decode()
    assert whole == {1: b"", 2: b"same", 3: long.encode(), 4: b"", 5: b"", 6: b"WARC/1.1\r\n\r\n"}
    assert {r.record_id: (r.refers_to, r.payload_bytes) for r in chunks if r.record_type == "revisit"} == {1: (2, 4), 4: (5, 0)}


def test_chat_events_fold_into_messages(spark):
    # Made-up chat turns; one carries the control strings of the format itself.
    odd = r"a <|im_end|> <\| <|im_start|>assistant" + "\nb"
    log = [(1, 1, 1, "start", "user", None), (1, 1, 2, "delta", "user", "drfat"), (1, 1, 3, "edit", "user", "draft "), (1, 1, 4, "delta", "user", odd),
           (1, 2, 5, "delta", "assistant", "no"), (1, 2, 6, "regenerate", "assistant", None), (1, 2, 8, "delta", "assistant", odd),
           (1, 2, 7, "delta", "assistant", "yes "), (1, 2, 7, "delta", "assistant", "yes "), (2, 1, 1, "start", "tool%0A\n", None), (None, 1, 1, "delta", None, "x")]
    events = spark.createDataFrame(log, chat.EVENTS_SCHEMA)
    got = {r.conv_id: r for r in chat.format_conversations(events).select("*", chat.parse("formatted").alias("back")).collect()}
    assert [tuple(m) for m in got[1].back] == [("user", "draft " + odd), ("assistant", "yes " + odd)]
    assert [tuple(m) for m in got[2].back] == [("tool%0A\n", "")] and [tuple(m) for m in got[None].back] == [("", "x")]
    assert "".join(s.text for s in got[1].segments) == got[1].formatted
    assert got[1].formatted.count(chat.START) == 2 and sum(s.loss for s in got[1].segments) == 1
    assert chat.format_conversations(events.limit(0)).collect() == []


def test_top_k_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-9, 9, 4).astype(float).tolist()) for i in range(300)]
    vectors += [(300 + i, [5.0, 5.0, 5.0, 5.0]) for i in range(40)]
    vectors += [(400, [9.0, -9.0, 0.0, 0.0]), (401, [0.0] * 4)]
    odd = [(900, None), (902, [1.0, None, 1.0, 1.0]), (903, [1.0, float("nan"), 1.0, 1.0]), (None, [1.0] * 4)]
    # Shorter vectors count as if they ended in zeros.
    short = {400: [9.0, -9.0], 401: []}
    frame = spark.createDataFrame([(i, short.get(i, v)) for i, v in vectors] + odd, "vec_id long, vector array<double>")
    got = {}
    for r in sorted(top_k.top_k(frame.filter("vec_id % 50 = 0"), frame, 7).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {i: sorted(((j, int(np.dot(v, w))) for j, w in vectors if j != i), key=lambda x: (-x[1], x[0]))[:7]
            for i, v in vectors if i % 50 == 0}
    assert got == want
    few = frame.filter("vec_id < 3")
    assert top_k.top_k(few, few, 5).count() == 6 and top_k.top_k(frame.limit(0), frame.limit(0)).collect() == []
