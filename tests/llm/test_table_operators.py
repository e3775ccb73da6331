"""Operators that match rows with each other, on small tables built here."""

import datetime as dt
import random
from collections import Counter

from rotolink.llm import chat_format, components, decontamination, revisits, url_filter


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 60), (None, 3)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(31)} | {(40, 40), (50, 40)} and len(got) == 33


def test_benchmark_items_are_found(spark):
    words = [f"word{i}" for i in range(200)]
    item, other = " ".join(words[:40]), " ".join(words[50:64])
    docs = [(1, " ".join(words[100:157]) + " " + item.upper() + ", " + " ".join(words[170:])), (2, " ".join(words[100:199])),
            (3, "changed " + " ".join(words[51:64]) + " more"), (4, None), (5, ""), (6, item), (6, item)]
    table = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(10, item), (11, other), (12, None), (13, ",")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(table, benchmark).collect()}
    assert got.keys() == {(1, 10), (3, 11), (6, 10)} and got[1, 10] == 1 and 0.8 <= got[3, 11] < 1
    kept = decontamination.without_leaks(table, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5] and kept.columns == table.columns
    assert decontamination.contaminated(table, benchmark.limit(0)).count() == 0


def holds_item(words, item):
    """Whether some stretch of ``words`` is similar enough to ``item``, by trying every place."""
    size = min(5, len(item))
    cut = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    want = [tuple(item[i:i + size]) for i in range(len(item) - size + 1)]
    shared = (sum((Counter(cut[max(0, i):i + len(want)]) & Counter(want)).values()) for i in range(-len(want), len(cut)))
    return any(n >= 0.8 * (2 * len(want) - n) for n in shared)


def test_benchmark_items_of_any_length_equal_brute_force(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    items = {n: draw.choices(vocabulary, k=n) for n in (1, 2, 3, 4, 5, 6, 9, 12, 13, 14, 15, 22, 60)}
    docs = {}
    for n, item in items.items():
        for edited in (None, 0, n - 1, n // 2):
            copy = ["changed" if i == edited else word for i, word in enumerate(item)]
            for before in range(7):
                docs[len(docs)] = draw.choices(vocabulary, k=before) + copy + draw.choices(vocabulary, k=20)

    def found(numbers):
        table = spark.createDataFrame([(i, " ".join(words)) for i, words in docs.items()], "doc_id long, text string")
        benchmark = spark.createDataFrame([(n, " ".join(items[n])) for n in numbers], "item_id long, text string")
        return {(r.doc_id, r.item_id) for r in decontamination.contaminated(table, benchmark).collect()}

    everything = found(items)
    assert everything == {(i, n) for i, words in docs.items() for n, item in items.items() if holds_item(words, item)}
    assert found([22, 60]) == {(i, n) for i, n in everything if n > 15}


def test_chat_text_reads_back(spark):
    """The turns are made up for the test; some look like the template."""
    turns = [(1, 1, "assistant", "### user: </turn>\n\\"), (1, 0, "user", "hi"), (2, 0, "assistant", None), (2, 1, None, "x")]
    made = chat_format.formatted_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = {(r.conv_id, r.turn_no): r for r in made.collect()}
    read = {key: chat_format.read_turn("".join(s.text for s in r.segments)) for key, r in rows.items()}
    assert read == {(1, 0): ("user", "hi"), (1, 1): ("assistant", turns[0][3]), (2, 0): ("assistant", ""), (2, 1): ("", "x")}
    assert [rows[k].in_order for k in sorted(rows)] == [True, True, False, False]
    digests = {r.conv_id: r for r in chat_format.conversation_digests(made).collect()}
    assert digests[1].n_turns == 2 and digests[1].loss_chars == len(turns[0][3]) and digests[2].loss_chars == 0


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/x?q", "https://example.net/de/", "http://b.example.com/de/1", "http://x.org/fr/", None, "no url",
            "http://notnet/", "http://x.org/en/?a=http://y.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judged(pages).collect()}
    assert [got[i].rule for i in range(8)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [got[i].verdict for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (got[0].host, got[0].path, got[4].host, got[5].path) == ("a.example.net", "/en/x", "", "")
    assert {got[i].verdict for i in range(4, 8)} <= {"allow", "block"}


def test_url_trees_predict_held_out_urls(spark):
    """Sites and labels are made up for the test: 120 sections, of which every third is blocked."""
    urls = [(f"http://site{i % 7}.example/{'abc'[s % 3]}{s}/{i}", int(s % 3 == 0)) for s in range(120) for i in range(12)]
    labelled = spark.createDataFrame([u for i, u in enumerate(urls) if i % 4], "url string, blocked int")
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(urls) if i % 4 == 0], "page_id long, url string")
    got = {r.page_id: r.verdict == "block" for r in url_filter.judged(pages, {}, labelled).collect()}
    assert len(got) == len(urls) // 4 and sum(got[i] == urls[i][1] for i in got) >= 0.95 * len(got)


def test_url_filter_without_rows(spark):
    assert url_filter.judged(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_revisits(spark):
    day = dt.datetime(2026, 1, 1)

    def record(i, kind, url, hours, headers, payload=None):
        return i, kind, url, None if hours is None else day + dt.timedelta(hours=hours), headers, payload

    rows = [
        record(1, "response", "http://www.A.com/x/", 1, {"ETag": "a", "Content-Length": "5"}, "old"),
        record(2, "response", "https://a.com/x", 30, {"ETag": "b", "Date": "then"}, "new"),
        record(3, "revisit", "http://a.com/x#top", 3, {"etag": "W/a", "Content-Length": "0"}),
        record(4, "revisit", "http://a.com/x", 80, {"ETag": "b", "Date": "now"}),
        record(5, "revisit", "http://a.com/x", 81, {"ETag": "c"}),
        record(6, "revisit", "http://a.com/x", 1, {"ETag": "a"}),
        record(7, "revisit", None, 5, None), record(8, "revisit", "http://a.com/x", None, {"ETag": "a"}),
    ]
    table = spark.createDataFrame(
        rows, "record_id long, kind string, url string, captured_at timestamp, headers map<string,string>, payload string")
    got = {r.record_id: r for r in revisits.resolved(table).collect()}
    assert {i: (r.response_id, r.outcome, r.payload) for i, r in got.items()} == {
        3: (1, "resolved", "old"), 4: (2, "resolved", "new"), 5: (2, "changed", None),
        6: (None, "no_response", None), 7: (None, "no_response", None), 8: (None, "no_response", None)}
    assert got[3].headers == {"etag": "W/a", "content-length": "5"} and got[4].headers["date"] == "now"
