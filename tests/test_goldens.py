"""Small hand-built cases, one per rule of the pipelines.

Every input below is made up for the test: short keys, words and JSON
payloads that mimic what the producers send.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from logdata import at, keyed, write_log
from tidewell.plans import balances, colours, enrichment, greetings, letters, orders, text, words


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tidewell-golden-")


def greeting(msg, ts="2026-03-02T08:00:00.000001"):
    return json.dumps({"message": msg, "timeStamp": ts})


def test_greeting_cleanup_cases(spark, folder):
    rows = [("greetings", 0, 0, at(0), "ebb", greeting("Tide is out!")),
            ("greetings", 0, 1, at(1), "gap", greeting("Mind the gap!")),
            ("greetings", 0, 2, at(2), "ebb", greeting("Transient Error")),
            ("greetings", 0, 3, at(3), None, greeting("¡Qué marea más alta!")),
            ("greetings", 0, 4, at(4), "ebb", greeting("transient error")),
            ("greetings", 0, 5, at(5), "road", greeting("straße")),
            ("greetings", 0, 5, at(5), "road", greeting("straße")),
            ("greetings_spanish", 0, 0, at(6), "mar", "{bad"),
            ("greetings_spanish", 0, 1, at(7), "mar", None)]
    spark.createDataFrame(rows, "topic string, log_partition int, log_offset bigint, log_ts timestamp, "
                          "rec_key string, payload string").write.parquet(f"{folder}/greeting_log.parquet")
    cleaned = {(r["log_offset"], r["message"]) for r in greetings.message_cleanup(spark, folder).collect()}
    assert cleaned == {(0, "TIDE IS OUT!"), (1, "MIND THE GAP!"), (4, "TRANSIENT ERROR"), (5, "STRASSE")}
    upper = {(r["log_offset"], r["rec_key"], r["message"]) for r in greetings.message_uppercase(spark, folder).collect()}
    assert (3, None, "¡QUÉ MAREA MÁS ALTA!") in upper and (2, "ebb", "TRANSIENT ERROR") in upper
    budget = {r["topic"]: (r["rejected"], r["over_budget"])
              for r in greetings.greeting_reject_budget(spark, folder, max_errors=0).collect()}
    assert budget == {"greetings": (0, False), "greetings_spanish": (1, True)}
    with pytest.raises(greetings.RejectBudgetExceeded, match="greetings_spanish"):
        greetings.enforce_reject_budget(greetings.greeting_reject_budget(spark, folder, max_errors=0))
    chars = [r["ch"] for r in greetings.message_characters(spark, folder).where("log_offset = 5")
             .orderBy("position").collect()]
    assert chars == ["S", "T", "R", "A", "SS", "E"]


def order(oid, loc, amount, otype, when="2026-03-02T08:55:27"):
    return json.dumps({"orderId": oid, "locationId": loc, "finalAmount": amount, "orderType": otype,
                       "orderLineItems": [{"item": "Bread", "count": 1, "amount": amount}],
                       "orderedDateTime": when})


def test_order_counts_and_revenue(spark, folder):
    payloads = [order(31, "north", 3.25, "RESTAURANT"), order(32, "north", 4.5, "RESTAURANT"),
                order(33, "north", 0.75, "GENERAL"), order(31, "north", 3.25, "RESTAURANT"),
                order(34, "quay", 120, "GENERAL"), order(7, "quay", 1.005, "GENERAL"), order(8, "quay", 1, "general"),
                '{"orderId": 9', "", None]
    write_log(spark, folder, "order_log", keyed([(None, p) for p in payloads]))
    rev = {(r["location_id"], r["order_type"]): (r["order_count"], r["revenue"])
           for r in orders.order_revenue_by_store(spark, folder).collect()}
    assert rev == {("north", "RESTAURANT"): (3, Decimal("11.00")), ("north", "GENERAL"): (1, Decimal("0.75")),
                   ("quay", "GENERAL"): (1, Decimal("120.00"))}
    reasons = sorted(r["reason"] for r in orders.order_rejects(spark, folder).collect())
    assert reasons == ["empty_payload", "invalid_field", "invalid_field", "malformed_json", "null_payload"]


def test_order_dates_and_event_time(spark, folder):
    base = {"orderId": 1, "locationId": "s", "finalAmount": 27, "orderType": "GENERAL", "orderLineItems": []}
    dates = [("orderedDateTime", "2022-12-05T08:55:27"), ("localDateTime", [2022, 12, 5, 8, 55, 27, 123456789]),
             ("orderedDateTime", None), ("orderedDateTime", "2022-12-05 08:55:27"),
             ("orderedDateTime", [2022, 13, 5, 8, 55])]
    payloads = [json.dumps({**base, k: d}) for k, d in dates]
    write_log(spark, folder, "order_log", keyed([(None, p) for p in payloads]))
    decoded = {r["log_offset"]: r["ordered_local"] for r in orders.order_decode(spark, folder).collect()}
    assert decoded == {0: dt.datetime(2022, 12, 5, 8, 55, 27), 1: dt.datetime(2022, 12, 5, 8, 55, 27, 123456),
                       2: None}
    timed = {r["log_offset"]: (r["event_ts"], r["from_fallback"])
             for r in orders.order_event_time(spark, folder).collect()}
    assert timed[0] == (dt.datetime(2022, 12, 5, 15, 55, 27), False)
    assert timed[1] == (dt.datetime(2022, 12, 5, 15, 55, 27, 123000), False)
    assert timed[2] == (dt.datetime(2022, 12, 5, 15, 55, 27, 123000), True)


def test_late_orders_are_dropped_per_partition_clock(spark, folder):
    # Event times at 1, 20, 21, 2, 16 and 99 seconds past a 15 s boundary.
    def local(sec):
        return (dt.datetime(2026, 3, 2, 0, 0, 0) + dt.timedelta(seconds=sec - 7 * 3600)).isoformat()
    payloads = [order(i, "s1", 1, "GENERAL", local(s)) for i, s in enumerate([1, 20, 21, 2, 16, 99])]
    write_log(spark, folder, "order_log", keyed([(None, p) for p in payloads]))
    late = [r["log_offset"] for r in orders.order_late_records(spark, folder).collect()]
    assert late == [3]
    day = dt.datetime(2026, 3, 2)
    windows = {(r["window_start"] - day).total_seconds(): r["order_count"]
               for r in orders.order_window_revenue(spark, folder).collect()}
    assert windows == {0: 1, 15: 3, 90: 1}
    closed = {(r["window_start"] - day).total_seconds() for r in orders.order_window_counts(spark, folder).collect()}
    assert closed == {0, 15}


def test_keyed_word_aggregates(spark, folder):
    rows = [("r", "River"), ("m", "Moss"), ("r", None), ("r", "Reed"), ("m", "Moss"), ("m", "mist"), ("t", "Tern"),
            ("q", "Quartz"), ("q", None)]
    write_log(spark, folder, "word_log", keyed(rows))
    reduced = {r["rec_key"]: r["reduced"] for r in words.word_reduce_concat(spark, folder).collect()}
    assert reduced == {"r": "RIVER-REED", "m": "MOSS-MOSS-MIST", "t": "Tern", "q": "Quartz"}
    counts = {r["rec_key"]: r["record_count"] for r in words.word_key_counts(spark, folder).collect()}
    assert counts == {"r": 2, "m": 3, "t": 1, "q": 1}
    sets = {r["rec_key"]: (r["word_count"], r["record_count"]) for r in words.word_distinct_sets(spark, folder).collect()}
    assert sets["m"] == (2, 3)
    current = {r["rec_key"]: r["word"] for r in words.current_words(spark, folder).collect()}
    assert current == {"r": "REED", "m": "MIST", "t": "TERN"}


def test_only_one_whole_object_decodes(spark, folder):
    good = order(1, "quay", 2.5, "GENERAL")
    bad = [good + good, good + " oops }", good + ",{}", f"[{good}]", good + ',"~end~"',
           good.replace('"finalAmount": 2.5', '"finalAmount": 19.990000000000002'),
           good.replace('"finalAmount": 2.5', '"finalAmount": 10.000000001'),
           good.replace('"finalAmount": 2.5', '"finalAmount": 10.000000000000000000000000001'), order(1, "quay", 2, "GENERAL", "2026-03-02T08:55:27\n")]
    write_log(spark, folder, "order_log", keyed([(None, p) for p in [f" \n{good}\t", *bad]]))
    assert [r["log_offset"] for r in orders.order_decode(spark, folder).collect()] == [0]
    assert orders.order_rejects(spark, folder).count() == len(bad)


def test_item_amounts_and_late_years_are_exact(spark, folder):
    payload = order(1, "quay", 2, "GENERAL", "9998-12-30T08:55:27.123456").replace('"amount": 2', '"amount": 0.123456789012')
    write_log(spark, folder, "order_log", keyed([(None, payload)]))
    assert '"amount":0.123456789012' in orders.order_normalize_json(spark, folder).first()["json"]
    millis = orders.order_event_time(spark, folder).selectExpr("unix_millis(event_ts) % 1000 as ms").first()["ms"]
    assert millis == 123


def test_utf16_length_filter(spark, folder):
    # A pair of emoji is four UTF-16 units and is kept; one emoji is two and is not.
    write_log(spark, folder, "word_log", keyed([("K", "😀😀"), ("L", "😀"), ("M", "ß")]))
    assert {r["rec_key"]: r["word"] for r in words.current_words(spark, folder).collect()} == {"K": "😀😀"}


def test_time_windows(spark, folder):
    write_log(spark, folder, "word_log", keyed([("K", f"w{i}") for i in range(10)]))
    tumbling = {r["window_start"].second: r["record_count"] for r in words.word_tumbling_counts(spark, folder).collect()}
    assert tumbling == {0: 5, 5: 5}
    final = {r["window_start"].second for r in words.word_tumbling_final(spark, folder).collect()}
    assert final == {0}
    hopping = {(r["window_start"] - at(0).replace(tzinfo=None)).total_seconds(): r["record_count"]
               for r in words.word_hopping_counts(spark, folder).collect()}
    assert hopping == {-3: 2, 0: 5, 3: 5, 6: 4, 9: 1}
    sliding = sorted(((r["window_end"] - at(0).replace(tzinfo=None)).total_seconds(), r["record_count"])
                     for r in words.word_sliding_counts(spark, folder).collect())
    ends = [e for e, _ in sliding]
    assert len(sliding) == 19
    assert [n for e, n in sliding if e == int(e)] == [1, 2, 3, 4, 5, 6, 6, 6, 6, 6]
    assert [n for e, n in sliding if e != int(e)] == [5, 5, 5, 5, 5, 4, 3, 2, 1]
    assert ends[-1] == 13.001


def test_enrichment_scenarios(spark, folder):
    # seq: 1 u1=v1, 2 u1 buys p1, 3 u2 buys p2, 4 u1=v2, 5 u1 buys p3, 6 u3 buys p4,
    # 7 u3=v3, 8 u3 buys p5, 9 u3 deleted, 10 u4=v4, 11 u4 deleted, 12 u4 buys p6.
    users = [(0, 1, at(1), "u1", "v1"), (0, 4, at(4), "u1", "v2"), (0, 7, at(7), "u3", "v3"),
             (0, 9, at(9), "u3", None), (0, 10, at(10), "u4", "v4"), (0, 11, at(11), "u4", None)]
    buys = [(0, 2, at(2), "u1", "p1"), (0, 3, at(3), "u2", "p2"), (0, 5, at(5), "u1", "p3"),
            (0, 6, at(6), "u3", "p4"), (0, 8, at(8), "u3", "p5"), (0, 12, at(12), "u4", "p6")]
    write_log(spark, folder, "user_log", users)
    write_log(spark, folder, "purchase_log", buys)
    asof = {r["purchase"]: r["user_info"] for r in enrichment.purchase_enrichment(spark, folder).collect()}
    assert asof == {"p1": "v1", "p2": None, "p3": "v2", "p4": None, "p5": "v3", "p6": None}
    assert len(enrichment.purchase_user_asof_inner(spark, folder).collect()) == 3
    snap = {r["purchase"]: r["enriched"] for r in enrichment.purchase_snapshot_left(spark, folder).collect()}
    assert snap["p1"] == "Purchase :p1UserInfo : [v2]" and snap["p2"] == "Purchase :p2UserInfo : null"
    assert len(enrichment.purchase_snapshot_inner(spark, folder).collect()) == 2


def test_interval_join_bounds(spark, folder):
    write_log(spark, folder, "abbreviation_log", [(0, 0, at(10), "X", "x"), (0, 1, at(10), "Y", "y"),
                                                  (0, 2, at(10), "Z", "z")])
    write_log(spark, folder, "description_log", [(0, 0, at(15), "X", "X is"), (0, 1, at(16), "Y", "Y is")])
    rows = {(r["rec_key"], r["abbreviation"], r["description"])
            for r in letters.abbreviation_description_interval_join(spark, folder).collect()}
    assert rows == {("X", "x", "X is"), ("Y", "y", None), ("Y", None, "Y is"), ("Z", "z", None)}


def test_a_line_feed_is_more_than_commas(spark, folder):
    write_log(spark, folder, "colour_lines", keyed([(None, ",,"), (None, ",,\n")]))
    assert [(r["log_offset"], r["valid"]) for r in colours.colour_line_parse(spark, folder).collect()] == [(1, False)]


def test_cleaned_feed_is_published_within_budget(spark, folder):
    rows = [("greetings", 0, 0, at(0), "ebb", greeting("Tide is out!")), ("greetings", 0, 1, at(1), "gap", "{bad")]
    spark.createDataFrame(rows, "topic string, log_partition int, log_offset bigint, log_ts timestamp, "
                          "rec_key string, payload string").write.parquet(f"{folder}/greeting_log.parquet")
    with pytest.raises(greetings.RejectBudgetExceeded):
        greetings.write_cleaned_feed(spark, folder, f"{folder}/strict", max_errors=0)
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/strict/rejects").select("payload", "reason").collect()] == [("{bad", "malformed_json")]
    assert not os.path.exists(f"{folder}/strict/feed")
    greetings.write_cleaned_feed(spark, folder, f"{folder}/out")
    feed = spark.read.parquet(f"{folder}/out/feed").collect()
    assert [(r["key"], json.loads(r["value"])["message"]) for r in feed] == [("ebb", "TIDE IS OUT!")]


def test_favourite_colours_keep_zero(spark, folder):
    lines = ["U1,Blue", "u2,green", "u1,red", "u2,yellow", "u3", "u4,", "u5, red", "u6,red,x", ",,"]
    write_log(spark, folder, "colour_lines", keyed([(None, v) for v in lines]))
    counts = {r["colour"]: r["user_count"] for r in colours.favourite_colour_count(spark, folder).collect()}
    assert counts == {"red": 2, "green": 1, "blue": 0}


def test_word_count_tokens(spark, folder):
    write_log(spark, folder, "text_lines", keyed([(None, v) for v in ["A b!", "!a", "!!", "días", None]]))
    counts = {r["word"]: r["count"] for r in text.word_count(spark, folder).collect()}
    assert counts == {"a": 2, "b": 1, "d": 1, "as": 1, "": 1}


def test_balances_running(spark, folder):
    txns = [json.dumps({"name": "acc", "amount": a, "time": t}) for a, t in
            [(10, "2026-03-02T00:00:02Z"), (5, "2026-03-02T00:00:01.000Z"), (-3, "2026-03-02T00:00:03.5Z")]]
    txns.append(json.dumps({"name": "acc", "amount": 1, "time": "2026-03-02 10:11:12"}))
    write_log(spark, folder, "txn_log", keyed([("acc", p) for p in txns]))
    rows = [(r["txn_count"], r["balance"], r["balance_json"])
            for r in balances.balance_updates(spark, folder).orderBy("log_offset").collect()]
    assert rows == [(1, 10, '{"Count":1,"Balance":10,"Date":"2026-03-02T00:00:02Z"}'),
                    (2, 15, '{"Count":2,"Balance":15,"Date":"2026-03-02T00:00:02Z"}'),
                    (3, 12, '{"Count":3,"Balance":12,"Date":"2026-03-02T00:00:03.500Z"}')]
