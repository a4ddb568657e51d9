"""Hand-worked edge cases for the operators and cleaning expressions (rows built here)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from listing_lake.functions import clean, codes, text
from listing_lake.functions.timefmt import epoch_to_wall
from listing_lake.operators.keyed import first_per_key, insert_if_absent, upsert_replace, update_by_key
from listing_lake.operators.reposts import fold_keep
from listing_lake.operators.seeds import stale
from listing_lake.sources import captures, html
from listing_lake.sources.captures import validate_captures
from listing_lake.sources.payloads import is_json_object, repair_near_json
from listing_lake.tables import CAPTURES_SCHEMA


def _one(spark, col, schema="x string", value=None):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(col.alias("out")).collect()[0]["out"]


def _fold(spark, times, gap, strict=True):
    df = spark.createDataFrame([("k", i, t) for i, t in enumerate(times)], "key string, o int, t bigint")
    kept, _ = fold_keep(df, ["key"], ["o"], "t", None, "t_state", gap, strict=strict)
    return sorted(r["t"] for r in kept.collect())


def test_repost_fold_cases(spark):
    assert _fold(spark, [0, 36000, 36001], 36000) == [0, 36001]
    assert _fold(spark, [20 * 3600, 0, 31 * 3600], 36000) == [20 * 3600, 31 * 3600]
    assert _fold(spark, [0, 199 * 3600, 200 * 3600], 200 * 3600, strict=False) == [0, 200 * 3600]


def test_fold_starts_from_prior_state(spark):
    df = spark.createDataFrame([("k", 0, 1000), ("k", 1, 50000), ("n", 0, 5)], "key string, o int, t bigint")
    prior = spark.createDataFrame([("k", 900), ("k", 10)], "key string, t_state bigint")
    kept, state = fold_keep(df, ["key"], ["o"], "t", prior, "t_state", 36000)
    assert sorted((r["key"], r["t"]) for r in kept.collect()) == [("k", 50000), ("n", 5)]
    assert sorted((r["key"], r["t_state"]) for r in state.collect()) == [("k", 50000), ("n", 5)]


def test_stale_seed_tiers(spark):
    as_of = dt.datetime(2015, 7, 15, 12, 0, 0)
    rows = [("a", 4, 0, 13, as_of - dt.timedelta(minutes=2)), ("b", 4, 0, 14, as_of - dt.timedelta(minutes=5)),
            ("c", 4, 0, 64, as_of - dt.timedelta(minutes=30)), ("d", 4, 0, 1, None)]
    df = spark.createDataFrame(rows, "seed_id string, site_id int, group_index int, priority int, "
                                     "last_time timestamp_ntz")
    assert sorted(r["seed_id"] for r in stale(df, "2015-07-15 12:00:00").collect()) == ["a", "c"]


def test_keyed_writes(spark):
    stored = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(1, "b", 0), (2, "c", 1), (2, "d", 2)], "k int, v string, o int")
    ins = insert_if_absent(stored, batch, ["k"], ["o"]).select("k", "v").collect()
    assert sorted(tuple(r) for r in ins) == [(2, "c")]
    rep = upsert_replace(stored, batch, ["k"], ["o"]).select("k", "v").collect()
    assert sorted(tuple(r) for r in rep) == [(1, "b"), (2, "d")]
    upd = update_by_key(stored, spark.createDataFrame([(1, "z"), (3, "q")], "k int, v string"), ["k"], ["v"])
    assert sorted(tuple(r) for r in upd.collect()) == [(1, "z")]


def test_first_company_spelling(spark):
    df = spark.createDataFrame([("Acme", 1), ("ACME", 2)], "name string, o int").withColumn("key", F.lower("name"))
    assert first_per_key(df, ["key"], ["o"]).collect()[0]["name"] == "Acme"


def test_near_json_repair(spark):
    assert _one(spark, repair_near_json(F.col("x")), value="({'code':0})") == '{"code":0}'
    assert _one(spark, repair_near_json(F.col("x")), value='{"a":[{"b":1},]}') == '{"a":[{"b":1}]}'
    assert _one(spark, is_json_object(repair_near_json(F.col("x"))), value="success({'Rows':[]})") is True


def test_empty_and_bad_bodies_are_rejected(spark):
    # Made-up capture rows: an empty body, an empty list and a broken object.
    rows = [(i, "zhaopin", "detail", 1, None, 0, "1", "u", 200, dt.datetime(2015, 7, 1), None, body, None)
            for i, body in enumerate([b"", b"[]", b"{bad"])]
    df = spark.createDataFrame(rows, CAPTURES_SCHEMA)
    assert sorted(r["reason"] for r in validate_captures(df).collect()) == ["empty", "empty", "malformed"]


def test_gbk_strict_decoding(spark):
    good = "图书".encode("gbk")
    rows = [(1, "jingdong", "review_list", 1, None, 0, "1", "u", 200, dt.datetime(2015, 7, 1), "GBK",
             b"cb(" + good + b")", None),
            (2, "jingdong", "review_list", 1, None, 0, "1", "u", 200, dt.datetime(2015, 7, 1), "GBK",
             b"cb({\"a\":\"\x81\"})", None)]
    out = {r["seq"]: r for r in validate_captures(spark.createDataFrame(rows, CAPTURES_SCHEMA)).collect()}
    assert out[1]["text"] == "cb(图书)"
    assert out[2]["reason"] == "charset"


def test_company_name_cleaning(spark):
    assert _one(spark, text.clean_company_name(F.col("x")), value="甲 乙（北京）?") == "甲乙(北京)"


def test_description_unwrap(spark):
    assert _one(spark, clean.unwrap_description(F.col("x")),
                value='<div class="p-description">Well paid</div>') == "Well paid"


def test_title_count_split(spark):
    df = spark.createDataFrame([("销售（华南）（3人）",), ("销售",)], "x string")
    t, n = clean.split_title_count(F.col("x"))
    assert [tuple(r) for r in df.select(t, n).collect()] == [("销售（华南）", "3人"), ("销售", "不限")]


def test_timestamps(spark):
    df = spark.createDataFrame([("2015-07-01T08:30:00.123Z",), ("1st Jul 2015",), ("05 Jul 15",)], "x string")
    got = [r[0] for r in df.select(clean.any_timestamp(F.col("x"))).collect()]
    assert got == [dt.datetime(2015, 7, 1, 8, 30), dt.datetime(2015, 7, 1), dt.datetime(2015, 7, 5)]


def test_announce_dates(spark):
    df = spark.createDataFrame([("2015.07.15",), ("2015.05.25",), ("soon",)], "x string")
    ts, _ = clean.announce_date(F.col("x"), "2015-07-15 12:00:00")
    got = [r[0] for r in df.select(ts).collect()]
    assert got == [dt.datetime(2015, 7, 15, 12), dt.datetime(2015, 5, 25), dt.datetime(2015, 7, 15, 12)]


def test_price_discount(spark):
    df = spark.createDataFrame([(75, 100), (29, 100), (5, 0)], "s int, o int")
    got = [r[0] for r in df.select(clean.price_discount(F.col("s"), F.col("o"))).collect()]
    assert got == [Decimal("7.5"), Decimal("2.9"), None]


def test_employment_and_scores(spark):
    df = spark.createDataFrame([("Permanent, Full Time",), ("Contract-to-Perm",), ("Other",)], "x string")
    assert [r[0] for r in df.select(codes.employment_type(F.col("x"))).collect()] == [1, 8, 1]
    assert _one(spark, codes.review_score(F.col("x")), value="很满意") == 5
    assert _one(spark, codes.review_score(F.col("x")), value="好") == 3


def test_elements_reach_their_own_closing_tag(spark):
    # Made up for the test.
    page = ("<body><div id='x' class='ad'>a<div>b<DIV>c</DIV></div>d</div ><div class='ad'>e &#20803;&#x5143; &amp;lt;"
            "</div><div class='other'><div class='ad'>f</div></div><div class='ad'>open</body>")
    h = F.col("h")
    r = spark.createDataFrame([(page,), (None,)], "h string").select(
        html.inner_of(h, "div", "ad"), F.transform(html.elements(h, "div", "ad"), html.strip_tags),
        html.text_by_id(h, "div", "x"), html.unescape_basic(html.elements(h, "div", "ad")[1])).collect()
    assert r[0][0] == "a<div>b<DIV>c</DIV></div>d"
    assert r[0][1] == ["abcd", "e &#20803;&#x5143; &amp;lt;", "f"]
    assert r[0][2] == "abcd"
    assert r[0][3] == "<div class='ad'>e 元元 &lt;</div>"
    assert tuple(r[1]) == (None,) * 4


def test_only_one_whole_document_is_well_formed(spark):
    # Made up for the test.
    texts = ['{"a":1}', '[1]', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},{"b":2}', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    ok = F.coalesce(captures.json_is_wellformed(F.col("t")), F.lit(False))
    assert [r[0] for r in rows.orderBy("i").select(ok).collect()] == [True, True] + [False] * 6
    pages = ["<r><a/>x</r>", "<?xml version='1.0'?><r a='1'>x</r> ", "<r>x</r> y", "<r>x</r><s/>"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(pages)], "i int, t string")
    ok = captures.xml_is_wellformed(F.col("t"))
    assert [r[0] for r in rows.orderBy("i").select(ok).collect()] == [True, True, False, False]


def test_contacts_links_and_ids(spark):
    df = spark.createDataFrame([("010-1234", "138", "a@x.com; b@x.com", "1<br/>2", "/job/1", "gso123.html")],
                               "land string, mob string, mail string, ph string, path string, url string")
    r = df.select(clean.join_phones(F.col("land"), F.col("mob")), clean.first_email(F.col("mail")),
                  clean.phones_with_bars(F.col("ph")), clean.absolute_url("http://a.example.com", F.col("path")),
                  clean.id_from(F.col("url"), r"(gso\d+)")).collect()[0]
    assert tuple(r) == ("010-1234,138", "a@x.com", "1|2", "http://a.example.com/job/1", "gso123")


def test_epoch_wall_clock(spark):
    assert _one(spark, epoch_to_wall(F.col("x")), value="1436932800") == dt.datetime(2015, 7, 15, 12, 0, 0)


def test_reposts_of_one_key_stream_through_the_fold(spark):
    # One key with very many distinct times beside a few with earlier state.
    times = spark.range(300_000).select(F.lit("hot").alias("k"), F.col("id").alias("seq"), (F.col("id") * 7).alias("t"))
    few = spark.createDataFrame([("a", 1, 5), ("a", 2, 11), ("a", 3, 5), (None, 1, 3), ("b", 1, None)], "k string, seq long, t long")
    prior = spark.createDataFrame([("a", 1), ("a", 0), ("c", 9)], "k string, last long")
    kept, state = fold_keep(times.union(few), ["k"], ["seq"], "t", prior, "last", 10)
    assert kept.where("k = 'hot'").count() == 150_000
    assert sorted((r["k"] or "", r["seq"], r["t"]) for r in kept.where("k <> 'hot' or k is null").collect()) == [("", 1, 3)]
    assert {(r["k"], r["last"]) for r in state.collect()} == {("hot", 299_998 * 7), (None, 3), ("a", 1), ("c", 9)}
