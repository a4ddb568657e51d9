"""Operators on training text against plain row-by-row versions; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listing_lake.llm import decontaminate
from listing_lake.llm.byte_pairs import tokenize
from listing_lake.llm.decontaminate import find_leaks, without_leaks
from listing_lake.llm.fingerprints import fingerprint_edits, merkle_trees, paragraph_edits
from listing_lake.llm.jaccard_join import link_near_copies
from listing_lake.llm.license_scan import scan_licenses
from listing_lake.llm.line_dedup import drop_shared_lines
from listing_lake.llm.quality import Resampler
from listing_lake.llm.secret_scan import scan_secrets
from listing_lake.llm.sharding import interleave_shards
from listing_lake.llm.text_arrays import NOT_ALPHANUMERIC, text_slices, word_hashes
from listing_lake.llm.tool_calls import link_tool_calls

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéß好") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    out = [None, "", " \n\t ", "one", "One", "a b c d e", "a  B c d\te", "long " * 30_000]
    for i in range(40):  # edited copies of one text, and copies of those
        copy = list(base)
        for _ in range(i % 5):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        out.append("\n".join(" ".join(copy[j:j + 12]) for j in range(0, 120, 12)))
    out += [" ".join(draw.choice(words) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    out += ["Released under the MIT License.\nsome shared line of text", "SOME shared line of text  ", "x\r\ny <|endoftext|>  z"]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def rows(spark, texts):
    schema = "doc_id long, text string, line string, shard int"  # the last two clash with names that operators use
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], schema).repartition(3).cache()


def test_near_copies(rows, texts):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(rows).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_shared_lines(rows, texts):
    keys = {i: [x.strip(" \t\n\x0b\x0c\r").translate(LOWER) for x in (t or "").split("\n")] for i, t in texts.items()}
    first = {}
    for i in sorted(keys):
        for line in keys[i]:
            first.setdefault(line, i)
    out = drop_shared_lines(rows)
    assert out.columns == [*rows.columns, "n_lines", "n_dropped"]
    for r in out.collect():
        kept = [x for x, k in zip((texts[r.doc_id] or "").split("\n"), keys[r.doc_id], strict=True)
                if len(k) < 10 or first[k] == r.doc_id]
        assert (r.text or "") == "\n".join(kept) and r.n_lines - r.n_dropped == len(kept)


def test_texts_are_dealt_once_to_lose_their_lines(rows):
    plan = drop_shared_lines(rows)._jdf.queryExecution().optimizedPlan().toString()
    structs = re.findall(r"struct\(doc_id, [^)]*\)", plan)
    assert structs and not any(" text#" in s for s in structs)


def test_tokens_round_trip(rows, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(file)
    for r in tokenize(rows, file).collect():
        assert r.ids == own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded == (texts[r.doc_id] or "")


def test_fingerprints(rows, texts):
    ids = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in fingerprint_edits(rows).collect()}
    for place, i in enumerate(ids):
        own, after = texts[i] or "", texts[ids[(place + 1) % len(ids)]] or ""
        edited = own[:len(own) - len(own) // 3] + after[:len(own) // 3]
        assert got[i].n_chars == len(own) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == merkle_trees([own])[0][0] and 0 <= got[i].near_next <= 1
        assert _without(own, got[i].removed_paragraphs) == _without(edited, got[i].added_paragraphs)


def _without(text, numbers):
    return [line for i, line in enumerate(text.split("\n")) if i not in set(numbers)]


def test_edits_are_located():
    def edits(a, b):
        return paragraph_edits(*(merkle_trees([t])[0][0] for t in (a, b)))

    assert edits("a b\nc d\ne f", "a b\nc x\ne f") == ([1], [1])
    assert edits("a\nb\nc", "a\nc") == ([1], []) and edits("a\nc", "a\nb\nc") == ([], [1])
    assert edits("a\nb\nc\nd", "b\nc\nd\na") == ([0], [3])
    assert edits("same", "same") == ([], []) and edits("", "a") == ([0], [0])
    draw = random.Random(4)
    for _ in range(300):
        lines = [draw.choice("abcdefghijkl") * draw.randint(1, 3) for _ in range(draw.randint(1, 40))]
        other = list(lines)
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(other) + 1)
            other[at:at + draw.randint(0, 2)] = [draw.choice("abcxyz") for _ in range(draw.randint(0, 2))]
        removed, added = edits("\n".join(lines), "\n".join(other))
        if other:
            assert _without("\n".join(lines), removed) == _without("\n".join(other), added)
            assert len(removed) <= 8 or len(set(lines)) < len(lines)


def test_fingerprints_tell_white_space_apart():
    texts = ["a b\nc", "a  b\nc", "a\tb\nc", " a b\nc", "a b\n\nc", "a b\nc\n", "a b\nc ", "", " ", "\n"]
    assert len({tree[0] for tree in merkle_trees(texts)}) == len(texts)
    assert [merkle_trees([t])[0][0] for t in texts] == [tree[0] for tree in merkle_trees(texts)]


def test_leaks(spark, rows, texts):
    # Test items: whole passages of two texts and one that nothing holds.
    items = [(1, " ".join(texts[60].split()[:30]) + ". And so it is."), (2, "nothing holds these words. Not one of them."),
             (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaky = rows.union(spark.createDataFrame([(900, "before " * 200 + items[0][1] + " after" * 200, "x", 1)], rows.schema))
    assert [(r.doc_id, r.item_id) for r in find_leaks(leaky, benchmark).collect()] == [(900, 1)]
    assert without_leaks(leaky, benchmark).count() == len(texts)
    assert find_leaks(leaky, benchmark.limit(0)).count() == 0


def test_long_texts_are_searched_in_parts(monkeypatch):
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    items = [(i, " ".join(draw.choice(words) for _ in range(20)) + ". " + " ".join(draw.choice(words) for _ in range(6)) + ".")
             for i in range(300)]
    texts = [" ".join(text if draw.random() < 0.1 else draw.choice(words) for _, text in items) for _ in range(3)] + ["", "one"]
    index, found = decontaminate.ItemIndex(items), []
    for cells in (1, 5_000, 1 << 30):
        monkeypatch.setattr(decontaminate, "REACH_CELLS", cells)
        for _, _, data, offsets in text_slices(pa.array(texts)):
            found.append(sorted(index.leaks(*word_hashes(data, offsets, NOT_ALPHANUMERIC))))
    assert found[0] == found[1] == found[2]
    held = {(row, item) for row, text in enumerate(texts) for item, own in items if own in text}
    assert held and held == {leak[:2] for leak in found[0]}


def test_long_lines_of_two_letters_stay_apart(spark):
    text = "a"  # the Thue-Morse sequence: power sums modulo 2 ** 64 are equal for it and its complement
    while len(text) < 4096:
        text += text.translate(str.maketrans("ab", "ba"))
    other = text.translate(str.maketrans("ab", "ba"))
    rows = spark.createDataFrame([(1, text), (2, other), (3, other)], "doc_id long, text string")
    assert {r.doc_id: r.n_dropped for r in drop_shared_lines(rows).collect()} == {1: 0, 2: 0, 3: 1}
    assert merkle_trees([text])[0][0] != merkle_trees([other])[0][0]


def test_licences(rows):
    found = {r.doc_id: r for r in scan_licenses(rows).collect()}
    named = [r for r in found.values() if r.labels]
    assert len(named) == 1 and (named[0].labels, named[0].n_base, named[0].first_word, named[0].score) == ("mit", 1, 3, 1.0)


def test_all_notices_of_a_file_are_found(spark):
    both = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met. Licensed under CC BY-NC 4.0.")
    rows = [(0, both)] + [(i, "Licensed under CC BY-NC 4.0.") for i in range(1, 50)]
    labels = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert labels == {0: "bsd,cc-by-nc-4.0"} | dict.fromkeys(range(1, 50), "cc-by-nc-4.0")


def test_notices_from_a_table(spark):
    # Made-up notices: two share their words in another order, one has no key phrase, others say nothing.
    notices = spark.createDataFrame([
        ("x", "you may share this work with all your friends", "share this work"),
        ("y", "all your friends may share this work with you", "all your friends may"),
        ("z", "keep it", None), ("z", "keep it", None), ("none", "...", "."), (None, "a", "a"), ("w", None, "a")],
        "label string, text string, phrase string")
    texts = ["So: YOU may share this work, with all our friends", "all your friends may share this work with you",
             "share this work", "keep it", "keep that it", None, "word " * 50_000 + "keep it"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, round(r.score, 2)) for r in scan_licenses(rows, notices=notices).collect()}
    assert got == {0: ("x", 0.89), 1: ("y", 1.0), 2: ("", 0.0), 3: ("z", 1.0), 4: ("", 0.0), 5: ("", 0.0), 6: ("z", 1.0)}
    assert {r.labels for r in scan_licenses(rows, notices=notices.limit(0)).collect()} == {""}


def test_secrets(spark):
    rows = [(1, "x token = 'abcdef12' y"), (2, "secret: token: abcdefgh"), (3, "é AKIA" + "A1" * 8), (4, "0f" * 12), (5, None)]
    got = {r.doc_id: [tuple(s) for s in r.base] for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
           .collect()}
    assert got == {1: [("assign", 2, 19)], 2: [], 3: [("access", 2, 22)], 4: [("hex", 0, 24)], 5: []}


def test_ordinary_strings_raise_the_cut_for_keys(spark):
    # Made-up page paths, a name with many capitals and digits, and a random string that is no real key.
    paths = [(i, f"see archive/pages/the-little-house-{i}-by-the-river now") for i in range(3000)]
    rows = [*paths, (5000, "see ISO-9001-2015-Audit-Plan now"), (5001, "see Zk3vQ9xT1mLw8RbY5cJp2HdN7sGf4KuE now")]
    got = {r.doc_id for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.random}
    assert got == {5001}


def test_random_strings_of_every_alphabet(spark):
    # Keys drawn for the test, none of them real, among made-up ordinary names.
    draw = random.Random(9)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    forms = [(digits + "ABCDEF", 32), (digits + "ABCDEF", 64), (lower + digits, 32), (lower + digits, 64),
             (lower.upper() + digits, 64), (lower + lower.upper() + digits, 18), (lower + lower.upper(), 32)]
    keys = ["".join(draw.choices(alphabet, k=n)) for alphabet, n in forms for _ in range(40)]
    keys += [str(uuid.UUID(int=draw.getrandbits(128), version=4)) for _ in range(40)]
    names = ["INTERNATIONAL", "getElementsByTagName", "20150715123000", "the-quick-brown-fox-2015", "MAX_BUFFER_SIZE",
             "responsibilities", "docs/guide/install-linux", "2015-07-15"]
    rows = [(i, f"see {key} now") for i, key in enumerate(keys)] + [(1000 + i, " ".join(names)) for i in range(200)]
    got = {r.doc_id for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.random}
    assert max(got) < 1000
    for low in range(0, len(keys), 40):
        assert len(got & set(range(low, low + 40))) >= 36, keys[low]


def test_shards_hold_the_mixture(spark):
    rows = spark.range(1200).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "a").alias("source"))
    out = interleave_shards(rows, "doc_id", "source", 7).collect()
    for shard in range(7):
        own = [r for r in out if r.shard == shard]
        assert len(own) in (171, 172) and sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.source == "a" for r in own) - len(own) * 2 / 3) <= 2


def test_good_text_is_chosen(spark):
    draw = random.Random(1)
    good = ["the", "of", "and", "house", "river", "stone", "light", "when", "they", "went"]
    rows = [(i, " ".join(draw.choice(good) + ("" if i % 4 else "&&&") for _ in range(80)), int(i % 4 > 0))
            for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    resampler = Resampler(table.drop("quality"), table.where("doc_id < 400").select("doc_id", "quality"))
    held_out = table.where("doc_id >= 400")
    kept = {r.doc_id for r in resampler.chosen(held_out).collect()}
    assert kept == {i for i, _, q in rows if q and i >= 400}


def test_tool_calls(spark):
    calls = spark.createDataFrame([
        (1, "a", 1, "add", '{"y":2,"x":1.0}', None), (1, "b", 3, "add", '{"x":"1"}', "a"), (1, "c", 5, "add", "[", "b"),
        (1, "c", 7, "add", "{}", "b"), (2, "a", 1, "none", "{}", "b"), (2, "b", 2, "add", None, "a")],
        "conv_id long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", 2, "3"), (3, "z", 1, None)],
                                    "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("add", '{"properties":{"x":{"type":"number"},"y":{"type":"integer"}},'
                                             '"required":["x","y"]}')], "name string, schema string")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert len(got) == 5 + 1
    first = got[1, "a"]
    assert (first.status, first.step, first.errors) == ("linked", 0, [])
    assert first.message == '{"arguments":"{\\"x\\":1,\\"y\\":2}","id":"a","name":"add","result":"3"}'
    assert got[1, "b"].errors == ["missing y", "type x"] and got[1, "b"].step == 1
    assert got[1, "c"].errors == ["arguments are not a JSON object"] and got[1, "c"].step == 2
    assert got[2, "a"].errors == ["unknown tool", "cycle"] and got[2, "a"].step is None
    assert got[3, "z"].status == "orphan"


def test_arguments_are_checked_as_schemas_say(spark):
    schema = ('{"properties":{"n":{"type":["integer","null"]},"unit":{"enum":["km",1]},"free":{}},"required":["n"]%s}')
    schemas = spark.createDataFrame([("open", schema % ""), ("closed", schema % ',"additionalProperties":false'),
                                     ("deep", schema % ',"additionalProperties":{"type":"string"}'), ("bare", "{}")],
                                    "name string, schema string")
    cases = [("open", '{"n":1,"more":2}', []), ("closed", '{"n":1,"more":2}', ["unknown more"]),
             ("deep", '{"n":null,"more":2}', ["type more"]), ("open", '{"n":"1"}', ["type n"]), ("open", '{"n":1,"unit":"km"}', []),
             ("open", '{"n":1,"unit":1,"free":[1]}', []), ("open", '{"n":1,"unit":"1"}', ["value unit"]),
             ("bare", '{"a":1}', []), ("open", '{"unit":"' + "m" * 200_000 + '"}', ["missing n", "value unit"])]
    calls = spark.createDataFrame([(1, str(i), i, name, given, None) for i, (name, given, _) in enumerate(cases)],
                                  "conv_id long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    got = {int(r.call_id): r.errors for r in link_tool_calls(calls, results, schemas).collect()}
    assert got == {i: errors for i, (_, _, errors) in enumerate(cases)}


def test_nested_arguments_are_checked(spark):
    schema = ('{"properties":{"filter":{"type":"object","required":["tags"],"additionalProperties":false,"properties":{'
              '"tags":{"type":"array","maxItems":3,"items":{"type":"string","minLength":2}}}},'
              '"page":{"type":"integer","minimum":1,"maximum":9}}}')
    cases = [('{"filter":{"tags":["ab","cd"]},"page":9}', []), ('{"filter":{}}', ["missing filter.tags"]),
             ('{"filter":{"tags":["ab",1,"c"],"x":null}}', ["range filter.tags[2]", "type filter.tags[1]", "unknown filter.x"]),
             ('{"filter":{"tags":["ab","ab","ab","ab"]},"page":0}', ["range filter.tags", "range page"]),
             ('{"filter":[],"page":"5"}', ["type filter", "type page"]), ("[]", ["arguments are not a JSON object"])]
    calls = spark.createDataFrame([(1, str(i), i, "find", given, None) for i, (given, _) in enumerate(cases)],
                                  "conv_id long, call_id string, turn long, name string, arguments string, after string")
    got = link_tool_calls(calls, spark.createDataFrame([], "conv_id long, call_id string, turn long, content string"),
                          spark.createDataFrame([("find", schema)], "name string, schema string")).collect()
    assert {int(r.call_id): r.errors for r in got} == {i: errors for i, (_, errors) in enumerate(cases)}


def test_calls_wait_for_all_that_they_need(spark):
    draw = random.Random(3)
    needs = {i: sorted({draw.randrange(max(0, i - 4), i) for _ in range(draw.choice([1, 1, 1, 2]))}) if i else []
             for i in range(60)}
    needs |= {60: [61], 61: [60], 62: [61, 3], 63: [63], 64: [99]}  # cycles, a call behind one, and an unknown call
    calls = spark.createDataFrame([(c, str(i), i, "none", "{}", [*map(str, up), None]) for i, up in needs.items()
                                   for c in (1, 2)], "conv_id long, call_id string, turn long, name string, "
                                                     "arguments string, after array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([], "name string, schema string")
    assert link_tool_calls(calls.limit(0), results, schemas).count() == 0
    got = link_tool_calls(calls, results, schemas).collect()
    steps = {64: 0} | dict.fromkeys((60, 61, 62, 63))
    for i in range(60):
        steps[i] = max((steps[up] + 1 for up in needs[i]), default=0)
    assert {(r.conv_id, int(r.call_id)): r.step for r in got} == {(c, i): s for i, s in steps.items() for c in (1, 2)}


def test_empty_tables(spark, rows):
    none = rows.limit(0)
    assert link_near_copies(none).count() == drop_shared_lines(none).count() == fingerprint_edits(none).count() == 0
    assert scan_secrets(none).count() == scan_licenses(none).count() == 0
    assert interleave_shards(none, "doc_id", "line", 3).count() == 0
