"""Vector clusters, similar documents and the conversation tree against plain versions; all rows are made up."""

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from listing_lake.llm.lsh_forest import forest_regions, link_similar, signatures
from listing_lake.llm.pivot_clusters import cluster_vectors
from listing_lake.llm.prefix_trie import branch_totals, build_trie, numbered_turns, regrown, summarise_trie
from listing_lake.session import checkpoint_dir


def plain_clusters(vectors, clusters, rounds, seed):
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())][:clusters]

    def nearest(vector):
        return min((sum((x - y) ** 2 for x, y in zip(vector, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for vector in vectors.values():
            members[nearest(vector)[1]].append(vector)
        for k, own in members.items():
            centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return {i: (nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in vectors.items()}


@pytest.mark.parametrize("clusters", [1, 7, 400])
def test_vectors_join_the_nearest_centroid(spark, clusters):
    draw = random.Random(3)
    rows = [(i, [draw.choice((-1, 0.5, 1)) * draw.random() for _ in range(6)]) for i in range(150)]
    rows += [(i, [0.25] * 6) for i in range(150, 210)]  # equal vectors, so centroids can be equal too
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [math.nan] * 6), (904, [math.inf] + [0.0] * 5), (905, [])]
    table = spark.createDataFrame([(*r, 9) for r in rows + odd], "vec_id long, embedding array<float>, cluster int").repartition(3)
    exact = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.where("vec_id < 900").collect()}
    want = plain_clusters(exact, clusters, 3, 2)
    got = cluster_vectors(table, length=6, clusters=clusters, rounds=3).collect()
    assert {r.id: (r.cluster, r.distance, r.centroid) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
    for row in got:
        assert row.cluster_inertia == sum(d for k, d, _ in want.values() if k == row.cluster)


def test_no_vectors_give_no_clusters(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert cluster_vectors(none).collect() == []
    assert cluster_vectors(none.limit(0)).columns == ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]


@pytest.fixture(scope="module")
def similar_texts():
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdeéß好") for _ in range(draw.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \n\t", "One", "one", "a b", "A  b", "b a", "long " * 20_000]
    for _ in range(6):
        base = [draw.choice(words) for _ in range(90)]
        for i in range(30):  # edited copies, some of them just within reach and some beyond it
            copy = list(base)
            for _ in range(i % 9):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return dict(enumerate(texts))


def plain_components(texts):
    sets, lower = {}, str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(w[j:j + 2]) for j in range(max(1, len(w) - 1))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_similar_documents_share_a_component(spark, similar_texts):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in similar_texts.items()],
                                  "doc_id long, text string, digest string, n int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_similar(table).collect()}
    assert got == plain_components(similar_texts)
    assert link_similar(table.limit(0)).collect() == []


def test_crowded_regions_are_split_by_further_hashes(spark, similar_texts):
    table = spark.createDataFrame(list(similar_texts.items()), "doc_id long, text string")
    signed = signatures(table).where("n_shingles > 0")
    whole, split = (forest_regions(signed, crowd).groupBy("key").count() for crowd in (1000, 5))
    assert split.agg(F.max("count")).first()[0] < whole.agg(F.max("count")).first()[0]
    assert split.agg(F.min("count")).first()[0] >= 2


def plain_nodes(talks):
    members = defaultdict(list)
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    return members


def plain_tree(talks):
    members, children = plain_nodes(talks), defaultdict(int)
    leaves, saved_chars = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved_chars[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node],
             saved_chars[node], hashlib.sha256(",".join(str(i) for i in sorted(own) if len(talks[i]) == len(node)).encode())
             .hexdigest()) for node, own in members.items()}


def test_conversation_tree(spark):
    draw = random.Random(4)
    rows = []
    for i in range(60):
        for turn in range(draw.choice((1, 2, 3, 5, 8))):
            rows.append((i, draw.choice((turn, turn, None)), draw.choice(("user", "assistant", None)), draw.choice(("é", "ab", "", None))))
    rows += [(70, t, "user", "same") for t in range(80)] + [(71, t, "user", "same") for t in range(80)]  # a long chain, twice
    rows += [rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1) for r in [*rows, (None, 1, "user", "lost")]],
                                  "conv_id long, turn long, role string, text string, depth int").repartition(4)
    own = defaultdict(list)
    for i, turn, role, text in rows:
        own[i].append((turn is not None, turn or 0, role or "", text or ""))
    own = {i: [t[2:] for t in sorted(turns)] for i, turns in own.items()}
    talks = {i: own.get(i - i % 7, [])[:i % 4] + turns[i % 4:] for i, turns in own.items()}
    turns = numbered_turns(table)
    trie = build_trie(regrown(turns, F.col("conv_id") % 4, F.col("conv_id") - F.col("conv_id") % 7, 3))
    assert {tuple(r) for r in summarise_trie(trie).collect()} == plain_tree(talks)
    for small in (1, 5):  # cut down to single nodes, and to parts that are summed at once
        found = branch_totals(trie.nodes.withColumn("one", F.lit(1).cast("long")), trie.above, ["one"], small).collect()
        members, below = plain_nodes(talks), defaultdict(int)
        for node in members:
            for d in range(len(node) + 1):
                below[min(members[node[:d]]), d] += 1
        assert {(r.conv, r.depth): r.one for r in found} == below
    none = regrown(turns.limit(0), F.lit(1), F.col("conv_id"), 1)
    assert summarise_trie(build_trie(none)).collect() == []


def test_forest_leaves_one_table(spark):
    signed = signatures(spark.createDataFrame([(i, f"one two three {i % 3}") for i in range(30)], "doc_id long, text string"))
    before = set(os.listdir(checkpoint_dir(spark)))
    regions = forest_regions(signed, 5)
    assert regions.count() and len(set(os.listdir(checkpoint_dir(spark))) - before) == 1


def test_shingle_sets_are_not_kept(spark, similar_texts, tmp_path, monkeypatch):
    monkeypatch.setattr("listing_lake.llm.tables.checkpoint_dir", lambda spark: str(tmp_path))
    table = spark.createDataFrame(list(similar_texts.items()), "doc_id long, text string")
    assert link_similar(table).where("not kept").count()
    left = [spark.read.parquet(str(folder)).columns for folder in tmp_path.glob("table-*")]
    assert left and not any("shingles" in columns for columns in left)  # sets take more room than the texts
