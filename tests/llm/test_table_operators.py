"""Sharding, mixing and vector search against brute force, with hot keys and odd rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from visitlens.llm import jobs, mixing, permutation_index, sharding


def test_shards_are_sorted_equal_and_gapless(spark):
    rng = random.Random(1)
    # A third of the rows share one key.
    rows = [(7 if i % 3 == 0 else rng.randrange(10**9), "x" * rng.randrange(200) + str(i)) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    found = sharding.shard_documents(docs, shards=4).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter([*rows, (None, None)])
    shards = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["shard"], r["slot"])):
        shards[r["shard"]].append(r)
    assert all([r["slot"] for r in s] == list(range(len(s))) for s in shards.values())
    keys = [-(1 << 63) if r["doc_id"] is None else r["doc_id"] for s in range(4) for r in shards[s]]
    assert keys == sorted(keys)
    sizes = [sum(len(r["text"] or "") + 1 for r in s) for s in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 0.02 * max(sizes)


def test_shards_of_odd_tables(spark, odd_documents):
    found = sharding.shard_documents(odd_documents, shards=4)
    assert found.count() == odd_documents.count() and set(found.columns) == {*odd_documents.columns, "slot"}
    assert sharding.shard_documents(odd_documents.limit(0)).count() == 0


def test_shard_plan_tells_where_the_documents_are(spark):
    rows = [(i % 5, prose(i, 20), f"s{i % 7}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = {(r["shard"], r["slot"]): (r["doc_id"], zlib.crc32(r["text"].encode())) for r in sharding.shard_documents(docs, shards=4).collect()}
    assert placed == {(r["shard"], r["slot"]): (r["doc_id"], r["text_crc32"]) for r in sharding.shard_plan(docs, shards=4).collect()}


def test_short_leaves_pass_their_budget_to_siblings_first(spark):
    leaves = [("a", "x", 10), ("a", "y", 1000), ("b", "x", 400), ("b", "y", 600)]
    budgets = mixing.leaf_budgets(spark.createDataFrame(leaves, "d string, s string, tokens long"), ["d", "s"], {"d": {"a": 3.0}}, 0.5, 1)
    found = {(r["d"], r["s"]): round(r["budget"], 3) for r in budgets.collect()}
    # Of 1005 tokens a gets three quarters; x has only ten, so y takes the rest of a's part.
    assert found == {("a", "x"): 10, ("a", "y"): 743.75, ("b", "x"): 125.625, ("b", "y"): 125.625}


def test_leaves_keep_the_longest_prefix_within_budget(spark, odd_documents):
    rng = random.Random(2)
    rows = [(i, prose(i, rng.randint(1, 40)), "hot" if i % 3 else f"s{i % 5}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tree = {"source": F.col("source")}
    for epochs, share in ((1, 0.4), (3, 1.6)):
        found = mixing.mix_documents(docs, tree, {"source": {"hot": 0.5}}, share, epochs, tokens=F.size(F.split("text", " "))).collect()
        assert len({(r["doc_id"], r["epoch"]) for r in found}) == len(found)
        words = {i: len(t.split(" ")) for i, t, _ in rows}
        taken, total = Counter(), Counter()
        for r in found:
            taken[r["source"]] += words[r["doc_id"]]
        for i, _, source in rows:
            total[source] += words[i]
        leaves = spark.createDataFrame(list(total.items()), "source string, tokens long")
        for r in mixing.leaf_budgets(leaves, ["source"], {"source": {"hot": 0.5}}, share, epochs).collect():
            assert r["budget"] - 40 <= taken[r["source"]] <= r["budget"] + 1e-6
    assert mixing.corpus_mix(odd_documents, share=1.0).count() == odd_documents.count()
    assert mixing.corpus_mix(odd_documents.limit(0)).count() == 0


def test_tokens_grow_with_texts_without_spaces(spark):
    texts = ["言葉" * 600, "\n".join(["word"] * 720), "word " * 720, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").orderBy("doc_id")
    assert [r[0] for r in rows.select(mixing.token_count()).collect()] == [900, 900, 900, 1, 1]


def test_scarce_lengths_reach_their_weights(spark, small_dir):
    found = jobs.corpus_mix(spark, small_dir).toPandas()
    kind = np.where(found["chars"] >= 8000, "long", np.where(found["chars"] >= 1000, "medium", "short"))
    shares = found["tokens"].groupby(kind).sum() / found["tokens"].sum()
    # Leaves of few, long documents stop a little short of their budgets.
    assert all(abs(shares[name] - wanted) < 0.05 for name, wanted in {"long": 0.4, "medium": 0.4, "short": 0.2}.items())


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((400, 8)).round(3)
    data[100:200] = data[0]  # a hundred copies
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(500, None), (600, [0.0] * 8), (700, [float("nan")] * 8), (800, [1.0]), (900, [None] * 8), (None, rows[0][1])]
    vectors = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(vectors).orderBy("query_id", "rank").collect()
    want = []
    for query in range(0, 400, 100):
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        near = [i for i in np.lexsort((np.arange(400), distance)) if i != query][:10]
        want += [(query, rank, i, round(float(distance[i]), 9)) for rank, i in enumerate(near, 1)]
    assert [(r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in found] == want
    assert permutation_index.nearest_neighbours(vectors.limit(0)).count() == 0


def test_recall_of_the_index(spark, small_dir, monkeypatch):
    monkeypatch.setattr(permutation_index, "LEAST_RERANKED", 20)
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    found = permutation_index.nearest_neighbours(vectors, query_every=5).toPandas().groupby("query_id")["vec_id"].agg(set)
    rows = permutation_index.usable(vectors).toPandas()
    data = np.array(rows["vector"].tolist(), np.float64)
    hits = []
    for at in np.flatnonzero(rows["vec_id"] % 5 == 0):
        near = np.argsort(((data - data[at]) ** 2).sum(axis=1))[1:11]
        hits.append(len(found[rows["vec_id"][at]] & set(rows["vec_id"][near])) / 10)
    assert np.mean(hits) >= 0.9
