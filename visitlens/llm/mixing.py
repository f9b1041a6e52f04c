"""Mixing a corpus to target weights by a tree of token budgets.

A tree such as domain > language > source gets one budget at its root. Every
node passes its budget to its children by their weights, but no child gets more
than all its documents can supply over the allowed epochs. What a short child
cannot use goes to its siblings; only when they too are full does less reach
their parent, and the parent's siblings take the rest.

Each leaf then reads its documents in an order seeded per epoch and keeps them
until its budget is used up. All steps are aggregates and joins; the only rows
ever put in order one by one are those of the bucket in which a budget ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

#: Buckets of the seeded order in each leaf and epoch.
BUCKETS = 4096
#: Times that a training corpus may repeat a document, so that scarce kinds of text reach their weights.
EPOCHS = 4
#: Bytes of text that make a token, about as byte-level tokenizers cut them.
TOKEN_BYTES = 4


def token_count(text: str = "text") -> Column:
    """Tokens by size, one at least: UTF-8 bytes over ``TOKEN_BYTES``, which fits scripts with and without spaces."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / TOKEN_BYTES), F.lit(1)).cast("long")


def _weight(column: Column, weights: Mapping[str, float]) -> Column:
    """The weight of a node's name: as given, 1 for names not listed."""
    chosen = F.lit(1.0)
    for name, weight in weights.items():
        chosen = F.when(column == name, F.lit(float(weight))).otherwise(chosen)
    return chosen


def _filled(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its rows by ``weight``, up to ``capacity``.

    Children fill up in order of capacity over weight. The first ones are full;
    the others share what is left in proportion to their weights.
    """
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    ordered = family.orderBy(F.col("capacity") / F.col("weight"), "name")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    return (
        nodes.withColumn("_level", level)
        .withColumn("_full", F.col("capacity") <= F.col("_level") * F.col("weight"))
        .withColumn("_common", F.min(F.when(~F.col("_full"), F.struct(F.col("capacity") / F.col("weight"), "name", "_level"))).over(family)["_level"])
        .withColumn("budget", F.when(F.col("_full"), F.col("capacity")).otherwise(F.col("_common") * F.col("weight")))
        .drop("_level", "_full", "_common")
    )


def leaf_budgets(
    leaves: DataFrame, tree: Sequence[str], weights: Mapping[str, Mapping[str, float]], share: float, epochs: int
) -> DataFrame:
    """``budget`` in tokens for every leaf, when the root gets ``share`` of all tokens.

    ``leaves`` has the columns of ``tree`` and ``tokens``.
    """
    parents = None
    for depth, level in enumerate(tree, start=1):
        above = list(tree[: depth - 1])
        nodes = leaves.groupBy(*tree[:depth]).agg((F.sum("tokens") * epochs).cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(F.col(level), weights.get(level, {}))).withColumn("name", F.col(level))
        if parents is None:
            every = F.sum("capacity").over(Window.partitionBy(F.lit(0))) / epochs
            nodes = nodes.withColumn("budget", F.least(every * share, every * epochs))
        else:
            nodes = nodes.join(parents, above)
        parents = _filled(nodes, above).select(*tree[:depth], "budget")
    return parents


def mix_documents(
    docs: DataFrame,
    tree: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    share: float = 0.9,
    epochs: int = 1,
    seed: int = 7,
    doc_id: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """The chosen documents with ``epoch`` (from 0), once for each epoch that takes them.

    ``tree`` names the levels from the root down and the expression of each;
    ``weights`` gives relative weights by level and name (1 if not listed, and
    above zero). The budget is ``share`` of all tokens in ``docs``. A leaf
    keeps documents in seeded order while their running total stays within its
    budget; a new epoch starts only when the one before is used up.

    Null names form a node of their own, called ``(none)``. Null and empty
    texts count as one token. Repeated rows are separate documents. An empty
    table stays empty. An input column named ``epoch`` is replaced.
    """
    docs = docs.drop("epoch")
    levels = {f"_level{i}": F.coalesce(c.cast("string"), F.lit("(none)")) for i, c in enumerate(tree.values())}
    by_level = {f"_level{i}": weights.get(name, {}) for i, name in enumerate(tree)}
    names = list(levels)
    plain = [F.col(f"`{f.name}`") for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    rows = docs.withColumns(levels | {"_tokens": token_count() if tokens is None else tokens, "_row": F.xxhash64(*plain)})
    ticket = F.xxhash64(F.lit(seed), F.col("_epoch"), F.col(doc_id), F.col("_row"))
    sizes = stored(rows.select(*names, doc_id, "_row", "_tokens"), "mixing-sizes")

    leaves = sizes.groupBy(*names).agg(F.sum("_tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, names, by_level, share, epochs)
    # Whole epochs come first, then the prefix of the next one.
    plan = budgets.join(leaves, names).withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    plan = plan.withColumn("_left", F.col("budget") - F.col("tokens") * F.col("_epoch")).filter("_left > 0")
    plan = plan.select(*names, "_epoch", "_left", (F.col("_left") >= F.col("tokens") - 0.5).alias("_whole"))

    bucket = F.shiftrightunsigned(F.col("_ticket"), 64 - BUCKETS.bit_length() + 1)
    partial = sizes.join(plan.filter("NOT _whole"), names).withColumn("_ticket", ticket).withColumn("_bucket", bucket)
    in_epoch = [*names, "_epoch"]
    running = Window.partitionBy(*in_epoch).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = partial.groupBy(*in_epoch, "_left", "_bucket").agg(F.sum("_tokens").alias("_here"))
    buckets = buckets.withColumn("_until", F.sum("_here").over(running))
    # The bucket in which the budget ends; all before it are kept whole.
    last = buckets.filter("_until > _left").groupBy(*in_epoch).agg(
        F.min(F.struct("_bucket", (F.col("_left") - F.col("_until") + F.col("_here")).alias("_room"))).alias("_end")
    )
    last = last.select(*in_epoch, F.col("_end._bucket").alias("_bucket"), F.col("_end._room").alias("_room"))
    inside = Window.partitionBy(*in_epoch).orderBy("_ticket").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        partial.join(last, [*in_epoch, "_bucket"])
        .withColumn("_until", F.sum("_tokens").over(inside))
        .filter("_until <= _room")
        .groupBy(*in_epoch)
        .agg(F.max("_ticket").alias("_cut"))
    )
    ends = plan.join(last.select(*in_epoch, "_bucket"), in_epoch, "left").join(cut, in_epoch, "left")
    ends = stored(ends.select(*in_epoch, "_whole", F.col("_bucket").alias("_last"), "_cut"), "mixing-ends")
    kept = F.col("_whole") | F.col("_last").isNull() | (bucket < F.col("_last")) | ((bucket == F.col("_last")) & (F.col("_ticket") <= F.col("_cut")))
    return (
        rows.join(ends, names)
        .withColumn("_ticket", ticket)
        .filter(kept)
        .withColumn("epoch", F.col("_epoch").cast("int"))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "epoch")
    )


def corpus_mix(docs: DataFrame, share: float = 0.9, epochs: int = 1) -> DataFrame:
    """Mix documents over length class, language and source.

    Long texts are rarer and worth more for long-context training, so they
    weigh double; English weighs three times each other language.
    """
    length_class = F.when(F.length("text") >= 8000, "long").when(F.length("text") >= 1000, "medium").otherwise("short")
    tree = {"domain": length_class, "lang": F.col("lang"), "source": F.col("source")}
    weights = {"domain": {"long": 2.0, "medium": 2.0}, "lang": {"en": 3.0}}
    return mix_documents(docs, tree, weights, share, epochs)
