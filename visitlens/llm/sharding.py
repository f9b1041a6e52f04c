"""Histogram sort: shards of near-equal bytes in one global key order.

Instead of trusting a sample, the splitters between shards are found by exact
counting. Each round counts the bytes and rows below a set of candidate keys,
over all partitions, and puts the next candidates inside the bracket that still
holds a splitter. Once every splitter is near enough to its target, the rows
are exchanged once, into pieces small enough to sort in one task.

Rows are ordered by (key, hash of the whole row), so a key that holds a large
part of all rows is split like any other range of keys.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

LOW = -(1 << 63)
SPAN = 1 << 64
#: Candidate keys counted per round.
PROBES = 1024
#: Sorted pieces per shard; each is one window partition.
PIECES = 32


@dataclass(frozen=True)
class Splitters:
    """Ordered positions between pieces, and the exact rows below each."""

    positions: list[int]
    rows_below: list[int]
    pieces: int


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one for its end; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _pair(position: int) -> tuple[int, int]:
    return position // SPAN + LOW, position % SPAN + LOW


def _bucket(positions: list[int]) -> Column:
    """How many of the sorted ``positions`` lie at or below a row, by binary search."""
    if not positions:
        return F.lit(0)
    keys, ties = (F.lit(list(x)) for x in zip(*map(_pair, positions)))
    steps = [1 << i for i in reversed(range(len(positions).bit_length()))]

    def advance(found: Column, step: Column) -> Column:
        at = found + step - 1
        key, tie = F.get(keys, at), F.get(ties, at)
        below = (key < F.col("_key")) | ((key == F.col("_key")) & (tie <= F.col("_tie")))
        return F.when(below, found + step).otherwise(found)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _counts(rows: DataFrame, positions: list[int]) -> list[tuple[int, int]]:
    """(bytes, rows) below each of the sorted positions."""
    found = {
        r["_b"]: (r["_bytes"], r["_rows"])
        for r in rows.groupBy(_bucket(positions).alias("_b")).agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows")).collect()
    }
    below, out = (0, 0), []
    for b in range(len(positions)):
        more = found.get(b, (0, 0))
        below = (below[0] + more[0], below[1] + more[1])
        out.append(below)
    return out


def find_splitters(rows: DataFrame, shards: int, pieces: int = PIECES, tolerance: float = 0.001) -> Splitters:
    """Splitters that cut ``rows`` (columns _key, _tie, size) into shards of equal bytes.

    Splitters between shards come within ``tolerance`` of a shard's bytes, or
    as near as single rows allow; those inside a shard within half a piece.
    """
    total = rows.agg(F.sum("size"), F.count("*"), F.min("_key"), F.max("_key")).first()
    if not total[1]:
        return Splitters([], [], pieces)
    low, high = (total[2] - LOW) * SPAN, (total[3] - LOW + 1) * SPAN
    known = {low: (0, 0), high: (total[0], total[1])}
    wanted = [total[0] * i // (shards * pieces) for i in range(1, shards * pieces)]
    slack = [
        total[0] / shards * tolerance if i % pieces == 0 else total[0] / shards / pieces / 2
        for i in range(1, shards * pieces)
    ]
    while True:
        order = sorted(known)
        weights = [known[p][0] for p in order]
        chosen, open_brackets = [], set()
        for target, near in zip(wanted, slack):
            right = bisect_left(weights, target)
            left = max(right - 1, 0)
            best = min(order[left], order[right], key=lambda p: abs(known[p][0] - target))
            chosen.append(best)
            single = known[order[right]][1] - known[order[left]][1] <= 1 or order[right] - order[left] <= 1
            if abs(known[best][0] - target) > near and not single:
                open_brackets.add((order[left], order[right]))
        if not open_brackets:
            chosen.sort()
            return Splitters(chosen, [known[p][1] for p in chosen], pieces)
        each = max(3, PROBES // len(open_brackets))
        probes = sorted({a + (b - a) * i // (each + 1) for a, b in open_brackets for i in range(1, each + 1)} - set(known))
        known.update(zip(probes, _counts(rows, probes)))


def positioned(docs: DataFrame, key: str, size: Column) -> DataFrame:
    """Adds the sort position (_key, _tie) and ``size`` to every row; null keys sort first."""
    plain = [f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    return docs.select(
        "*",
        F.coalesce(F.col(key).cast("long"), F.lit(LOW)).alias("_key"),
        F.xxhash64(*[F.col(f"`{c}`") for c in plain]).alias("_tie"),
        size.alias("_size"),
    )


def placed(rows: DataFrame, splitters: Splitters) -> DataFrame:
    """Exchange rows into sorted pieces and add ``shard`` and the gapless ``slot``."""
    pieces = splitters.pieces
    starts = [0, *splitters.rows_below]
    offsets = [n - starts[i // pieces * pieces] for i, n in enumerate(starts)]
    within = F.row_number().over(Window.partitionBy("_piece").orderBy("_key", "_tie"))
    return (
        rows.withColumn("_piece", _bucket(splitters.positions))
        .withColumn("slot", F.get(F.lit(offsets), F.col("_piece")) + within - 1)
        .withColumn("slot", F.col("slot").cast("long"))
        .withColumn("shard", F.floor(F.col("_piece") / pieces).cast("int"))
        .drop("_piece", "_key", "_tie")
    )


def shard_documents(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``shard`` (0 to shards - 1) and ``slot`` in it.

    Shards follow one another in key order and hold near-equal bytes of text;
    slots count from 0 in key order. Null texts weigh one byte, null keys come
    first, repeated keys are ordered by row hash, and rows equal in every
    column stay next to each other. An empty table stays empty. Columns named
    ``shard`` or ``slot`` in the input are replaced.
    """
    docs = docs.drop("shard", "slot")
    rows = positioned(docs, key, text_size(text))
    weights = stored(rows.select("_key", "_tie", F.col("_size").alias("size")), "shard-weights")
    return placed(rows.drop("_size"), find_splitters(weights, shards))


def shard_plan(docs: DataFrame, shards: int = 16) -> DataFrame:
    """What each shard holds: doc_id, size and checksum of the texts as they stand there, shard and slot."""
    return shard_documents(docs, shards).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
