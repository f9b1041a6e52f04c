"""Near-duplicate texts by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of all word
shingles. Two texts are linked if their fingerprints differ in few bits.

Links are found without comparing all pairs. The bits are dealt into one more
block than bits may differ, so at least one block of a linked pair is equal.
The other bits fall into two segments of up to 23 bits plus a rest, and one of
the segments has at most half of the differing bits. The perfect binary Golay
code absorbs these: two 23-bit words at most 2 bits apart share a codeword
within 4 bits of both. So a key is (block, its bits, segment, codeword index),
with one to six codewords per segment, and linked fingerprints share a key.

Only distinct fingerprints get keys, and a key's fingerprints are compared in
chunks of bounded size, each of which reports a spanning forest of its links
rather than all pairs. The components of those links are those of all links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.storage import stored
from visitlens.operators.graph import connected_components

BITS = 64
SEGMENT = 23
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: Fingerprints of one key compared at once; larger groups go in pairs of chunks.
CHUNK = 1024
WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no words."""
    joined = b" ".join(WORDS.findall(text.encode("utf-8", "surrogatepass").lower()))
    if not joined:
        return 0
    data = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(data == 0x20)
    if len(spaces) < shingle:
        hashes = [xxhash.xxh64_intdigest(joined, seed)]
    else:
        starts = [0, *(spaces[: 1 - shingle] + 1 if shingle > 1 else spaces + 1).tolist()]
        ends = [*spaces[shingle - 1 :].tolist(), len(joined)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends)]
    return majority(np.array(hashes, np.uint64))


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        block = hashes[part : part + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with a signed 64-bit ``fingerprint``; a null text counts as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle) if t else 0 for t in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.withColumn("fingerprint", hashed(F.col(text)))


@cache
def _codewords() -> np.ndarray:
    """All 4096 codewords, in the order of their 12 message bits."""
    words = np.arange(4096, dtype=np.int64) << 11
    rest = words.copy()
    for bit in range(SEGMENT - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return words | rest


@cache
def _leaders() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error to the nearest codeword, and the up to five others to codewords 4 bits away."""
    nearest = np.zeros(2048, np.int64)
    further = np.full((2048, 5), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), weight)], np.int64)
        for error, syndrome in zip(errors, _syndrome(errors)):
            if weight < 4:
                nearest[syndrome] = error
            else:
                further[syndrome, used[syndrome]] = error
                used[syndrome] += 1
    return nearest, further


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder that tells a word's distance pattern to the code."""
    return (_codewords()[words >> 11] ^ words) & 2047


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the indices of all codewords within 4 bits, -1 where there are fewer than six."""
    nearest, further = _leaders()
    syndromes = _syndrome(words)
    first = (words ^ nearest[syndromes]) >> 11
    others = further[syndromes]
    return np.column_stack([first, np.where(others < 0, -1, (words[:, None] ^ others) >> 11)])


def _gather(values: np.ndarray, bits: range) -> np.ndarray:
    """The given run of bits as a number."""
    return ((values >> np.uint64(bits.start)) & np.uint64((1 << len(bits)) - 1)).astype(np.int64)


def fuzzy_keys(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: values up to ``distance`` bits apart (4 at most) share at least one key."""
    edges = [BITS * i // (distance + 1) for i in range(distance + 2)]
    rows, keys = [], []
    for number, (start, stop) in enumerate(zip(edges, edges[1:])):
        exact = _gather(values, range(start, stop))
        # The other bits, with this block cut out.
        low = values & np.uint64((1 << start) - 1)
        high = values >> np.uint64(stop) if stop < BITS else np.zeros_like(values)
        others = low | high << np.uint64(start)
        for segment in range(2):
            found = codeword_keys(_gather(others, range(segment * SEGMENT, (segment + 1) * SEGMENT)))
            row, column = np.nonzero(found >= 0)
            rows.append(row)
            keys.append((number * 2 + segment) << 48 | exact[row] << 12 | found[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(distance: int):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1 << 14):
                values = batch.column(0).slice(part, 1 << 14).to_numpy()
                rows, keys = fuzzy_keys(values.view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "fingerprint"])

    return keyed


def spanning_links(values: np.ndarray, distance: int, left: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all values within ``distance`` bits of each other, directly or through others.

    With ``left`` (a mask) only pairs across the two sides are compared.
    """
    waiting = np.ones(len(values), bool)
    links = []
    while waiting.any():
        frontier = [int(np.argmax(waiting))]
        waiting[frontier[0]] = False
        while frontier:
            at = frontier.pop()
            near = waiting & (np.bitwise_count(values ^ values[at]) <= distance)
            if left is not None:
                near &= left != left[at]
            reached = np.flatnonzero(near)
            waiting[reached] = False
            links += [(at, int(r)) for r in reached]
            frontier += reached.tolist()
    return links


def linked_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (src, dst) that span the components of all fingerprints at most ``distance`` bits apart."""
    keys = prints.select("fingerprint").distinct().mapInArrow(_with_keys(distance), "key long, fingerprint long")
    same = Window.partitionBy("key")
    chunked = (
        keys.withColumn("_n", F.count("*").over(same))
        .filter("_n > 1")
        .withColumn("_chunk", F.floor((F.row_number().over(same.orderBy("fingerprint")) - 1) / CHUNK).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / CHUNK).cast("int"))))
        .select("key", "fingerprint", F.least("_chunk", "_other").alias("_a"), F.greatest("_chunk", "_other").alias("_b"), "_chunk")
    )
    groups = chunked.groupBy("key", "_a", "_b").agg(F.collect_list(F.struct("fingerprint", "_chunk")).alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            flat = members.flatten()
            values = flat.field("fingerprint").to_numpy().view(np.uint64)
            chunks = flat.field("_chunk").to_numpy()
            ends = np.cumsum([0, *members.value_lengths().to_pylist()])
            sizes = np.diff(ends)
            pairs = ends[:-1][sizes == 2]
            close = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
            src, dst = [close], [close + 1]
            for group in np.flatnonzero(sizes > 2):
                start, stop = ends[group], ends[group + 1]
                side = chunks[start:stop]
                left = side == side.min() if side.min() != side.max() else None
                links = np.array(spanning_links(values[start:stop], distance, left), np.int64).reshape(-1, 2) + start
                src.append(links[:, 0])
                dst.append(links[:, 1])
            src, dst = (values[np.concatenate(x)].view(np.int64) for x in (src, dst))
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    return groups.select("members").mapInArrow(compare, "src long, dst long").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, ``fingerprint`` and ``component_id``: the smallest id among all texts linked to this one.

    Links are followed through other texts. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows stay and
    share a component; an empty table stays empty.
    """
    prints = stored(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle).drop("text"), "fingerprints")
    links = stored(linked_fingerprints(prints, distance), "fingerprint-links")
    groups = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    # Fingerprints without links are groups of their own.
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_least"))
    named = smallest.join(groups, "fingerprint", "left").withColumn("_group", F.coalesce("component", "fingerprint"))
    heads = named.groupBy("_group").agg(F.min("_least").alias("component_id"))
    named = named.join(heads, "_group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """``near_duplicate_groups`` with fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(docs)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group one row stays, that with the smallest id.

    Rows without an id come last. Rows that share an id are told apart by the
    hash of the whole row; of rows equal in every column any one stays.
    """
    plain = [F.col(f"`{f.name}`") for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    rows = docs.withColumn("_identity", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*plain).alias("hash")))
    groups = near_duplicate_groups(rows, shingle, distance, doc_id="_identity")
    heads = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_identity")).distinct()
    return rows.join(heads, "_identity", "left_semi").dropDuplicates(["_identity"]).select(*[F.col(f"`{c}`") for c in docs.columns])
