"""Byte-level BPE encoding and decoding with padded matrices.

A text is cut into pieces by the vocabulary's split pattern, and every piece is
merged on its own: the adjacent pair whose joined bytes have the lowest rank
becomes one token, the leftmost of equals first, until no pair has a rank. New
pieces of similar length are the rows of one matrix, in which all rows merge a
pair per round; rows that are done leave it, the others lose a column. Pair
ranks stand in a hash table of their own. Each distinct piece is merged once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.iinfo(np.int32).max
EMPTY = np.uint64(2**64 - 1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of the widest matrix rows; longer pieces merge one by one. Cells of a matrix, and characters split at once.
WIDEST, CELLS, CHARACTERS = 256, 1 << 19, 1 << 20
#: Distinct pieces whose ids a worker remembers, about 200 bytes each.
REMEMBERED_PIECES = 400_000


class PairTable:
    """A hash table from pairs of token ids to the id of the joined token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray, tokens: int):
        self.tokens = np.uint64(tokens + 1)
        bits = max(4, int(len(joined) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        self.keys = np.full(1 << bits, EMPTY)
        self.joined = np.full(1 << bits, NO_PAIR, np.int32)
        keys = self._keys(left, right)
        slots = keys * MULTIPLIER >> self.shift
        while len(keys):
            free = self.keys[slots] == EMPTY
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.joined[slots[placed]] = joined[placed]
            keys, joined, slots = keys[~placed], joined[~placed], (slots[~placed] + np.uint64(1)) & self.mask

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) * self.tokens + right.astype(np.uint64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined token of each pair, which is its rank too, or ``NO_PAIR``."""
        keys = self._keys(left, right).ravel()
        slots = keys * MULTIPLIER >> self.shift
        found = self.joined[slots]
        open_ = np.flatnonzero(self.keys[slots] != keys)
        while len(open_):
            held = self.keys[slots[open_]]
            ended = held == EMPTY
            found[open_[ended]] = NO_PAIR
            open_ = open_[~ended]
            slots[open_] = (slots[open_] + np.uint64(1)) & self.mask
            hit = self.keys[slots[open_]] == keys[open_]
            found[open_[hit]] = self.joined[slots[open_[hit]]]
            open_ = open_[~hit]
        return found.reshape(left.shape)


class Vocabulary:
    """The tokens of a rank file: one base64 token and its rank per line."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ids = ranks
        self.size = max(ranks.values()) + 1
        self.split = regex.compile(pattern).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        by_id = {number: token for token, number in ranks.items()}
        self.tokens = pa.array([by_id.get(n) for n in range(self.size)], pa.large_binary())
        # Any two tokens merge whose joined bytes are a token, however that came about.
        pairs = [
            (left, right, joined)
            for token, joined in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        left, right, joined = np.array(pairs, np.int32).reshape(-1, 3).T
        self.pairs = PairTable(left, right, joined, self.size)
        self.known: dict[str, bytes] = {}

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix to the end. Rows are padded with ``size``."""
        merged = np.full_like(ids, self.size)
        rows, ranks = np.arange(len(ids)), self.pairs.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), int)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            going = least < NO_PAIR
            merged[rows[~going], : ids.shape[1]] = ids[~going]
            rows, ids, ranks, at, least = (part[going] for part in (rows, ids, ranks, at, least))
            each = np.arange(len(rows))
            ids[each, at] = least
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for beside in (at - 1, at):
                inside = np.flatnonzero((beside >= 0) & (beside < ranks.shape[1]))
                place = beside[inside]
                ranks[inside, place] = self.pairs.rank(ids[inside, place], ids[inside, place + 1])
        return merged

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece, all pairs of the lowest rank in a round.

        That equals merging them one after another unless a merge brings a pair
        of a still lower rank; then only the leftmost merges.
        """
        ranks = self.pairs.rank(ids[:-1], ids[1:])
        while len(ranks) and (least := ranks.min()) < NO_PAIR:
            at = np.flatnonzero(ranks == least)
            # Of pairs that overlap, every second one goes.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            followed = at[at + 2 < len(ids)]
            lower = self.pairs.rank(np.full(len(followed), least), ids[followed + 2]) < least
            after = ids.copy()
            after[at] = least
            after = np.delete(after, at + 1)
            place = at - np.arange(len(at))
            before = place[place > 0]
            if len(at) > 1 and (lower.any() or (self.pairs.rank(after[before - 1], after[before]) < least).any()):
                at = place = at[:1]
                after = np.delete(ids, at + 1)
                after[at] = least
            ids, ranks = after, np.delete(ranks, at)
            changed = np.concatenate([place - 1, place])
            changed = changed[(changed >= 0) & (changed < len(ranks))]
            ranks[changed] = self.pairs.rank(ids[changed], ids[changed + 1])
        return ids

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """Number and token ids (little-endian, four bytes each) of every piece, in any order."""
        lengths = np.array([len(piece) for piece in pieces], int)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        for width in np.unique(widths[lengths <= WIDEST]).tolist():
            bucket = np.flatnonzero(widths == width)
            step = CELLS // width
            for rows in (bucket[low : low + step] for low in range(0, len(bucket), step)):
                text = b"".join(pieces[row] for row in rows)
                inside = np.arange(width) < lengths[rows][:, None]
                ids = np.full(inside.shape, self.size, np.int32)
                ids[inside] = self.bytes[np.frombuffer(text, np.uint8)]
                merged = self.merge_rows(ids)
                used = merged != self.size
                data = merged[used].astype("<u4").tobytes()
                ends = (4 * np.cumsum(used.sum(axis=1))).tolist()
                yield from zip(rows.tolist(), (data[a:b] for a, b in zip([0, *ends], ends)))
        for row in np.flatnonzero(lengths > WIDEST).tolist():
            yield row, self.merge_long(self.bytes[np.frombuffer(pieces[row], np.uint8)]).astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text."""
        cut = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        spelled = [piece.encode() for piece in new]
        unknown = []
        for number, piece in enumerate(spelled):
            token = self.ids.get(piece)
            if token is None:
                unknown.append(number)
            else:
                self.known[new[number]] = token.to_bytes(4, "little")
        for row, ids in self.encode_pieces([spelled[number] for number in unknown]):
            self.known[new[unknown[row]]] = ids
        known = self.known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in cut]

    def decode(self, texts: pa.Array) -> pa.Array:
        """The bytes that arrays of token ids stand for; ValueError for an id that is no token."""
        counts = [len(ids) // 4 for ids in texts.to_pylist()]
        ids = np.frombuffer(b"".join(texts.to_pylist()), "<u4")
        if len(ids) and ids.max() >= self.size:
            raise ValueError(f"token id {ids.max()} is not in the vocabulary")
        tokens = self.tokens.take(pa.array(ids))
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        starts = np.frombuffer(tokens.buffers()[1], np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
        ends = starts[np.cumsum([0, *counts])]
        data = tokens.buffers()[2] if len(ids) else pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.tobytes()), data])


@cache
def vocabulary(ranks_file: str) -> Vocabulary:
    """One vocabulary for all tasks of a worker."""
    with open(ranks_file, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of a bounded size, one text at least."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHARACTERS:
            yield group
            group, size = [], 0
    yield group


def encode(text: str | Column, ranks_file: str) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers in a binary column; none for null."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        known = vocabulary(ranks_file)
        return pa.array((ids for group in _groups(texts.to_pylist()) for ids in known.encode(group)), pa.binary())

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: str | Column, ranks_file: str) -> Column:
    """The UTF-8 bytes of a text from its token ids, as ``encode`` writes them."""

    @F.arrow_udf("binary")
    def decoded(texts: pa.Array) -> pa.Array:
        return vocabulary(ranks_file).decode(texts).cast(pa.binary())

    return decoded(F.coalesce(ids, F.lit(b"")))


def round_trip(text: str | Column, ranks_file: str) -> Column:
    """A struct of the token ids (``ids``) and the bytes that they decode to (``text``).

    One worker does both, so that only one vocabulary per task is held.
    """

    @F.arrow_udf("ids binary, text binary")
    def encoded_and_decoded(texts: pa.Array) -> pa.Array:
        known = vocabulary(ranks_file)
        ids = pa.array((ids for group in _groups(texts.to_pylist()) for ids in known.encode(group)), pa.binary())
        return pa.StructArray.from_arrays([ids, known.decode(ids).cast(pa.binary())], names=["ids", "text"])

    return encoded_and_decoded(F.coalesce(text, F.lit("")))


def encoding_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the text decoded from them.

    A null text counts as empty. Repeated rows stay, an empty table gives an
    empty result, and columns other than doc_id and text are not read.
    """
    both = docs.select("doc_id", round_trip(F.col("text"), ranks_file).alias("both"))
    return both.select(
        "doc_id",
        (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2("both.text", 256).alias("decoded_sha256"),
    )
