"""Documents that hold benchmark passages, found by latent semantic retrieval.

Texts are cut into overlapping passages, weighted by TF-IDF and projected onto
the leading right singular vectors of the passage-term matrix. A randomised
decomposition finds these: each task multiplies its passages with the same
random test matrix, and only the small products are summed. Each benchmark item
is compared with windows of about its own length, so that the words around a
short copy can't hide it. Places around which too few of an item's words occur
for the order check below are left out at once. Windows whose cosine with the item is high are
candidates, and so is every place where the item stands word for word. A
candidate counts when the item's words also appear there in order (longest
common subsequence), and so do the words of its answer, which tells a
paraphrase from a related text.

Only terms that occur in the benchmark can bring a passage closer to it, so the
matrix has those columns alone. The benchmark is a small, given query set; its
vocabulary and vectors travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

#: Words per row of the passage-term matrix.
PASSAGE = 16
#: Words between the starts of the shortest windows; longer ones start in steps of 2, 4, 8... times as many.
STEP = 4
#: Words in a row that lead to verbatim copies.
RUN = 8
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
RANK, OVERSAMPLING = 96, 8
LEAST_COSINE = 0.6
LEAST_COMMON = 0.7
LEAST_ANSWER = 0.6
ANSWER_WORDS = 5
#: Shorter items are found word for word only, beside their whole answer: similar words may stand there by chance.
LEAST_WORDS = 8
#: Words handled at once in a task, and cosines computed at once.
CHUNK, COSINES = 1 << 18, 1 << 22
#: Terms in more than this share of passages are function words, if several items hold them.
COMMON_SHARE, COMMON_ITEMS = 0.05, 3
SEPARATORS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    """Lower-case words between white space and ASCII punctuation."""
    return text.lower().encode("utf-8", "surrogatepass").translate(SEPARATORS).split()


@dataclass
class Item:
    """One benchmark item as term numbers, with a bit mask of each term's places."""

    item_id: int
    terms: list[int]
    answer: set[int]

    def __post_init__(self):
        self.places: dict[int, int] = {}
        for place, term in enumerate(self.terms):
            self.places[term] = self.places.get(term, 0) | 1 << place

    def common_share(self, text: np.ndarray) -> float:
        """Longest common subsequence with ``text`` over the item's length, by bit-parallel rows."""
        full = (1 << len(self.terms)) - 1
        row = full
        for term in text.tolist():
            places = self.places.get(term)
            if places:
                shared = row & places
                row = ((row + shared) | (row - shared)) & full
        return 1 - row.bit_count() / len(self.terms)

    def answer_share(self, text: np.ndarray) -> float:
        return len(self.answer.intersection(text.tolist())) / len(self.answer)


@dataclass
class Benchmark:
    vocabulary: dict[bytes, int]
    items: list[Item]

    @property
    def size(self) -> int:
        return len(self.vocabulary) + 1


def read_benchmark(benchmark: DataFrame) -> Benchmark:
    """Items with their vocabulary. The answer is the column ``answer`` if there is one, else the last words."""
    has_answer = "answer" in benchmark.columns
    columns = ["item_id", "text", *(["answer"] if has_answer else [])]
    vocabulary: dict[bytes, int] = {}
    items = []
    for row in benchmark.select(*columns).distinct().orderBy(*columns).toLocalIterator():
        text, answer = words(row["text"] or ""), words(row["answer"] or "") if has_answer else []
        if text:
            number = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in [*text, *(answer or text[-ANSWER_WORDS:])]]
            items.append(Item(row["item_id"], number[: len(text)], set(number[len(text) :])))
    return Benchmark(vocabulary, items)


def _encoder(vocabulary: dict[bytes, int]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.get
        for batch in batches:
            encoded = [
                np.array([known(w, 0) for w in words(text)] if text else [], "<u4" if len(vocabulary) >= 1 << 16 else "<u2").tobytes()
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(encoded, pa.binary())], names=["doc_id", "terms"])

    return encode


def _chunks(batches: Iterator[pa.RecordBatch], dtype: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and term arrays of documents, in groups of bounded size."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, terms in zip(batch.column("doc_id").to_pylist(), batch.column("terms")):
            text = np.frombuffer(terms.as_buffer(), dtype) if len(terms.as_buffer()) else np.zeros(0, dtype)
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _parts(texts: list[np.ndarray], size: int = PASSAGE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms in a row, the part of ``size`` words that each is in, and the first part of every text."""
    counts = np.array([-(-len(t) // size) for t in texts])
    first = np.cumsum([0, *counts])
    part = np.concatenate([first[i] + np.arange(len(t)) // size for i, t in enumerate(texts)])
    return np.concatenate(texts), part, first


def _group_sums(table: np.ndarray, rows: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """For every group the sum of the columns of ``table`` named by its ``rows``; ``groups`` is sorted.

    Vectors stand in columns, so that each dimension is one contiguous run.
    """
    out = np.zeros((len(table), count), np.float32)
    if len(rows):
        last = np.flatnonzero(np.r_[groups[1:] != groups[:-1], True])
        upto = np.cumsum(table.take(rows, axis=1), axis=1)[:, last]
        out[:, groups[last]] = np.diff(upto, axis=1, prepend=0)
    return out


def term_weights(encoded: DataFrame, benchmark: Benchmark, dtype: str) -> np.ndarray:
    """Inverse document frequency of each term over all passages."""
    size = benchmark.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, texts in _chunks(batches, dtype):
            terms, part, first = _parts(texts)
            total[0] += first[-1]
            seen = np.sort(part[terms > 0] * size + terms[terms > 0])
            seen = seen[np.diff(seen, prepend=-1) > 0]
            total += np.bincount(seen % size, minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = encoded.select("doc_id", "terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size)
    counts[found["term"].to_numpy(np.int64)] = found["n"]
    weights = 1 + np.log((counts[0] + 1) / (counts + 1))
    in_items = np.bincount([t for item in benchmark.items for t in set(item.terms)], minlength=size)
    weights[(counts > COMMON_SHARE * counts[0]) & (in_items >= COMMON_ITEMS)] = 0
    weights[0] = 0
    return weights.astype(np.float32)


def latent_space(encoded: DataFrame, benchmark: Benchmark, weights: np.ndarray, dtype: str, seed: int = 7) -> np.ndarray:
    """Leading right singular vectors of the weighted passage-term matrix (terms by rank).

    The benchmark's own passages are rows too. They weigh as much as the whole
    corpus, or their rare terms would be lost among the corpus's.
    """
    size = benchmark.size
    test = np.random.default_rng(seed).standard_normal((size, min(size, RANK + OVERSAMPLING))).astype(np.float32)
    weighted = np.ascontiguousarray((test * weights[:, None]).T)
    width = test.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((size, width), np.float32)
        for _, texts in _chunks(batches, dtype):
            terms, part, first = _parts(texts)
            kept = weights[terms] > 0
            terms, part = terms[kept], part[kept]
            if len(terms):
                sums = _group_sums(weighted, terms, part, int(first[-1]))
                order = terms.argsort(kind="stable")
                product += _group_sums(sums, part[order], terms[order], size).T
        used = np.flatnonzero(product.any(axis=1))
        rows = pa.array([product[t].tobytes() for t in used], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used), rows], names=["term", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, row in zip(batch.column("term").to_pylist(), batch.column("row").to_pylist()):
                total[term] = total.get(term, 0) + np.frombuffer(row, np.float32)
        rows = pa.array([r.astype(np.float32).tobytes() for r in total.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), rows], names=["term", "row"])

    shape = "term long, row binary"
    product = np.zeros((size, width))
    for row in encoded.mapInArrow(multiply, shape).repartition("term").mapInArrow(add, shape).toLocalIterator():
        product[row["term"]] = np.frombuffer(row["row"], np.float32)
    product *= weights[:, None]
    own = np.zeros(product.shape)
    for item in benchmark.items:
        if len(item.terms) >= LEAST_WORDS:
            np.add.at(own, item.terms, weights[item.terms, None] * (weights[item.terms] @ test[item.terms]))
    product += own * (np.linalg.norm(product) / max(np.linalg.norm(own), 1e-9) if product.any() else 1.0)
    basis, _ = np.linalg.qr(product)
    # The small matrix that acts on the basis as the whole one does; its eigenvectors order the directions.
    small = np.linalg.lstsq((basis.T @ test).T, (basis.T @ product).T, rcond=None)[0]
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    return (basis @ vectors[:, values.argsort()[::-1][:RANK]]).astype(np.float32)


def window_shape(length: int) -> tuple[int, int]:
    """Step in words, and steps in the longest window that is no longer than an item (the shortest has 12 words)."""
    step = STEP
    while length >= 6 * step:
        step *= 2
    return step, 3 if length < 4 * step else 4


class WordCounts:
    """Finds the places around which an item could stand, for items compared in windows of ``steps`` times ``step`` words.

    Of an item that stands there in order, a known share of the words must
    occur within reach. Function words count as present everywhere.
    """

    def __init__(self, items: list[Item], weights: np.ndarray, step: int, steps: int):
        self.step, self.width, self.block, self.items = step, step * steps, 4 * step, len(items)
        # A window is looked at with as many words on both sides as its item has.
        margin = max(len(item.terms) for item in items)
        self.before, self.after = -(-margin // self.block), (self.width + margin) // self.block + 1
        held = [[t for t in set(item.terms) if weights[t] > 0] for item in items]
        terms = np.array([t for own in held for t in own], int)
        order = terms.argsort(kind="stable")
        self.holders = np.repeat(np.arange(len(items)), [len(own) for own in held])[order]
        self.first = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        common = [sum(weights[t] == 0 for t in item.terms) for item in items]
        self.needed = np.array([np.ceil(LEAST_COMMON * len(i.terms) - 1e-6) - c for i, c in zip(items, common)])

    def blocks(self, terms: np.ndarray) -> np.ndarray:
        """For every block of the text, whether a window that starts in it can belong to an item."""
        count = -(-len(terms) // self.block)
        times = self.first[terms + 1] - self.first[terms]
        known = np.flatnonzero(times)
        times = times[known]
        begin = np.cumsum(times) - times
        holder = self.holders[np.repeat(self.first[terms[known]] - begin, times) + np.arange(times.sum())]
        cells = np.repeat(known // self.block, times) * self.items + holder
        found = np.bincount(cells, minlength=count * self.items).reshape(count, self.items)
        upto = np.pad(found, ((self.before + 1, self.after), (0, 0))).cumsum(axis=0, dtype=np.int32)
        return (upto[self.before + self.after + 1 :] - upto[:count] >= self.needed).any(axis=1)

    def passages(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """(text, start, end) of the stretches to search, with starts in whole steps."""
        first = np.cumsum([0, *map(len, texts)])
        open_ = np.pad(self.blocks(np.concatenate(texts).astype(int)).astype(int), 1)
        starts, ends = (np.flatnonzero(np.diff(open_) == way) * self.block for way in (1, -1))
        for start, end in zip(starts.tolist(), ends.tolist()):
            low, high = np.searchsorted(first, [start, end], side="right")
            for text in range(max(0, int(low) - 1), min(int(high), len(texts))):
                begin = max(0, start - int(first[text])) // self.step * self.step
                stop = min(len(texts[text]), end - int(first[text]) + self.width)
                if begin < stop:
                    yield text, begin, stop


def _windows(parts: np.ndarray, first: np.ndarray, steps: int) -> np.ndarray:
    """Unit vectors of the windows that start at each part and end after ``steps`` parts or with the text."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    sums = parts.copy()
    for k in range(1, steps):
        sums[:, :-k] += parts[:, k:]
        beyond = np.flatnonzero(left[:-k] <= k)
        sums[:, beyond] -= parts[:, beyond + k]
    sums /= np.sqrt(np.einsum("ij,ij->j", sums, sums)) + 1e-6
    return sums


class SimilarWindows:
    """Finds windows whose latent vector is near an item's."""

    def __init__(self, items: list[Item], weights: np.ndarray, table: np.ndarray):
        self.table = table
        self.wanted = np.array([table[:, item.terms].sum(axis=1) for item in items])
        self.wanted /= np.linalg.norm(self.wanted, axis=1, keepdims=True) + 1e-9
        shapes: dict[int, dict[int, list[int]]] = {}
        for number, item in enumerate(items):
            if len(item.terms) >= LEAST_WORDS:
                step, steps = window_shape(len(item.terms))
                shapes.setdefault(step, {}).setdefault(steps, []).append(number)
        self.groups = []
        for step, by_steps in shapes.items():
            several = max(1, COSINES * 4 * step // CHUNK)
            for steps, numbers in by_steps.items():
                for part in (numbers[low : low + several] for low in range(0, len(numbers), several)):
                    self.groups.append((steps, np.array(part), WordCounts([items[n] for n in part], weights, step, steps)))

    def find(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item, start, end, cosine) of the windows near an item."""
        for steps, numbers, counts in self.groups:
            passages = list(counts.passages(texts))
            if not passages:
                continue
            step = counts.step
            terms, part, first = _parts([texts[text][start:end] for text, start, end in passages], step)
            known = self.table.any(axis=0)[terms]
            windows = _windows(_group_sums(self.table, terms[known], part[known], int(first[-1])), first, steps)
            sought = self.wanted[numbers]
            several = max(1, COSINES // len(numbers))
            for low in range(0, windows.shape[1], several):
                cosines = sought @ windows[:, low : low + several]
                item, at = np.nonzero(cosines >= LEAST_COSINE)
                passage = np.searchsorted(first, at + low, side="right") - 1
                place = (at + low - first[passage]) * step
                for p, i, offset, cosine in zip(passage.tolist(), numbers[item].tolist(), place.tolist(), cosines[item, at].tolist()):
                    text, start, _ = passages[p]
                    yield text, i, start + offset, start + offset + steps * step, cosine


def _run_keys(terms: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` terms that start at each place."""
    keys = np.zeros(max(0, len(terms) - length + 1), np.uint64)
    for k in range(length):
        keys *= MULTIPLIER
        keys += terms[k : k + len(keys)]
    return keys


class VerbatimSearch:
    """Finds items that stand in a text word for word, by the hash of their rarest run of words."""

    def __init__(self, items: list[Item], weights: np.ndarray):
        self.terms = [np.array(item.terms, np.uint32) for item in items]
        self.runs: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for number, terms in enumerate(self.terms):
            length = min(len(terms), RUN)
            place = int(np.convolve(weights[terms], np.ones(length), "valid").argmax())
            key = int(_run_keys(terms[place : place + length], length)[0])
            self.runs.setdefault(length, {}).setdefault(key, []).append((number, place))
        self.sieves = {length: np.zeros(1 << 20, bool) for length in self.runs}
        for length, runs in self.runs.items():
            self.sieves[length][[key >> 44 for key in runs]] = True

    def find(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """(text, item, start) of every verbatim copy."""
        terms, first = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
        for length, runs in self.runs.items():
            keys = _run_keys(terms, length)
            places = np.flatnonzero(self.sieves[length][keys >> np.uint64(44)])
            for at, key in zip(places.tolist(), keys[places].tolist()):
                for number, place in runs.get(key, ()):
                    text = int(np.searchsorted(first, at, side="right")) - 1
                    start = at - place - int(first[text])
                    if start >= 0 and np.array_equal(texts[text][start : start + len(self.terms[number])], self.terms[number]):
                        yield text, number, start


MATCHES = "doc_id long, item_id long, cosine double, common_share double, answer_share double"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id and item_id of each benchmark item that a document holds, with the three measures.

    Null and empty texts match nothing. Items of fewer than eight words match
    verbatim copies only.
    Repeated documents give repeated matches. Empty tables give an empty
    result. Columns other than doc_id and text are not read.
    """
    items = read_benchmark(benchmark)
    if not items.items:
        return docs.sparkSession.createDataFrame([], MATCHES)
    dtype = "<u4" if len(items.vocabulary) >= 1 << 16 else "<u2"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = stored(texts.mapInArrow(_encoder(items.vocabulary), "doc_id long, terms binary"), "passage-terms")
    weights = term_weights(encoded, items, dtype)
    table = np.ascontiguousarray((latent_space(encoded, items, weights, dtype) * weights[:, None]).T)
    similar = SimilarWindows(items.items, weights, table)
    verbatim = VerbatimSearch(items.items, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _chunks(batches, dtype):
            best: dict[tuple[int, int], tuple] = {}
            for t, i, start in verbatim.find(texts):
                length = len(items.items[i].terms)
                least, margin = (LEAST_ANSWER, length) if length >= LEAST_WORDS else (1.0, PASSAGE)
                answer = items.items[i].answer_share(texts[t][max(0, start - margin) : start + length + margin])
                if answer >= max(least, best.get((t, i), (0, 0, 0))[2]):
                    best[t, i] = (1.0, 1.0, answer)
            for t, i, start, end, cosine in similar.find(texts):
                if (t, i) in best and best[t, i][1] >= 0.999:
                    continue
                sought = items.items[i]
                around = texts[t][max(0, start - len(sought.terms)) : end + len(sought.terms)]
                answer = sought.answer_share(around)
                common = sought.common_share(around) if answer >= LEAST_ANSWER else 0.0
                if common >= LEAST_COMMON and common > best.get((t, i), (0, 0))[1]:
                    best[t, i] = (cosine, common, answer)
            rows = [(ids[t], items.items[i].item_id, *found) for (t, i), found in best.items()]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                names = ["doc_id", "item_id", "cosine", "common_share", "answer_share"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return encoded.mapInArrow(search, MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Rows are told apart by the hash of their text, so ids may be null or
    repeated. Null texts stay, and so does every row if either table is empty.
    """
    own = F.xxhash64("text")
    found = benchmark_matches(docs.select(own.alias("doc_id"), "text"), benchmark)
    leaked = stored(found.select(F.col("doc_id").alias("_leaked")).distinct(), "contaminated")
    return docs.join(leaked, own == F.col("_leaked"), "left_anti")
