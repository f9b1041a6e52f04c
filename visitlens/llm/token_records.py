"""Token ids as length-delimited binary records with a separate offset index.

A record file is a run of frames. Each frame holds one document's token ids:

    length          uint64, bytes of the ids
    length check    uint32, masked CRC-32 of the eight length bytes
    ids             little-endian uint16, or uint32 for large vocabularies
    ids check       uint32, masked CRC-32 of the ids

The checksums are masked (rotated, then offset) because a CRC over data that
itself holds CRCs detects little. The index, a Parquet table, names file,
offset and length of every frame, so a reader may take documents in any order.

Files are written inside tasks under names of their own. Only the index rows
of tasks that succeed are committed, so a retried task leaves no double record.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.storage import new_folder

HEADER = struct.Struct("<QI")
CHECK = struct.Struct("<I")
MASK_DELTA = 0xA282EAD8
INDEX_SCHEMA = "doc_id long, part int, file string, offset long, length long, first_token long, n_tokens long"
#: Distinct pieces of text whose ids a worker remembers, about 200 bytes each, and the characters of the longest.
REMEMBERED_PIECES, LONGEST_REMEMBERED = 1_000_000, 64


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record: length, its check, the payload and its check."""
    length = struct.pack("<Q", len(payload))
    return length + CHECK.pack(masked_crc(length)) + payload + CHECK.pack(masked_crc(payload))


def unframe(record: bytes) -> bytes:
    """The payload of one record; ValueError if a byte of it has changed."""
    length, length_check = HEADER.unpack_from(record)
    payload = record[HEADER.size : -CHECK.size]
    if length_check != masked_crc(record[:8]) or length != len(payload):
        raise ValueError("a record's length is damaged")
    if CHECK.unpack(record[-CHECK.size :])[0] != masked_crc(payload):
        raise ValueError("a record's token ids are damaged")
    return payload


def single_gaps(text: str) -> bool:
    """Whether all white space in a text is single spaces and line breaks between other characters."""
    return (
        text.replace("\n", "").isprintable()
        and not any(gap in text for gap in ("  ", "\n ", " \n", "\n\n"))
        and not text.startswith((" ", "\n"))
        and not text.endswith((" ", "\n"))
    )


def byte_letters() -> dict[int, int]:
    """The character that byte-level merge rules write for each byte: itself if visible, else one from U+0100 on."""
    hidden = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
    return {byte: 256 + n for n, byte in enumerate(hidden)}


class _KnownPieces(dict):
    """Token ids of pieces; a new piece is encoded when it is first asked for."""

    def __init__(self, tokenizer, dtype: np.dtype):
        self.tokenizer, self.merge, self.letters = tokenizer, tokenizer.model.tokenize, byte_letters()
        self.code = dtype.char
        self.marks = {mark: array(self.code, tokenizer.encode(mark, add_special_tokens=False).ids).tobytes() for mark in ",."}

    def __missing__(self, piece: str) -> bytes:
        mark = self.marks.get(piece[-1:])
        word = piece if mark is None else piece[:-1]
        if word.removeprefix(" ").isalpha():
            # A word of letters is one unit of the merge rules.
            unit = word.encode().decode("latin-1").translate(self.letters)
            ids = array(self.code, [token.id for token in self.merge(unit)]).tobytes() + (mark or b"")
        else:
            ids = array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        # The pieces met first are the frequent ones; they stay.
        if len(self) < REMEMBERED_PIECES and len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Byte-level BPE never merges across a single gap between words: a space
    opens the next piece, a line break stands alone. Nor does it merge a word
    with the full stop or comma after it. So texts are cut at their gaps, and
    only words not yet known go through the tokenizer. Texts with wider gaps go
    through it whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_pieces = type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel"
        self.known = _KnownPieces(self.tokenizer, self.dtype)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text; memory grows with the texts given at once."""
        regular = [self.by_pieces and single_gaps(text) for text in texts]
        marked = [t.replace("\n", "\0\n\0").replace(" ", "\0 ") if r else "" for t, r in zip(texts, regular)]
        cut = pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
        pieces = cut.flatten().dictionary_encode()
        ids = pa.array([self.known[piece] for piece in pieces.dictionary.to_pylist()], pa.large_binary())
        joined = ids.take(pieces.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[cut.offsets.to_numpy()].tolist() if len(joined) else [0]
        data = memoryview(joined.buffers()[2] or b"")
        return [bytes(data[a:b]) if r else self._whole(t) for t, r, a, b in zip(texts, regular, ends, ends[1:])]


@cache
def encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks of a worker."""
    return PieceEncoder(tokenizer_file)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts with about eight million characters, one text at least."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= 1 << 23:
            yield group
            group, size = [], 0
    if group:
        yield group


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        end = np.array([end_id], encode.dtype).tobytes()
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        name = f"part-{part:06d}-{uuid4().hex}.records"
        store.create_dir(base, recursive=True)
        offset = tokens = 0
        with store.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                offsets, lengths, firsts, counts = [], [], [], []
                for ids in (ids for group in _groups(batch.column("text").to_pylist()) for ids in encode.encode(group)):
                    payload = ids + end
                    record = frame(payload)
                    out.write(record)
                    offsets.append(offset)
                    lengths.append(len(record))
                    firsts.append(tokens)
                    counts.append(len(payload) // encode.dtype.itemsize)
                    offset += len(record)
                    tokens += counts[-1]
                n = len(offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([part] * n, pa.int32()),
                        pa.array([name] * n, pa.string()),
                        *(pa.array(x, pa.int64()) for x in (offsets, lengths, firsts, counts)),
                    ],
                    names=["doc_id", "part", "file", "offset", "length", "first_token", "n_tokens"],
                )

    return write


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, write record files in ascending document order, return the index.

    The index gains ``start``: the tokens of all documents before this one.
    A null text counts as empty and yields just ``end_id``. Repeated ids stay,
    each with its record, ordered by text hash; null ids come first. An empty
    table gives an empty index. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    index_path = f"{folder}/index"
    ordered.mapInArrow(_writer(f"{folder}/records", tokenizer_file, end_id), INDEX_SCHEMA).write.parquet(index_path)
    index = spark.read.schema(INDEX_SCHEMA).parquet(index_path)
    # One row per file: the running total needs no more than a small sort.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
    before = F.sum("_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(before, F.lit(0)).alias("_before"))
    return index.join(files, "part").withColumn("start", F.col("_before") + F.col("first_token")).drop("_before")


def map_token_records(
    index: DataFrame, folder: str, id_bytes: int, columns: str, use: Callable[[np.ndarray], tuple]
) -> DataFrame:
    """Read the indexed records, check them, and apply ``use`` to each array of ids.

    Keeps the columns of ``index`` and adds ``columns`` (a DDL string), one
    for each value that ``use`` returns. ``id_bytes`` is 2 or 4.
    """
    added = index.sparkSession.createDataFrame([], columns).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in [*index.schema.fields, *added.fields]])
    records, names = f"{folder}/records", [f.name for f in added.fields]
    dtype = np.dtype(f"<u{id_bytes}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(records)
        opened, source = None, None
        for batch in batches:
            values: list[tuple] = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != opened:
                    if source:
                        source.close()
                    opened, source = file, store.open_input_file(f"{base}/{file}")
                values.append(use(np.frombuffer(unframe(source.read_at(length, offset)), dtype)))
            arrays = [pa.array(list(column)) for column in zip(*values)] if values else []
            if arrays:
                yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *names])
        if source:
            source.close()

    return index.mapInArrow(read, schema)


def ids_checksum(ids: np.ndarray) -> tuple[int]:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def token_record_digests(docs: DataFrame, tokenizer_file: str, end_id: int = 2, id_bytes: int = 2) -> DataFrame:
    """Write ``docs`` as token records, read the files back and digest each document."""
    folder = new_folder(docs.sparkSession, "token-records")
    index = write_token_records(docs, folder, tokenizer_file, end_id)
    read = map_token_records(index, folder, id_bytes, "ids_crc32 long", ids_checksum)
    return read.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")
