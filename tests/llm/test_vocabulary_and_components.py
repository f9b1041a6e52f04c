"""Byte-pair encoding, the filter audit and whitening against plain computations."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
import tiktoken

from tests.llm.conftest import prose
from visitlens.llm import byte_pairs, filter_audit, whitening


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    ranks = byte_pairs.vocabulary(ranks_file).ids
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def awkward_texts() -> list[str]:
    """Made-up texts: long words, repeated letters, all scripts, gaps and signs."""
    rng = random.Random(3)
    letters = ["".join(rng.choices("theinganuorsd ", k=rng.randint(1, 900))) for _ in range(120)]
    scripts = ["".join(chr(rng.choice((rng.randint(1, 0x2FFF), 0x1F600))) for _ in range(200)) for _ in range(60)]
    return [
        "", " ", "\n\n a", "a" * 5000, "ab" * 700, "é" * 700, "!?" * 400, " " * 900 + "x", "<|endoftext|>", "I'll we've\r\n\tx",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)), "天地玄黄" * 300, *letters, *scripts,
    ]


def test_ids_equal_the_library(library, ranks_file):
    texts = awkward_texts()
    found = byte_pairs.vocabulary(ranks_file).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode_ordinary(t) for t in texts]


def test_long_pieces_merge_like_short_ones(ranks_file):
    known, rng = byte_pairs.vocabulary(ranks_file), random.Random(4)
    for _ in range(200):
        ids = known.bytes[np.frombuffer(bytes(rng.choices(b"aeinrst", k=rng.randint(2, 120))), np.uint8)]
        row = known.merge_rows(ids[None])[0]
        assert known.merge_long(ids).tolist() == row[row != known.size].tolist()


def test_encoding_digests(spark, odd_documents, library, ranks_file):
    found = {tuple(r) for r in byte_pairs.encoding_digests(odd_documents, ranks_file).collect()}
    expected = set()
    for row in odd_documents.collect():
        text = row["text"] or ""
        ids = library.encode_ordinary(text)
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), text.encode())]
        expected.add((row["doc_id"], len(ids), *digests))
    assert found == expected
    assert byte_pairs.encoding_digests(odd_documents.limit(0), ranks_file).count() == 0


def test_unknown_ids_are_refused(ranks_file):
    import pyarrow as pa

    with pytest.raises(ValueError, match="not in the vocabulary"):
        byte_pairs.vocabulary(ranks_file).decode(pa.array([np.array([50_300], "<u4").tobytes()], pa.binary()))


def audited_documents(spark):
    """Made-up documents that fail each filter alone and together, with copies, nulls and repeated rows."""
    few, long_ = prose(1, 20), prose(2, 260)
    texts = [long_, long_, few, few.upper(), long_ + " #", "a b " * 200, "A b| " * 150, None, "", " \t\n", "x y " * 250, prose(9, 200)]
    rows = [(n, text, lang, n) for n, text in enumerate(texts) for lang in [(None, "en", "de")[n % 3]]]
    rows += [rows[0], (20, long_, "de", 0), (None, long_, "en", 0), (None, "alone", "en", 0), (None, "alone", "en", 0)]
    labels = [(n, n % 2, (n // 2) % 2) for n in range(0, 12)] + [(3, 0, 1), (4, None, None), (99, 1, 1)]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, lang string, part int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def plain_audit(docs: pd.DataFrame, labels: pd.DataFrame) -> set[tuple]:
    """Every order run filter by filter over all documents."""
    good, toxic = ({int(i) for i in labels.doc_id[labels[c] == 1]} for c in ("quality", "toxic"))
    first: dict[str, float] = {}
    numbered = [(float("inf") if pd.isna(i) else int(i), t or "", g or "") for i, t, g in zip(docs.doc_id, docs.text, docs.lang)]
    for i, text, _ in numbered:
        first[text] = min(i, first.get(text, i))
    rows = []
    for i, text, part in numbered:
        words = text.encode().split()
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": first[text] < i,
        }
        rows.append((i, part, {f for f, failed in fails.items() if failed}))
    found = []
    for part in {part for _, part, _ in rows}:
        total = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = [(i, fails) for i, p, fails in rows if p == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                failing = sum(name in fails for _, fails in everything)
                alone = sum(fails == {name} for _, fails in everything)
                total[name] += len(gone)
                lost = (sum(i in good for i in gone), sum(i in toxic for i in gone))
                steps.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), alone, *lost))
        found += [(*row, total[row[1][row[2] - 1]]) for row in steps]
    return set(found)


def test_filter_audit(spark):
    docs, labels = audited_documents(spark)
    found = filter_audit.filter_interactions(filter_audit.document_failures(docs), labels)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == 3 * 120 * 5
    assert set(rows) == plain_audit(docs.toPandas().astype({"text": object}).where(lambda d: d.notna(), None), labels.toPandas())
    assert filter_audit.filter_interactions(filter_audit.document_failures(docs.limit(0)), labels).count() == 0


def test_whitening(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((300, 40)) * rng.uniform(0.1, 1, 40)).astype(np.float32)
    rows = [(n, row.tolist(), 1) for n, row in enumerate(data)] + [(0, data[0].tolist(), 1)]
    odd = [(900, None, 1), (901, [float("nan")] * 40, 1), (902, [None] + [0.5] * 39, 1), (903, [float("inf")] * 40, 1), (904, [1.0], 1), (905, [], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(5)
    found = whitening.whiten(vectors, components=32).toPandas().sort_values(["vec_id", "component"], kind="stable")
    assert len(found) == 301 * 32 and set(found.vec_id) == set(range(300))

    x = np.floor(64 * np.vstack([data, data[:1]]).astype(float)).astype(np.int64) + 1_000_000
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    white = centred @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    once = found.drop_duplicates(["vec_id", "component"])
    assert once.deviation.to_numpy().reshape(300, 32)[:, 0].tolist() == deviation[:300].tolist()
    got = once.whitened.to_numpy().reshape(300, 32)
    signs = np.sign((got * white[:300]).sum(axis=0))
    np.testing.assert_allclose(got * signs, white[:300], atol=1e-9)
    np.testing.assert_allclose(once.explained[:32], values[::-1][:32] / values.sum(), rtol=1e-10)
    assert set(found.n) == {301} and found.identity_error.max() < 1e-10


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 0.1]), (2, [0.5, 0.1])], schema)).count() == 0
    # Two vectors differ along one line only.
    found = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.1]), (2, [0.9, 0.1])], schema)).collect()
    assert [(r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in found] == [(1, 1, 1.0), (2, 1, 1.0)]


def test_many_dimensions_converge():
    rng = np.random.default_rng(6)
    data = rng.standard_normal((300, 400)) * rng.uniform(0.1, 1, 400)
    matrix = data.T @ data / 300
    values, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, 400, 20)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:20], rtol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-11)
