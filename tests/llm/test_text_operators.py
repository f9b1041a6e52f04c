"""Operators on texts against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from tests.llm.conftest import prose
from visitlens.llm import chat_format, decontamination, fuzzy_hash, language_id, personal_data, token_records, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_token_records_round_trip(spark, odd_documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    found = token_records.token_record_digests(odd_documents, TOKENIZER).orderBy("start").collect()
    rows = odd_documents.select("doc_id", "text").collect()
    start = 0
    for row, want in zip(found, sorted(rows, key=lambda r: r["doc_id"]), strict=True):
        ids = [*plain.encode(want["text"] or "", add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids_crc32"]) == (want["doc_id"], start, len(ids), checksum)
        start += len(ids)


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(b"abcdef"))
    assert token_records.unframe(bytes(record)) == b"abcdef"
    for place in range(len(record)):
        damaged = bytearray(record)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(damaged))


def test_pieces_encode_like_whole_texts():
    encoder = token_records.PieceEncoder(TOKENIZER)
    rng = random.Random(1)
    parts = ["a", "the", "é", ".", ",", " ", " ", "  ", "\n", "'s", "12", "!", "\t", "<|endoftext|>", "\xa0", "_", "中", "²"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == [e.ids for e in whole]


BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """The base kinds by plain patterns."""
    found = []
    for kind, pattern in BASE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": lambda: True,
                "ip": lambda: all(int(part) <= 255 for part in match[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]
            if valid():
                found.append((match.start(), kind, match.end()))
    return sorted(found, key=lambda s: (s[0], list(BASE_PATTERNS).index(s[1])))


def test_personal_data_equals_patterns():
    finder, rng = personal_data.PersonalDataFinder(), random.Random(3)
    parts = ["1", "2", "25", "9", ".", ".", "@", "a", "-", "+", " ", "(", ")", "x.y", "b@", "444", "٣", "é", "\n", "4111111111111111"]
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 24)))
        assert [s for s in finder.find(text) if s[1] in personal_data.BASE_KINDS] == base_spans(text)


def test_personal_data_grows_urls_and_accounts(odd_documents):
    # Made-up address and account numbers.
    text = "See https://example.org/a?b=1. IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678; IBAN GB00 WEST 1234 5698 7654 32"
    found = [(kind, text[start:end]) for start, kind, end in personal_data.PersonalDataFinder().find(text) if kind in ("url", "account")]
    assert found == [("url", "https://example.org/a?b=1"), ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "12345678")]
    assert personal_data.personal_data_report(odd_documents).count() == odd_documents.count()


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) << bit for bit in range(64))


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [prose(i, rng.choice([0, 1, 3, 4, 40, 300])) for i in range(60)]
    for base in texts[:30]:
        words = base.split(" ")
        words[rng.randrange(len(words))] = "other"
        texts += [" ".join(words), base]
    rows = [(i, t) for i, t in enumerate([*texts, None, "É A\tb\n\nC d"])]
    prints = [brute_fingerprint(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    found = fuzzy_hash.near_duplicate_report(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["fingerprint"], r["component_id"]) for r in found] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_one_row_of_each_group_stays_without_or_with_repeated_ids(spark):
    one, two, three, four = (prose(i, 60) for i in range(4))
    rows = [(None, one, "a"), (None, two, "a"), (5, two, "a"), (7, three, "a"), (7, three, "a"), (7, three, "b"), (7, four, "a"), (None, None, None)]
    kept = fuzzy_hash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted([(0, one), (5, two), (7, three), (7, four), (0, "")])


def test_fuzzy_keys_miss_no_pair():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = values.copy()
    for i in range(len(near)):
        for bit in rng.choice(64, 4, replace=False):
            near[i] ^= np.uint64(1 << int(bit))
    keys = [set(zip(*(x.tolist() for x in fuzzy_hash.fuzzy_keys(v, 4)))) for v in (values, near)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(values)))


def test_chunked_groups_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_hash, "CHUNK", 4)
    rows = [(i,) for i in [0, *(1 << b for b in range(20)), *(3 << b for b in range(20))]]
    links = fuzzy_hash.linked_fingerprints(spark.createDataFrame(rows, "fingerprint long"))
    from visitlens.operators.graph import connected_components

    found = connected_components(links).collect()
    assert len(found) == len(rows) and {r["component"] for r in found} == {0}


def test_chat_turns_read_back():
    rng = random.Random(2)
    parts = ["\\", "<|", "<", "|", "</s>", "a", "[INST]", "end|>", "\n", "<|end|>\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=8))
        content = [{"type": "text", "text": text}, {"type": "image", "uri": "x.png", "tokens": None}, {"type": "text", "text": "b"}]
        segment, start, end, attachments = chat_format.format_turn("assistant", content)
        assert chat_format.read_turn(segment) == ("assistant", f"{text}<|image:0|>b")
        assert (segment[start:end].endswith("<|image:0|>b"), attachments[0]["tokens"]) == (True, 576)


def test_conversation_parts_number_attachments(spark):
    # Made-up turns.
    rows = [
        (1, 1, "assistant", [("text", "ok", None, None)]),
        (1, 0, "user", [("image", None, "a.png", None), ("audio", None, "b.wav", 10), ("text", None, None, None)]),
        (1, 2, "user", [("document", None, "c.pdf", None)]),
        (None, None, None, None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat_format.PARTS_TYPE}")
    segments = chat_format.format_conversations(turns)
    found = [r["segment"] for r in segments.filter("conv_id = 1").orderBy("position").collect()]
    assert "".join(found) == (
        "<|turn|>user\n<|image:0|><|audio:1|><|end|>\n<|turn|>assistant\nok<|end|>\n<|turn|>user\n<|document:2|><|end|>\n"
    )
    digests = {r["conv_id"]: r for r in chat_format.conversation_digests(segments).collect()}
    assert (digests[1]["loss_chars"], digests[1]["attachment_tokens"], digests[None]["n_turns"]) == (2, 576 + 10 + 1024, 1)


def test_benchmark_passages_are_found(spark, odd_documents):
    items = [(i, prose(100 + i, 40)) for i in range(5)] + [(9, None), (10, "too short")]
    words = items[1][1].split(" ")
    reworded = " ".join(w if i % 7 else "another" for i, w in enumerate(words))
    rows = [
        (1, f"{prose(1, 300)} {items[0][1]} {prose(2, 10)}"),
        (2, f"{prose(3, 33)} {reworded} {prose(4, 500)}"),
        (3, prose(5, 800)),
        (4, items[2][1].upper()),
        (5, " ".join(sorted(items[3][1].split(" ")))),
        (6, None),
        (7, " ".join(items[4][1].split(" ")[:15])),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 0), (2, 1), (4, 2)}
    assert decontamination.benchmark_matches(odd_documents, benchmark).count() == 0
    assert decontamination.benchmark_matches(odd_documents, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_matches(odd_documents.limit(0), benchmark).count() == 0


def test_short_copies_are_found_for_a_large_benchmark(spark):
    rng = random.Random(11)
    pool = prose(50, 3000).split(" ")
    items = [(i, " ".join(rng.choices(pool, k=rng.randint(8, 20)))) for i in range(1200)]
    copies = {i: items[i][1] for i in range(0, 1200, 4)}
    reworded = {i: " ".join("another" if n == 2 else w for n, w in enumerate(items[i][1].split(" "))) for i in range(1, 1200, 4)}
    rows = [(i, " ".join([*rng.choices(pool, k=rng.randint(20, 90)), text, *rng.choices(pool, k=50)])) for i, text in (copies | reworded).items()]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert all((i, i) in found for i in copies)
    assert sum((i, i) in found for i in reworded) >= 0.95 * len(reworded)
    assert all(doc == item for doc, item in found)


def test_items_of_few_words_match_word_for_word_beside_their_answer(spark):
    items = [(1, "Who wrote it?", "old Bado"), (2, "name the river", None), (3, "?", None)]
    rows = [
        (1, f"{prose(1, 40)} who wrote it: old Bado {prose(2, 40)}"),
        (2, f"{prose(3, 40)} who wrote it {prose(4, 40)} old bado"),
        (3, "who never wrote it, old bado"),
        (4, "Name the river"),
        (5, "name the rivers"),
    ]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string, answer string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (4, 2)}


def test_toxicity_on_held_out_texts(spark, odd_documents):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = prose(i, rng.randint(20, 200)).split(" ")
        toxic = i % 4 == 0
        for place in range(0, len(words), 12) if toxic else []:
            words[place] = "grumblefoo" + rng.choice(["s", "ing", "ed", "er"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(docs.select("doc_id", "text"), docs.filter("doc_id < 200").select("doc_id", "toxic"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    held_out = toxicity.grade_severity(docs.filter("doc_id >= 200"), model).collect()
    right = [(r["toxic_chance"] >= 0.5) == (r["toxic"] == 1) for r in held_out]
    assert sum(right) >= 0.97 * len(right)
    odd = toxicity.grade_severity(odd_documents, model)
    assert odd.count() == odd_documents.count() and odd.filter("toxic_chance IS NULL").count() == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = language_id.Network.new(3, rng)
    for name in ("by_byte", "recurrent", "output", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    windows, labels = rng.integers(0, 256, (10, 5)).astype(np.uint8), np.array([0, 1, 2, 0, 1])

    def loss() -> float:
        return -np.log(language_id.position_probabilities(net, windows)[:, labels, np.arange(5)]).sum() / 50

    for values, grads in zip(net.parameters(), language_id._gradients(net, windows, labels, 1 / 5)):
        place = np.unravel_index(np.abs(grads).argmax(), grads.shape)
        middle = values[place]
        values[place] = middle + 1e-3
        above = loss()
        values[place] = middle - 1e-3
        assert (above - loss()) / 2e-3 == pytest.approx(grads[place], rel=1e-3)
        values[place] = middle


def test_languages_of_held_out_documents(spark, small_dir, odd_documents):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language_id.document_languages(docs).filter("held_out").join(docs, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    odd = {r["doc_id"]: r for r in language_id.document_languages(odd_documents).collect()}
    assert {odd[i]["lang_pred"] for i in (2, 3, 4)} == {"und"} and all(0 <= r["score"] <= 1 for r in odd.values())
    assert language_id.document_languages(odd_documents.limit(0)).count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(i, prose(i, 5), "en") for i in range(6000)] + [(6000 + i, "слово и дело", "ru") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.fit_languages(docs, rows=20).languages == ["en", "ru"]
