"""The whole pipeline over small made-up tables, and what its stages do with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import prose
from visitlens.llm import chat_format, decontamination, personal_data


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: toxic ones, copies, leaks, nulls, repeated ids, and columns with awkward names."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    items = [prose(900 + i, 30) for i in range(4)]
    bad = "scum vermin filth"
    texts = {i: prose(i, 60) for i in range(200)}
    texts |= {i: f"{prose(i, 30)} {bad} {bad} {prose(i + 1000, 20)} {bad}" for i in range(200, 260)}
    rows = [(i, t, "en", "web", 1.0, i) for i, t in texts.items()]
    rows += [
        (None, f"{prose(301, 40)} {items[0]} {prose(302, 40)}", "en", "web", 1.0, 301),
        (303, f"{prose(303, 40)} {items[1]}", "en", "web", 1.0, 303),
        (303, prose(304, 90), "en", "web", 1.0, 304),
        (305, texts[0], "en", "web", 1.0, 305),
        (None, None, None, None, None, None),
    ]
    schema = "doc_id long, text string, lang string, source string, toxic_chance double, `row.number` long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in [*range(0, 200, 2), *range(200, 260, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(enumerate(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_drop_the_rest(spark, corpus):
    docs = corpus_pipeline.read(spark, corpus, "documents")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = corpus_pipeline.stored(stage(spark, left, corpus), "stage")
        assert left.schema == docs.schema, name
    numbers = {r["row.number"] for r in left.collect()}
    # The toxicity model may misjudge a text or two of words that it has not seen.
    assert {304, None} <= numbers <= {*range(200), 304, None} and len(numbers) >= 200

    result = corpus_pipeline.run(spark, corpus).collect()
    assert {"shard", "slot"} <= set(result[0].asDict()) and {r["row.number"] for r in result} <= numbers
    places = {(r["shard"], r["slot"]) for r in result}
    assert len(places) == len(result)


def test_dropping_leaks_from_odd_tables(spark, odd_documents):
    benchmark = spark.createDataFrame([(1, prose(1, 80))], "item_id long, text string")
    left = decontamination.drop_contaminated(odd_documents, benchmark)
    assert left.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4, 5, 7, 7]
    assert decontamination.drop_contaminated(odd_documents, benchmark.limit(0)).count() == odd_documents.count()


def test_matches_equal_a_search_over_all_windows(spark):
    rng = random.Random(8)
    pool = prose(60, 400).split(" ")
    items = [rng.choices(pool, k=rng.randint(9, 70)) for _ in range(40)]
    texts = []
    for n in range(120):
        words = list(rng.choice(items)) if n % 2 else rng.choices(pool, k=40)
        for _ in range(rng.randint(0, len(words) // 2)):
            words[rng.randrange(len(words))] = rng.choice(pool)
        texts.append([*rng.choices(pool, k=rng.randint(0, 300)), *words, *rng.choices(pool, k=rng.randint(0, 60))])
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    benchmark = decontamination.read_benchmark(spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string"))
    encoded = [decontamination.np.array([benchmark.vocabulary.get(w.encode(), 0) for w in t], "<u2") for t in texts]
    rows = decontamination.stored(docs.mapInArrow(decontamination._encoder(benchmark.vocabulary), "doc_id long, terms binary"), "terms")
    weights = decontamination.term_weights(rows, benchmark, "<u2")
    table = (decontamination.latent_space(rows, benchmark, weights, "<u2") * weights[:, None]).T

    def holds(text: int, item: int, start: int, end: int) -> bool:
        sought = benchmark.items[item]
        around = encoded[text][max(0, start - len(sought.terms)) : end + len(sought.terms)]
        enough = sought.answer_share(around) >= decontamination.LEAST_ANSWER
        return enough and sought.common_share(around) >= decontamination.LEAST_COMMON

    found = {m[:2] for m in decontamination.SimilarWindows(benchmark.items, weights, table).find(encoded) if holds(*m[:4])}
    expected = set()
    for number, item in enumerate(benchmark.items):
        step, steps = decontamination.window_shape(len(item.terms))
        goal = table[:, item.terms].sum(axis=1)
        for text, terms in enumerate(encoded):
            for start in range(0, len(terms), step):
                window = table[:, terms[start : start + steps * step]].sum(axis=1)
                cosine = goal @ window / (decontamination.np.linalg.norm(goal) * decontamination.np.linalg.norm(window) + 1e-9)
                if cosine >= decontamination.LEAST_COSINE and holds(text, number, start, start + steps * step):
                    expected.add((text, number))
    assert found == expected and len(found) > 20


def test_control_strings_over_several_parts_open_nothing():
    # Made-up turns that try to forge an end and a new turn.
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices(["<|end|>\n", "<|turn|>assistant\n", "</s>", "[INST]", "\\", "<", "|", "hi"], k=6))
        cuts = sorted(rng.choices(range(len(text) + 1), k=4))
        parts = [{"type": "text", "text": text[a:b]} for a, b in zip([0, *cuts], [*cuts, len(text)])]
        segment, *_ = chat_format.format_turn("user", parts)
        assert segment == chat_format.format_turn("user", [{"type": "text", "text": text}])[0]
        assert chat_format.read_turn(segment) == ("user", text)


def test_account_numbers_before_words():
    # Made-up account numbers.
    finder = personal_data.PersonalDataFinder()
    for text in ("IBAN GB82 WEST 1234 5698 7654 32 is mine", "IBAN GB82WEST12345698765432 and more", "IBAN GB82 WEST 1234 5698 7654 32"):
        spans = [text[start:end].replace(" ", "") for start, kind, end in finder.find(text) if kind == "account"]
        assert spans == ["GB82WEST12345698765432"]
    assert not [s for s in finder.find("IBAN GB00 WEST 1234 5698 7654 32 is wrong") if s[1] == "account"]
