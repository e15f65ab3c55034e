"""Each training-data operator against a plain version, a round trip or held-out rows.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import random
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from casaflux.llm import (chunks, language, licences, mixing, near_duplicates, packing, personal_data, quality,
                          records, toxicity)
from casaflux.llm.tokens import TokenEncoder, vocabulary_path
from casaflux.storage import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = "river stone carry green window seven market quiet letter orange winter bridge candle forest".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(40) or ''}" for _ in range(n))


ODD = [None, "", " ", "a", "two  spaces and\ttab\n\nlines ", "é ñ 漢字 \U0001f600", "x" * 5000, prose(1, 3000), prose(2, 80), prose(2, 80)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "en", None if i % 4 else "s", None, "kept out") for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None), rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())


def plain_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


def test_token_encoder_matches_the_library():
    encoder = TokenEncoder(vocabulary_path(), remembered=5)
    rng = random.Random(7)
    pieces = ["a", "Bé", " ", " ", "\n", "\t", ".", "'s", "!", "7", "\u00a0", "\r", "\0", "\u2003"]
    texts = [*ODD, "  lead", "it's. we'll,", "1 2.5, 3", "wow!!!\nit's&&& x_y_ 'tis'", *("".join(rng.choices(pieces, k=12)) for _ in range(3000))]
    assert [np.frombuffer(ids, "<u4").tolist() + [0] for ids in encoder.encode(texts)] == [plain_ids(t) for t in texts]


def test_records_round_trip(spark, odd_docs, no_docs):
    folder = shared_folder(spark, "test-records")
    index = records.write_records(odd_docs, folder, vocabulary_path())
    assert index.count() == len(ODD) + 2
    rows = sorted(records.read_records(spark, folder).collect(), key=lambda r: r.start)
    order = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for row, doc in zip(rows, order, strict=True):
        ids = plain_ids(doc.text)
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = shared_folder(spark, "test-records")
    records.write_records(no_docs, empty, vocabulary_path())
    assert records.read_records(spark, empty).count() == 0


def test_damaged_record_is_noticed():
    data = bytearray(records.frame(7, np.array([5, 70_000], "<u4")))
    doc_id, ids = records.read_frame(io.BytesIO(bytes(data)))
    assert doc_id == 7 and ids.tolist() == [5, 70_000]
    data[20] ^= 1
    with pytest.raises(ValueError):
        records.read_frame(io.BytesIO(bytes(data)))


def test_fingerprints(spark, odd_docs, no_docs):
    texts = [text or "" for text in ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in chunks.compare_with_edits(docs).collect():
        text, after = texts[row.doc_id], texts[(row.doc_id + 1) % len(texts)]
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if row.doc_id == 8:
            assert row.near_next == 1.0
        if row.doc_id == 7:
            assert row.near_edited > 0.65 and row.near_next < 0.2
    assert chunks.compare_with_edits(odd_docs).count() == len(ODD) + 2
    assert chunks.compare_with_edits(no_docs).count() == 0


def test_chunks_survive_an_insertion():
    text = prose(3, 2000)
    assert chunks.containment(chunks.chunk_weights(text[3000:6000]), chunks.chunk_weights(text)) > 0.9
    assert chunks.containment(chunks.chunk_weights(""), chunks.chunk_weights(text)) == 0
    assert chunks.containment(chunks.chunk_weights(text), chunks.chunk_weights("new start " + text)) > 0.95


def test_quality_counts_and_verdicts(spark, odd_docs, no_docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    clean = [prose(i, 120) for i in range(30)]
    junk = [re.sub(r"\b ", "### ", text) for text in clean[:8]]
    texts = [*clean, *junk, "same words here " * 40, "line one\nline one\n" * 5, *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.judge(docs).collect():
        words = word.findall(texts[row.doc_id] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (texts[row.doc_id] or "").split("\n") if word.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        if row.doc_id < 40:
            assert row.kept == (row.doc_id < 30), row
    assert quality.judge(odd_docs).count() == len(ODD) + 2
    assert quality.judge(no_docs).count() == 0


def test_toxicity_learns_marked_words(spark, odd_docs, no_docs):
    bad = ["grumbleface", "snotnose", "dunderhead"]
    rows = [(i, prose(i, 60) + (f" {bad[i % 3]} " + prose(i + 900, 20) if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = {row.doc_id: row.predicted for row in toxicity.score(docs, model).collect()}
    assert sum(found[i] == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert all(0 <= row.score <= 1 for row in toxicity.score(odd_docs, model).collect())
    assert toxicity.score(no_docs, toxicity.fit(no_docs, labels)).count() == 0


def test_personal_data(spark, odd_docs, no_docs):
    text = ("write to ann.lee@mail.example.com, call +34 600 100 200, host 10.0.0.254 or 10.0.0.256, "
            "card 4111 1111 1111 1111 not 4111 1111 1111 1112, a@b.co_x@d.ee")
    found = personal_data.pattern_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in found] == [
        ("email", "ann.lee@mail.example.com"), ("email", "a@b.co"), ("email", "_x@d.ee"), ("ip", "10.0.0.254"),
        ("card", "4111 1111 1111 1111"), ("phone", "+34 600 100 200")]
    assert personal_data.pattern_spans("a" * 200_000 + "1" * 200_000) == []
    docs = spark.createDataFrame([(i, text, None, "s", 0) for i in range(20)], "doc_id long, text string, lang string, source string, n_chars long")
    field = personal_data.fit(docs)
    assert "ann.lee" not in personal_data.mask(docs, field).first().text
    assert personal_data.find_spans(odd_docs, field).count() == len(ODD) + 2
    assert personal_data.find_spans(no_docs, personal_data.fit(no_docs)).count() == 0


def test_similar_tokens_settle_each_other():
    alike = np.where(np.eye(5, dtype=bool), 3.0, -3.0)
    clear, unclear = np.array([0, 0, 0, 6.0, 0]), np.array([0, 0, 0, 0, 0.5])
    field = personal_data.RandomField({"clear": clear, "unclear": unclear}, np.stack([np.zeros((5, 5)), alike, alike]))
    text = "x1 " + "word " * 50 + "x1"
    places = [(0, 2), (len(text) - 2, len(text))]
    together = field.marginals(text, places, [["clear"], ["unclear"]])
    assert together[1].argmax() == 3
    assert field.marginals(text, places[:1], [["unclear"]])[0].argmax() == 4


def test_shortened_repeats_are_found_by_their_full_mention(spark):
    """All personal details here are made up for the test."""
    def letter(i: int) -> str:
        rng = random.Random(i)
        number = lambda n: "".join(rng.choices("0123456789", k=n))
        details = [f"+1 ({number(3)}) {number(3)}-{number(4)}", f"{rng.choice(WORDS)}.{number(2)}@mail.example.com",
                   ".".join(str(rng.randrange(100, 256)) for _ in range(4))]
        return f"{prose(i, 40)} {details[i % 3]} {prose(i + 1000, 40)}"

    docs = spark.createDataFrame([(i, letter(i)) for i in range(300)], "doc_id long, text string")
    field = personal_data.fit(docs)
    alone = personal_data.RandomField(field.weights, field.potentials * np.array([1, 0, 0])[:, None, None])
    found = {"field": 0, "alone": 0, "wrong": 0, "repeats": 0, "lookalikes": 0}
    for i in range(300, 420):
        text, places = personal_data.with_repeats(letter(i))
        spans, unlinked = field.spans(text)[1], alone.spans(text)[1]
        for kind, start, end in places:
            hit = lambda added: any(a < end and b > start and kind in (k, personal_data.OTHER) for k, a, b in added)
            if kind == personal_data.OTHER:
                found["lookalikes"] += 1
                found["wrong"] += hit(spans)
            else:
                found["repeats"] += 1
                found["field"] += hit(spans)
                found["alone"] += hit(unlinked)
    assert found["repeats"] > 80 and found["field"] >= 0.9 * found["repeats"]
    assert found["alone"] < 0.5 * found["field"]
    assert found["wrong"] <= 0.05 * found["lookalikes"]


def test_language(spark, odd_docs, no_docs):
    rng = random.Random(4)
    alphabets = {"aa": "abcdefg", "bb": "uvwxyzt"}
    make = lambda name: " ".join("".join(rng.choices(alphabets[name], k=5)) for _ in range(80))
    rows = [(i, make(name), name) for i, name in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.fit(docs.where("doc_id < 120"))
    found = {row.doc_id: row.lang_pred for row in language.identify(docs, network).collect()}
    assert sum(found[i] == name for i, _, name in rows[120:]) >= 78
    odd = {row.doc_id: row.lang_pred for row in language.identify(odd_docs, network).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" != odd[3]
    signs = spark.createDataFrame([(1, "½ 12 ② Ⅳ³"), (2, "½ a")], "doc_id long, text string")
    assert [row.lang_pred == "und" for row in language.identify(signs, network).orderBy("doc_id").collect()] == [True, False]
    assert language.identify(no_docs, language.fit(no_docs)).count() == 0


def test_packing_is_whole_and_certified(spark, odd_docs, no_docs):
    packed = packing.pack_documents(odd_docs, vocabulary_path(), capacity=256).toPandas()
    assert packed["length"].sum() == sum(len(plain_ids(row.text)) for row in odd_docs.collect())
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 256
    assert packed["sequence_id"].nunique() == packing.lower_bound(packed["length"].to_numpy(), 256)
    assert packing.pack_documents(no_docs, vocabulary_path()).count() == 0


def test_exchange_goes_on_while_it_saves(spark):
    rng = np.random.default_rng(5)
    rows = [(i, 0, 0, int(n), 0, 0) for i, n in enumerate(rng.integers(300, 900, 600))]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long, copy long")
    packed = packing.pack(pieces, 2048, group_rows=40).toPandas()
    alone = packing.best_fit_decreasing(sorted((row[3] for row in rows), reverse=True), 2048)[2]
    assert len(packed) == 600 and packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert packed["sequence_id"].nunique() <= 1.02 * len(alone)


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = np.sort(rng.integers(1, 101, 40))[::-1]
        assert packing.lower_bound(lengths, 100) <= len(packing.best_fit_decreasing(lengths.tolist(), 100)[2])


def test_budget_fit_matches_all_subsets():
    rng = random.Random(6)
    for _ in range(60):
        sizes = np.array(sorted(rng.sample(range(1, 40), 4)))
        counts = np.array([rng.randrange(1, 4) for _ in sizes])
        budget = rng.randrange(0, int((sizes * counts).sum()) + 1)
        taken = mixing.fit_budget(sizes, counts, budget, reserve=10_000)
        assert (taken <= counts).all() and (taken >= 0).all() and (taken * sizes).sum() <= budget


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 20 + i % 37), "abc"[min(2, i % 5)]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).toPandas()
    by_source = mixed.assign(taken=mixed["copies"] * mixed["size"]).groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all() and (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert abs(by_source["target"].sum() - 1.5 * by_source["size"].sum()) < 1e-3
    assert mixing.mix(odd_docs).count() == len(ODD) + 2 and mixing.mix(no_docs).count() == 0


def test_near_duplicates(spark, odd_docs, no_docs):
    base = [prose(i, 150) for i in range(20)]
    near = [" ".join("changed" if k == 70 else word for k, word in enumerate(text.split())) for text in base[:10]]
    docs = spark.createDataFrame(list(enumerate([*base, *near, base[0]])), "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicates(docs).collect()}
    assert found == {**{i: i for i in range(20)}, **{20 + i: i for i in range(10)}, 30: 0}
    odd = {row.doc_id: row.class_id for row in near_duplicates.near_duplicates(odd_docs).collect()}
    assert odd[8] == odd[9] == 8 and odd[7] == 7
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_copies_alike_only_through_their_original(spark):
    original = prose(5, 400).split()
    texts = [" ".join(original)]
    for i in range(300):
        words = list(original)
        for place in random.Random(i).sample(range(2, 398), 7):
            words[place] = f"edit{i}"
        texts.append(" ".join(words))
    first = near_duplicates.shingles(texts[0])
    alike = [i for i, text in enumerate(texts) if near_duplicates.alignment(first, near_duplicates.shingles(text), 0.8) >= 0.8]
    # The original has neither the smallest nor the largest id.
    docs = spark.createDataFrame([((i + 150) % 301, texts[i]) for i in alike], "doc_id long, text string")
    assert len(alike) > 250
    assert near_duplicates.near_duplicates(docs).select("class_id").distinct().count() == 1


def test_licences(spark, odd_docs, no_docs):
    texts = ["Released under the MIT License.", "Apache License, Version 2.0; under the mit license",
             "licensed under the GNU General Public License, version 3.", "the license of version 2 is gnu", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in licences.scan_licences(docs).collect()}
    assert [found[i].labels for i in range(5)] == ["mit", "apache-2,mit", "gpl-3", "", ""]
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 0, 5, "apache-2,mit")
    assert licences.scan_licences(odd_docs).count() == len(ODD) + 2 and licences.scan_licences(no_docs).count() == 0


@pytest.mark.parametrize("name, version, label", [
    ("General", "2", "gpl-2"), ("General", "3", "gpl-3"), ("Library General", "2", "lgpl-2"),
    ("Lesser General", "2.1", "lgpl-2.1"), ("Lesser General", "3", "lgpl-3"), ("Affero General", "3", "agpl-3")])
def test_gnu_file_headers(name, version, label):
    header = (f" * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {name} "
              f"Public License as published by\n * the Free Software Foundation, either version {version} of the License, or\n"
              " * (at your option) any later version.\n")
    index = licences.NoticeIndex()
    assert index.scan(header)[3] == [label]
    assert index.scan(header.replace("either ", ""))[3] == [label]
