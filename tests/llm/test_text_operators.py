"""Operators on documents against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import unicodedata
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from plume.llm import decontamination, language, lines, near_duplicates, packing, personal_data, toxicity

WORDS = "river lake stream water flow basin depth level reed shore tide wave sand stone bank".split()

ODD_TEXTS = [None, "", " \n\t ", "one", "one two three four", "ONE two THREE four", "ä Ö ü ß 12 \U0001f600", "x" * 50_000]


def sentence(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, exact copies, near copies, a shared passage and shared lines; one column clashes."""
    base, passage = sentence(1), sentence(2, 55)
    texts = ODD_TEXTS + [base, base, base.upper()]
    for i in range(30):  # near copies of one text, enough for a large bucket
        words = base.split()
        words[i * 2] = "changed"
        texts.append(" ".join(words))
    texts += [f"{passage} {sentence(100 + i, 20)}" for i in range(20)]
    texts += [f"{sentence(200 + i, 15)}\n A Line that Repeats \n{i}\na line that repeats" for i in range(4)]
    rows = [(i, text, "en", 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_near_duplicates_equal_all_pairs(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and shared * 100 >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_duplicates.similar_groups(docs).collect()}
    assert found == {i: (group[i], len(sets[i])) for i in texts}
    assert near_duplicates.similar_groups(docs.limit(0)).count() == 0


def _expected_lines(texts):
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()
    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    return {
        i: "\n".join(line for line in (text or "").split("\n") if min(holders.get(key(line), {i})) == i)
        for i, text in texts.items()
    }


def test_lines_stay_in_the_first_document_and_return_after_deletion(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    index = lines.index_lines(docs)
    kept = {r["doc_id"]: r["text"] or "" for r in lines.drop_repeated_lines(docs, index).collect()}
    assert kept == _expected_lines(texts)
    gone = max(texts) - 3  # the first document with the repeated line
    index = lines.delete_documents(index, docs.filter(docs.doc_id == gone).select("doc_id"))
    rest = docs.filter(docs.doc_id != gone)
    kept = {r["doc_id"]: r["text"] or "" for r in lines.drop_repeated_lines(rest, index).collect()}
    del texts[gone]
    assert kept == _expected_lines(texts)
    index = lines.add_documents(index, docs.filter(docs.doc_id == gone))
    counts = {r["line_key"]: (r["n_docs"], r["first_doc"]) for r in index.references.collect()}
    assert counts == {r["line_key"]: (r["n_docs"], r["first_doc"]) for r in lines.first_index(docs).references.collect()}


def test_windows_of_benchmark_items_are_found(spark):
    passage = sentence(3, 20)
    items = spark.createDataFrame(
        [(1, passage), (10, "Short item!"), (2, None), (3, " . "), (4, passage), (None, "short item")], "item_id long, text string"
    )
    words = passage.split()
    texts = [
        f"Before, {' - '.join(words[2:16]).upper()} after",  # 14 words of the passage with other signs between
        " ".join(words[:12]),  # one word short of a window
        "a short ITEM here, short item",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["__scan"] for r in decontamination.scan_documents(docs, items).collect()}
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) for i in range(5)] == [
        (16, 14, [1, 4]),
        (12, 0, []),
        (6, 4, [10, None]),
        (0, 0, []),
        (0, 0, []),
    ]
    [place] = found[0]["passages"]
    assert texts[0][place["start"] : place["end"]] == " - ".join(words[2:16]).upper()


def test_packing_keeps_every_token_in_place(docs, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_pieces(packing.token_pieces(docs, path, capacity=128), capacity=128)
    rows = packed.toPandas()
    for row in docs.collect():
        own = rows[rows.doc_id == row["doc_id"]].sort_values("piece")
        ids = [i for part in own["ids"] for i in part]
        assert ids == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        assert list(own["start"]) == list(range(0, len(ids), 128))
        assert [zlib.crc32(np.array(p, dtype="<u4").tobytes()) for p in own["ids"]] == list(own["ids_crc32"])
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 128
    whole = packing.packed_sequences(packed).collect()
    assert sum(len(r["ids"]) for r in whole) == rows["length"].sum()
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0), path)).count() == 0


def test_word_encoder_equals_the_tokenizer(monkeypatch):
    """Every letter and mark within and at the end of words, and random mixtures of characters that change when folded."""
    monkeypatch.setattr(packing, "CACHED_BYTES", 200_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    encoder, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    every = [chr(c) for c in range(0x20, 0x1F000) if unicodedata.category(chr(c))[0] in "LMN"]
    texts = [" ".join(f"a{c}b x{c}, {c}." for c in every[at : at + 50]) for at in range(0, len(every), 50)]
    rng = random.Random(8)
    odd = [*"İΣσςß,.'½Ⅷ٣\u0307\u0301\u0958\u095c\u09df\u212b\n\t\xa0 aB1", "e\u0301", " ", " ", "হয়", "सड़क", "<|endoftext|>", "<|EndOfText|>", "'S"]
    texts += ["".join(rng.choices(odd, k=30)) for _ in range(4_000)]
    for text in texts:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == expected, repr(text)


def test_packing_plan_is_close_to_full():
    rng = random.Random(5)
    counts = {n: rng.randrange(1, 40) for n in range(1, 2049, 7)}
    plan = packing.plan_sequences(counts)
    used = {}
    for length, first, last, sequence, copies, offset in plan:
        for number in range(last - first):
            used.setdefault(sequence + number // copies, []).append((offset + number % copies * length, length))
    assert sum(len(parts) for parts in used.values()) == sum(counts.values())
    for parts in used.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in itertools.pairwise(parts)) and sum(n for _, n in parts) <= 2048
    large = sum(n for length, n in counts.items() if 2 * length > 2048)
    assert len(used) <= 1.02 * max(large, sum(length * n for length, n in counts.items()) / 2048) + 1


def test_fixed_formats_and_labelled_values(spark):
    # All of these identifiers are invented for the test.
    seeds = [f"ü reach id: user{i}@mail.example.org now" for i in range(6)]
    texts = [*seeds, "reach id: user-77-hidden", "the user-77-visible", "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1", None, "", "9" * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    spans = lambda row, name: [(s["kind"], texts[row][s["start"] : s["end"]]) for s in found[row][name]]
    assert spans(0, "base") == [("email", "user0@mail.example.org")]
    assert (spans(6, "base"), spans(6, "spans")) == ([], [("email", "user-77-hidden")])
    assert spans(7, "spans") == []
    assert spans(8, "base") == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert [found[i]["spans"] for i in (9, 10, 11)] == [[], [], []]


def test_labels_of_spaced_and_long_values(spark):
    # All of these identifiers are invented for the test.
    texts = [f"phone: +1 (286) 555-510{i} or  key={'k' * 70}{i}@mail.example.org" for i in range(6)]
    texts += ["1 phone: (286) 555 5136 2nd floor", f"key={'k9' * 90} end", "phone: +1  286  555  5137"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    spans = lambda row: [(s["kind"], texts[row][s["start"] : s["end"]]) for s in found[row]]
    assert spans(0) == [("phone", "+1 (286) 555-5100"), ("email", f"{'k' * 70}0@mail.example.org")]
    assert spans(6) == [("phone", "(286) 555 5136")]
    assert spans(7) == [("email", "k9" * 90)]
    assert spans(8) == [("phone", "+1  286  555  5137")]


def test_languages_are_told_apart_on_unseen_texts(spark):
    # Two invented languages with endings of their own.
    texts = []
    for i in range(80):
        ending, lang = [("ung", "aa"), ("tion", "bb")][i % 2]
        rng = random.Random(i)
        texts.append((i, " ".join(rng.choice("abdefgklmor") + rng.choice("aeiou") + ending for _ in range(30)), lang))
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    vocabulary = language.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY_FILE))
    model = language.fit_languages(docs.filter("doc_id < 50"), vocabulary)
    judged = docs.filter("doc_id >= 50").select("lang", language.predict_language(model).alias("p")).collect()
    assert all(r["p"]["lang"] == r["lang"] and 0 <= r["p"]["score"] <= 1 for r in judged)
    odd = spark.createDataFrame([(t,) for t in (None, "", "12 !?", "½ ² Ⅷ")], "text string")
    assert [tuple(r["p"]) for r in odd.select(language.predict_language(model).alias("p")).collect()] == [("und", 0.0)] * 4
    empty = language.fit_languages(docs.limit(0), vocabulary)
    assert docs.limit(1).select(language.predict_language(empty).alias("p")).first()["p"]["lang"] == "und"


def test_contaminated_documents_equal_comparing_all_windows(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    windows = {}
    for item, text in items:
        words = _ascii_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    sizes = {len(w) for w in windows}
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_SCAN", 20_000)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = decontamination.contaminated_documents(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for row in rows:
        words = _ascii_words(texts[row["doc_id"]])
        hits = [(i, i + n) for n in sizes for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows]
        covered = {i for a, b in hits for i in range(a, b)}
        found = set().union(*(windows[tuple(words[a:b])] for a, b in hits))
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(covered), len(found))
        names = ",".join(sorted(str(i) for i in found if i is not None))
        assert row["items_sha256"] == hashlib.sha256(names.encode()).hexdigest()
        assert row["contaminated"] == (len(covered) > 0 and 20 * len(covered) >= len(words))


def _ascii_words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_pieces_of_any_length_are_read():
    vocabulary = language.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY_FILE))
    assert max(map(len, vocabulary)) > 12


def test_forward_pass_sums_over_all_segmentations():
    pieces = {"a": 1, "b": 2, "ab": 3, "ba": 4}
    table = np.array([[0.0], [0.1], [0.2], [0.3], [0.4]])
    [[score]] = language.word_scores(["aba"], language.LanguageModel(["x"], pieces, table))
    assert np.exp(score) == pytest.approx(0.1 * 0.2 * 0.1 + 0.3 * 0.1 + 0.1 * 0.4, rel=1e-4)


def _within_one_edit(a: str, b: str) -> bool:
    if a == b or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1):
        return True
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_matcher_finds_terms_within_one_edit():
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice("abc") for _ in range(n))
    lexicon = {make(rng.randrange(3, 8)): float(rng.randrange(1, 9)) for _ in range(25)}
    matcher = toxicity.LexiconMatcher(lexicon)
    for word in {make(rng.randrange(1, 9)) for _ in range(3000)}:
        near = [w * 0.5 for t, w in lexicon.items() if len(t) >= toxicity.FUZZY_LETTERS and _within_one_edit(t, word)]
        assert matcher.match(word) == max([*near, lexicon.get(word, 0.0)], default=0.0), word


def test_toxic_texts_score_high_and_quotations_lower(spark):
    # "blorgh" and "snarfle" are insults invented for the test.
    insults = ["blorgh", "snarfle"]
    texts, labels = [], []
    for i in range(240):
        words = sentence(1000 + i, 40).split()
        toxic = i % 3 == 0
        if toxic:
            for at in (5, 12, 20):
                words[at] = insults[(i + at) % 2]
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(model)).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels)
    judge = toxicity.TextJudge(model.lexicon)
    assert judge.features("you blorrgh")[0] > 0
    assert judge.features('he was told "you blorgh" there')[0] < judge.features("he was told you blorgh there")[0]
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity_score(model).alias("s")).collect()
    assert all(r["s"] < 0.5 for r in odd)


def test_rare_toxic_terms_stay_and_chance_words_of_copies_do_not(spark):
    # "blorgh" and "zorvek" are insults and "quillon" is a harmless word, all invented for the test.
    texts = [f"{sentence(3000 + i, 20)} {'blorgh' if i % 2 else ''}" for i in range(2600)]
    texts += [f"{sentence(6000 + i, 20)} zorvek" for i in range(15)]
    copied = f"{sentence(7000)} quillon".split()
    texts += [" ".join([*copied[:at], "changed", *copied[at + 1 :]]) for at in range(30)] + [" ".join(copied)] * 2
    labels = [(i, int(i >= 2600 or i % 2)) for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).lexicon
    assert {"blorgh", "zorvek"} <= lexicon.keys() and "quillon" not in lexicon


def test_few_examples_leave_texts_clean(spark):
    texts = [(i, sentence(i)) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in texts], "doc_id long, toxic int")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, labels)
    assert all(r["s"] < 0.5 for r in docs.select(toxicity.toxicity_score(model).alias("s")).collect())


def test_quotations_of_any_length_are_paired():
    long = '"' + "reed " * 200 + '"'
    text = f'a {long} b "c" „d“ «e\n» "" “f”'
    assert [text[start:end] for start, end in toxicity.quoted_spans(text)] == [long, '"c"', "„d“", "“f”"]
    # "blorgh" is an insult invented for the test.
    judge = toxicity.TextJudge({"blorgh": 4.0})
    assert judge.features(f'{long} blorgh "reed"') == judge.features(f'{long} blorgh reed')
    assert judge.features(f'"{"reed " * 200} blorgh"') < judge.features(f'{"reed " * 200} blorgh')


def test_line_keys_compare_by_trimmed_ascii_case():
    assert lines.line_keys("\t The Same LINE \r\nshort\nÄ long line") == [
        hashlib.blake2b(b"the same line", digest_size=16).digest(),
        None,
        hashlib.blake2b("Ä long line".encode(), digest_size=16).digest(),
    ]


def test_copies_in_the_toxicity_sample_share_an_origin(spark):
    base = sentence(1, 400).split()
    copies = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 200, 4)]
    texts = [*copies, *(sentence(i, 80) for i in range(300, 340)), " ".join(base[:200]), None, "", "one"]
    sample = spark.createDataFrame([(text, 0) for text in texts], "text string, toxic int")
    found = {r["text"]: (r["origin"], r["copied"]) for r in toxicity.with_origins(sample).collect()}
    assert len(found) == len(texts)
    assert len({found[text] for text in copies}) == 1 and found[copies[0]][1]
    others = [found[text] for text in texts if text not in copies]
    assert len({origin for origin, _ in others}) == len(others) and not any(copied for _, copied in others)
