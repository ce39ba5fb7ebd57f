"""Corpus operators on small made-up texts, compared with direct computations."""

import math
import hashlib
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from changeflow.llm import chunks, languages, packing, pieces, suffixes, token_files, toxicity
from changeflow.llm.tokens import byte_encoder, tokenizer_text

SCHEMA = "doc_id long, text string, n long, cuts string, kept string, root long, score string"
WORDS = "river stone walk light under seven cloud paper green north table quiet music early bread window garden copper".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "er"]) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 120), prose(2, 60)
    texts = [
        base,
        base,
        base.replace("river", "lake", 1),
        prose(3, 80) + " " + passage + " " + prose(4, 80),
        prose(5, 90) + " " + passage,
        "The The " * 200,
        "",
        None,
        " \t\n ",
        "one two",
        "ONE Two",
        "été 漢字 🙂 " * 30,
        prose(6, 9000),
        "x" * 5000,
    ]
    return [(i * 3, t) for i, t in enumerate(texts)] + [(None, base), (0, base)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The other columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, 1, "a", "b", 2, "c") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(rows, length):
    """Bytes of each document in strings that start earlier, by looking every string up."""
    seen, out = set(), {}
    for doc, text in sorted({r for r in rows if r[0] is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        marks = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                marks[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        out[doc] = (data, marks)
    return out


def test_repeated_strings_equal_a_full_search(docs, rows, empty):
    rows = [r for r in rows if r[0] is not None][:-1]
    plain = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in suffixes.cut_digests(suffixes.without_repeated_strings(plain)).collect()}
    for doc, (data, marks) in covered(rows, suffixes.LENGTH).items():
        kept = bytes(b for b, gone in zip(data, marks) if not gone)
        assert (found[doc].n_bytes, found[doc].n_removed, found[doc].n_spans) == (len(data), sum(marks), len(re.findall(b"\1+", marks)))
        assert found[doc].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert suffixes.without_repeated_strings(empty).count() == 0


def test_repeated_rows_keep_their_text(spark):
    one, two, passage = prose(30, 60), prose(31, 60), prose(32, 60)
    rows = [(1, one), (1, one), (2, two + passage), (2, passage + two[:90]), (3, "new " + one), (3, "new " + one), (4, passage)]
    docs = spark.createDataFrame([(i, t, "a", 1, "b", len(t)) for i, t in rows], "doc_id long, text string, cuts string, kept int, cut_here string, n_chars int").repartition(4)
    left = suffixes.with_first_strings(docs).collect()
    # One of the two texts with id 2 comes first and is whole; only the other one loses the passage.
    assert sorted((r.doc_id, r.text) for r in left if r.doc_id != 2) == [(1, one), (1, one), (3, "new "), (3, "new "), (4, "")]
    second = sorted(r.text for r in left if r.doc_id == 2)
    assert second in (sorted([two + passage, two[:90]]), sorted([two, passage + two[:90]]))
    assert all((r.cuts, r.kept, r.cut_here, r.n_chars) == ("a", 1, "b", len(r.text)) for r in left)
    found = chunks.without_repeated_chunks(docs).collect()
    assert all(r.n_removed == 0 for r in found if r.doc_id == 1) and all(r.n_removed > 100 for r in found if r.doc_id in (3, 4))
    assert sum(r.n_removed == 0 for r in found if r.doc_id == 2) == 1


def test_texts_stay_readable_after_cuts(docs):
    changed = suffixes.with_first_strings(docs)
    assert changed.columns == docs.columns and changed.count() == docs.count()
    assert {r.doc_id for r in changed.where("text is null").collect()} == {21}


def test_repeated_chunks_remove_the_later_passage_alone(docs, rows, empty):
    found = {r.doc_id: r for r in chunks.without_repeated_chunks(docs.where("doc_id > 0")).collect()}
    assert found[6].n_removed > 0.7 * found[6].n_bytes
    assert found[9].n_removed == 0 and 200 < found[12].n_removed <= len(prose(2, 60)) + 2
    assert found[36].n_removed == 0 and found[36].kept == prose(6, 9000)
    assert chunks.without_repeated_chunks(empty).count() == 0


def test_chunk_borders_resist_insertions():
    text = prose(7, 400).encode()
    ends = [chunks.borders(np.frombuffer(t, dtype=np.uint8), np.array([0, len(t)])) for t in (text, b"new words " + text)]
    assert len(set(ends[0]) - set(ends[1] - 10)) <= 3


def groups_by_definition(rows):
    sets, root = {}, {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        root[doc] = doc
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


def test_packing_keeps_every_token_without_padding(docs, rows, empty):
    out = packing.pack_documents(docs, tokenizer_text()).toPandas()
    encode = byte_encoder(tokenizer_text())
    for doc, text in {r for r in rows if r[0]}:
        own = out[out.doc_id == doc].sort_values("start")
        ids = encode(text).astype("<u4").tobytes() + b"\1\0\0\0"
        assert b"".join(own.ids) == ids and set(own.doc_tokens) == {len(ids) // 4}
    for _, parts in out.sort_values("offset").groupby("sequence_id"):
        assert parts.offset.tolist() == [0, *parts.length.cumsum().tolist()[:-1]]
    sizes = out.groupby("sequence_id").length.sum()
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes)
    assert packing.pack_documents(empty, tokenizer_text()).count() == 0


def test_tail_plan_uses_up_a_regular_histogram():
    table = packing.length_combinations(8, 3)
    planned, left = packing.plan_tails(np.array([5, 3] * 10 + [4, 2, 2] * 5), table, 1)
    assert len(planned) >= 13 and len(left) <= 6
    assert sorted(i for g in planned for i in g) + sorted(left) and len({i for g in planned for i in g} | set(left)) == 35


def test_byte_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    plain, encode = Tokenizer.from_str(tokenizer_text()), byte_encoder(tokenizer_text())
    for text in ["a<|endoftext|>b", "  x’s\n\n 漢字 🙂 12", prose(8, 50), " " * 3_000_000]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_sentencepiece_library(spark, docs, rows, empty):
    import sentencepiece

    model = pieces.model_bytes()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTransducer(model)
    rng = random.Random(1)
    parts = ["a", "the", "in", "er", " ", "  ", "▁", "丝", "é", "🙂", "12", ".", "==", "-", "\n", "²."]
    for text in [t for _, t in rows if t] + ["".join(rng.choices(parts, k=12)) for _ in range(2000)]:
        assert own.encode(text) == library.encode(text)
    texts = {r.doc_id: r.text for r in pieces.decode_documents(pieces.encode_documents(docs, model), model).collect()}
    assert texts == dict(rows)
    assert pieces.round_trip(empty, model).count() == 0


def plain_kneser_ney(words, context, letter):
    """Interpolated Kneser-Ney probability by its definition: n-grams that start before the word count as
    often as they occur, others by the different characters before them."""
    n, grams = languages.ORDER, Counter()
    for word, times in words.items():
        padded = " " * (n - 1) + word + " "
        for i in range(len(word) + 1):
            grams[padded[i : i + n]] += times

    def counts(length):
        found = defaultdict(set)
        for gram in grams:
            found[gram[n - length :]].add(gram[: n - length][-1:])
        whole = Counter()
        for gram, times in grams.items():
            whole[gram[n - length :]] += times
        return {g: whole[g] if length == n or (length > 1 and g[0] == " ") else len(found[g]) for g in found}

    def probability(context, length):
        own = counts(length)
        same = {g: c for g, c in own.items() if g[:-1] == context}
        shorter = probability(context[1:], length - 1) if length > 1 else 1 / (len(counts(1)) + 1)
        if not same:
            return shorter
        total = sum(same.values())
        return max(same.get(context + letter, 0) - languages.DISCOUNT, 0) / total + languages.DISCOUNT * len(same) / total * shorter

    return probability(context, n)


def test_letter_models_are_kneser_ney():
    words = Counter({"ab": 1000, "cb": 1, "db": 1, "abacus": 3, "bad": 5})
    grams = Counter()
    for word, times in words.items():
        padded = " " * (languages.ORDER - 1) + word + " "
        for i in range(len(word) + 1):
            grams[padded[i : i + languages.ORDER]] += times
    model = languages.fit_letters(grams)
    for word in ("ab", "bad", "cab", "dacus"):
        cost = languages.word_costs([word], np.array([len(word) + 1]), [model])[0, 0]
        padded = " " * (languages.ORDER - 1) + word + " "
        expected = sum(np.log(plain_kneser_ney(words, padded[i : i + languages.ORDER - 1], padded[i + languages.ORDER - 1])) for i in range(len(word) + 1))
        assert cost == pytest.approx(expected)
    for context in ("    ", "   a", "xxab"):
        assert 1 - 1 / 7 < sum(plain_kneser_ney(words, context, x) for x in "abcdus ") < 1


def test_numbers_are_no_letters(spark):
    model = languages.fit(spark.createDataFrame([(i, "some words", "aa") for i in range(9)], "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "½ ² Ⅷ ① 12 _"), (2, "Ⅷword")], "doc_id long, text string")
    assert [r.lang_pred for r in languages.identify(odd, model).orderBy("doc_id").collect()] == ["und", "aa"]


def test_languages(spark, docs, empty):
    def sample(lang, letters, n):
        rng = random.Random(lang)
        return [(i, " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(60)), lang) for i in range(n)]

    texts = sample("aa", "abcde", 60) + [(i + 100, t, c) for i, t, c in sample("bb", "defgh", 60)]
    table = spark.createDataFrame([*texts, (500, "abc", None), (501, None, "aa")], "doc_id long, text string, lang string")
    model = languages.fit(table.where("doc_id % 100 < 40"))
    found = languages.identify(table.where("doc_id % 100 >= 40"), model).toPandas()
    assert (found.lang_pred == found.doc_id.map(lambda i: "aa" if i < 100 else "bb")).all() and not found.rejected.any()
    assert found.score.between(0, 1).all()
    odd = {r.doc_id: r for r in languages.identify(docs, model).collect() if r.doc_id in (18, 21, 24)}
    assert all(r.lang_pred == "und" and r.rejected and r.score == 0 for r in odd.values()) and len(odd) == 3
    assert languages.identify(docs, languages.fit(table.where("false"))).where("lang_pred <> 'und'").count() == 0
    assert languages.identify(empty, model).count() == 0


def test_toxicity(spark, docs, empty):
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(300):
        words = prose(100 + i, 50).split()
        if i % 3 == 0:
            # Made-up words stand for insults.
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["grumbly", "snorfle", "blatherer"]))
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    table, marks = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([*labels, (900, None)], "doc_id long, toxic int")
    model = toxicity.fit(table, marks.where("doc_id < 200"))
    found = {r.doc_id: r for r in toxicity.toxicity(table, model).collect()}
    assert all((found[i].score >= toxicity.TOXIC_SCORE) == bool(y) for i, y in labels if i >= 200)
    assert toxicity.without_toxic(table, model).count() == 200
    assert {r.score >= 0 for r in toxicity.toxicity(docs, model).collect()} == {True}
    assert toxicity.toxicity(docs, toxicity.fit(table, marks.where("false"))).where("score > 0.1").count() == 0
    assert toxicity.toxicity(empty, model).count() == 0


def test_maximal_segments():
    assert toxicity.maximal_segments([0, 2, 100], [3.0, 3.0, 3.0], 0.05) == [(0, 2, pytest.approx(5.85)), (100, 100, pytest.approx(2.95))]
    assert toxicity.maximal_segments([], [], 0.05) == []


def test_token_counts_across_blocks(spark):
    files = {"a": [5, 6, 0, 0, 7, 0], "b": list(range(1, 40)) + [0, 3], "c": [], "d": [9] * 30}
    data = [(k, bytearray(np.array(v, dtype="<u2").tobytes())) for k, v in files.items()] + [("e", None)]
    table = spark.createDataFrame(data, "path string, content binary")
    for block in (1, 4, 7, 1000):
        found = {(r.file, r.start, r.tokens, r.closed) for r in token_files.token_counts(table, "<u2", 0, block).collect()}
        assert found == {("a", 0, 2, True), ("a", 3, 0, True), ("a", 4, 1, True), ("b", 0, 39, True), ("b", 40, 1, False), ("d", 0, 30, False)}


def test_maximal_segments_match_repeated_search_for_the_best_one():
    """The best segment, then the best ones of what lies before and after it, and so on."""
    rnd = random.Random(2)

    def best_first(scores, start):
        spans = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        score, a, b = max(spans, default=(0, 0, 0))
        if score <= 0:
            return []
        return [*best_first(scores[:a], start), (start + a, start + b - 1), *best_first(scores[b:], start + b)]

    for _ in range(60):
        places = sorted(rnd.sample(range(30), rnd.randint(0, 12)))
        gains = [rnd.uniform(0.0, 1.5) for _ in places]
        words = [-0.3 - 1e-9 * rnd.random()] * 30
        for place, gain in zip(places, gains):
            words[place] += gain
        assert [x[:2] for x in toxicity.maximal_segments(places, gains, 0.3)] == best_first(words, 0)


def test_segments_of_long_texts_take_linear_time():
    places = list(range(0, 30_000_000, 100))
    assert len(toxicity.maximal_segments(places, [1.0] * len(places), 0.05)) == len(places)


def test_passages_count_by_their_improbability():
    model = toxicity.ToxicityModel({}, {}, 1.0, 1.0, 0.0)
    strong, weak = math.log(1001) + 5, math.log(1001) - 1
    assert toxicity.surprise(model, [strong], 1000) == pytest.approx(5) and toxicity.surprise(model, [], 1000) < 0
    assert toxicity.surprise(model, [weak, strong], 1000) == pytest.approx(5)
    # Two at t = 10 in all: probability exp(-10) * 10 / 2, doubled for the second try.
    assert toxicity.surprise(model, [strong, strong], 1000) == pytest.approx(-math.log(math.exp(-10) * 10 / 2 * 2))
    # Made-up clean texts: the best of 1001 exponential segments is that strong in one text of twenty.
    best = np.random.default_rng(1).exponential(size=(4000, 1001)).max(axis=1)
    share = sum(toxicity.is_significant(model, x, 1000) for x in best) / len(best)
    assert 0.035 < share < 0.065


def test_only_significant_passages_are_reported(spark):
    model = toxicity.ToxicityModel({"vile": 6.0, "rude": 1.0}, {}, 1.0, 1.0, 0.0)
    texts = spark.createDataFrame([(1, "a vile vile day " + "and so on " * 40 + "rude"), (2, "rude"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: [(p.start, p.stop) for p in r.passages] for r in toxicity.toxicity(texts, model).collect()}
    assert rows == {1: [(2, 11)], 2: [], 3: []}
