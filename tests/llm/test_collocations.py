"""Phrase mining on made-up texts, compared with plain counting."""

import random
import re
from collections import Counter, defaultdict

from changeflow.llm import collocations


def by_definition(rows, least, reported):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: c for p, c in own.items() if c >= least}
        inside = {q for p, c in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if own[q := p[i : i + n]] == c}
        found = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:reported], start=1)]
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    rng = random.Random(8)
    words = ["the", "OF", "cat", "été", "漢字", "a\x01", "a", "x" * 50, "New", "york", "\x0b", "b c", "12"]
    texts = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", " new york city "]) for _ in range(rng.randrange(200)))) for _ in range(300)]
    texts += [("en", "one shared line of five words and more")] * 120 + [("en", None), ("fr", ""), ("fr", " ., "), ("fr", "word " * 3000)]
    # The other columns have names that the operator uses itself.
    table = spark.createDataFrame([(lang, text, 1, "x") for lang, text in texts], "lang string, text string, n int, w1 string").repartition(5)
    for least, reported in ((100, 2000), (7, 40)):
        found = collocations.collocations(table, least, reported).collect()
        assert sorted(tuple(r) for r in found) == by_definition(texts, least, reported)
    assert collocations.collocations(table.where("false")).count() == 0


def test_counts_grow_beyond_what_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_COUNTS", 50)
    monkeypatch.setattr(collocations, "HELD_WINDOWS", 20)
    monkeypatch.setattr(collocations, "PARTITION_TEXT", 500)
    rng = random.Random(9)
    texts = [("en", " ".join(rng.choices("abcdefgh", k=60))) for _ in range(200)]
    table = spark.createDataFrame(texts, "lang string, text string")
    assert sorted(tuple(r) for r in collocations.collocations(table, 20).collect()) == by_definition(texts, 20, 2000)
