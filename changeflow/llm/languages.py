"""Language identification with character language models.

For every language an interpolated Kneser-Ney model of the letters in a word is learned from a bounded
sample of its documents, and kept as sorted arrays of n-gram hashes with log-probabilities. A text belongs
to the language whose model needs the fewest bits per letter. If even that is close to what random letters
need, the text is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shared import short_batches, text_slices
from changeflow.llm.toxicity import learned_from
from changeflow.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
ORDER = 5
DISCOUNT = 0.75
# Documents to learn a language from, at most.
LANGUAGE_DOCUMENTS = 2000
# A text is rejected if its cost is so far on the way from its language's mean to that of random letters, or
# to twice the mean if that is further; shorter texts never are.
REJECTED_SHARE = 0.7
REJECTED_LETTERS = 50
UNKNOWN = "und"
# Texts scored at once: the more, the fewer words are scored again.
SCORED_BYTES = 4 << 20
# Different words whose letters are looked up at once, which bounds a task's memory.
SCORED_WORDS = 20_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LetterModel:
    """By n-gram length from 1: sorted hashes of the n-grams with their log-probabilities, and of their
    contexts with the log-weight of the next shorter length. ``floor``: log-probability of an unseen letter."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters that end at each place (places before that hold no n-gram)."""
    out = np.full(len(codes), length, dtype=np.uint64)
    for back in range(length - 1, -1, -1):
        moved = np.zeros(len(codes), dtype=np.uint64)
        moved[back:] = codes[: len(codes) - back]
        out = (out ^ moved) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the table, and its value."""
    names, values = table
    if not len(names):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(names, keys), len(names) - 1)
    return names[at] == keys, values[at]


def text_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def fit_letters(grams: dict[str, int]) -> LetterModel:
    """A model from the counts of all n-grams of length ``ORDER`` in padded words."""
    counts = dict(grams)
    levels = []
    for length in range(ORDER, 0, -1):
        levels.append(counts)
        shorter: Counter = Counter()
        for gram, n in counts.items():
            # A shorter n-gram counts the characters that come before it. Where it starts with padding, only
            # padding does, and it keeps its count.
            shorter[gram[1:]] += n if length > 2 and gram[1] == " " else 1
        counts = shorter
    letters = len(levels[-1]) + 1
    floor = np.log(1 / letters / 100)
    lower: dict[str, float] = {}
    tables, contexts = [], []
    for length, counts in enumerate(reversed(levels), start=1):
        total, kinds = Counter(), Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        rest = {c: DISCOUNT * kinds[c] / total[c] for c in total}
        now = {g: max(n - DISCOUNT, 0) / total[g[:-1]] + rest[g[:-1]] * (lower[g[1:]] if length > 1 else 1 / letters) for g, n in counts.items()}
        tables.append(sorted_table(now, length))
        contexts.append(sorted_table(rest, length - 1))
        lower = now
    return LetterModel(tables, contexts, float(floor))


def sorted_table(values: dict[str, float], length: int) -> tuple[np.ndarray, np.ndarray]:
    if length == 0:
        return np.array([gram_hashes(np.zeros(1, dtype=np.uint64), 0)[0]]), np.log(np.array(list(values.values())))
    codes = text_codes("".join(values)).reshape(-1, length)
    hashes = gram_hashes(codes.reshape(-1), length)[length - 1 :: length]
    order = np.argsort(hashes)
    return hashes[order], np.log(np.array(list(values.values())))[order]


def only_letters(word: str) -> str:
    """``word`` without fractions, Roman numerals and other numbers that count as word characters."""
    return word if word.isalpha() else "".join(c for c in word if c.isalpha())


def score_texts(texts: list[str | None], models: list[LetterModel]) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each text by each model, and each text's characters; every different word is
    scored once."""
    index: dict[str, int] = {}
    coded = [[index.setdefault(w, len(index)) for w in LETTERS.findall((t or "").lower())] for t in texts]
    different = [only_letters(w) for w in index]
    sizes = np.fromiter((len(w) + 1 for w in different), dtype=np.int64, count=len(different))
    totals, characters = np.zeros((len(texts), len(models))), np.zeros(len(texts))
    own = np.empty((len(different), len(models)))
    for start in range(0, len(different), SCORED_WORDS):
        part = slice(start, start + SCORED_WORDS)
        own[part] = word_costs(different[part], sizes[part], models)
    own[sizes == 1] = sizes[sizes == 1] = 0
    for i, words in enumerate(coded):
        if words:
            totals[i] = own[words].sum(axis=0)
            characters[i] = sizes[words].sum()
    return totals, characters


def word_costs(words: list[str], sizes: np.ndarray, models: list[LetterModel]) -> np.ndarray:
    """Log-probability of each word and the blank after it, together ``sizes`` characters, by each model."""
    pad = " " * (ORDER - 1)
    codes = text_codes("".join(f"{pad}{w} " for w in words))
    stops = np.cumsum(sizes + ORDER - 1)
    inside = np.arange(len(codes)) - np.repeat(stops - sizes - (ORDER - 1), sizes + ORDER - 1) >= ORDER - 1
    places = np.flatnonzero(inside)
    hashes = [gram_hashes(codes, n) for n in range(ORDER + 1)]
    at = [h[places] for h in hashes]
    before = [h[places - 1] for h in hashes]
    del hashes
    starts = np.cumsum(sizes) - sizes
    out = np.empty((len(words), len(models)))
    for m, model in enumerate(models):
        out[:, m] = np.add.reduceat(placed_costs(model, at, before), starts)
    return out


def placed_costs(model: LetterModel, at: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
    """Log-probability of the characters whose n-gram hashes are ``at`` and whose contexts' are ``before``."""
    out = np.zeros(len(at[0]))
    open_ = np.arange(len(out))
    for length in range(ORDER, 0, -1):
        found, value = look_up(model.grams[length - 1], at[length][open_])
        out[open_[found]] += value[found]
        open_ = open_[~found]
        known, weight = look_up(model.contexts[length - 1], before[length - 1][open_])
        out[open_[known]] += weight[known]
    out[open_] += model.floor
    return out


def count_grams(batches) -> Iterator[pa.RecordBatch]:
    """(text, lang) to the counts of the n-grams of length ``ORDER`` in padded words."""
    for batch in text_slices(batches):
        words: dict[str, Counter] = {}
        for text, lang in zip(batch.column(0), batch.column(1)):
            words.setdefault(lang.as_py(), Counter()).update(LETTERS.findall((text.as_py() or "").lower()))
        for lang, counts in words.items():
            grams: Counter = Counter()
            for word, n in counts.items():
                word = only_letters(word)
                padded = " " * (ORDER - 1) + word + " " if word else ""
                for i in range(len(word) + 1 if word else 0):
                    grams[padded[i : i + ORDER]] += n
            yield pa.record_batch(
                [pa.array([lang] * len(grams), pa.string()), pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())],
                names=["lang", "gram", "n"],
            )


@dataclass(frozen=True)
class LanguageModel:
    """``limits``: bits beyond which a text is rejected, by language."""

    languages: list[str]
    letters: list[LetterModel]
    limits: list[float]


def predicted(batches, model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, lang_pred, score, cost, rejected)."""
    for batch in text_slices(batches, size=SCORED_BYTES):
        totals, characters = score_texts(batch.column(1).to_pylist(), model.letters)
        empty = characters == 0
        if model.letters:
            best = totals.argmax(axis=1)
            rows = np.arange(len(best))
            # The square root keeps scores from being 0 or 1 for nearly every text.
            spread = np.exp((totals - totals[rows, best][:, None]) / np.sqrt(np.maximum(characters, 1))[:, None])
            score = np.where(empty, 0.0, 1 / spread.sum(axis=1))
            cost = -totals[rows, best] / np.maximum(characters, 1) / np.log(2)
            names = np.array(model.languages, dtype=object)[best]
            rejected = empty | ((characters >= REJECTED_LETTERS) & (cost > np.array(model.limits)[best]))
        else:
            empty[:] = True
            score, cost, names, rejected = np.zeros(len(empty)), np.zeros(len(empty)), np.full(len(empty), UNKNOWN), empty
        names = np.where(empty, UNKNOWN, names)
        yield pa.record_batch(
            [batch.column(0), pa.array(names.tolist(), pa.string()), pa.array(score), pa.array(np.where(empty, np.nan, cost), from_pandas=True), pa.array(rejected)],
            names=["doc_id", "lang_pred", "score", "cost", "rejected"],
        )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every row's text: doc_id, lang_pred, score (0 to 1, how far it is ahead), cost (bits per
    letter) and whether the text is rejected.

    A null text, or one without a letter, is ``und`` with score 0, no cost, and rejected. Repeated rows are
    predicted each; a null ``doc_id`` stays null; other columns are not read. A model of no languages gives
    ``und`` for every text."""
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        lambda batches: predicted(batches, shared.value), "doc_id long, lang_pred string, score double, cost double, rejected boolean"
    )


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose text is rejected."""
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def rejected(texts: pa.Array) -> pa.Array:
        found = predicted([pa.record_batch([texts, texts], names=["doc_id", "text"])], shared.value)
        return pa.array([x for part in found for x in part.column(4).to_pylist()], pa.bool_())

    return docs.where(~rejected(F.col("text").cast("string")))


def random_cost(model: LetterModel, grams: dict[str, int]) -> float:
    """Bits for each letter of words whose letters are drawn at random from the language's own."""
    alphabet = sorted({c for gram in grams for c in gram if c != " "})
    drawn = np.random.default_rng(0).choice(alphabet, (1000, 7))
    totals, characters = score_texts([" ".join("".join(word) for word in drawn)], [model])
    return float(-totals[0, 0] / characters[0] / np.log(2))


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang): all languages, and of each about
    ``LANGUAGE_DOCUMENTS`` documents, picked by a hash of their id. Null languages and texts are left out."""
    short_batches(docs.sparkSession)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").count()
    # One row for each language.
    shares = F.broadcast(sizes.select("lang", (LANGUAGE_DOCUMENTS / F.col("count")).alias("share")))
    sample = known.join(shares, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    rows = sample.select("text", "lang").mapInArrow(count_grams, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams: dict[str, dict[str, int]] = {}
    for lang, gram, n in zip(*rows.toPandas().to_dict("list").values()):
        grams.setdefault(lang, {})[gram] = n
    languages = sorted(grams)
    letters = [fit_letters(grams[x]) for x in languages]
    found = identify(sample, LanguageModel(languages, letters, [np.inf] * len(languages))).where("not rejected")
    normal = {r.lang_pred: r.mean for r in found.groupBy("lang_pred").agg(F.avg("cost").alias("mean")).collect()}
    limits = [normal[x] + REJECTED_SHARE * max(normal[x], random_cost(m, grams[x]) - normal[x]) if x in normal else np.inf for x, m in zip(languages, letters)]
    return LanguageModel(languages, letters, limits)


def train(spark: SparkSession, data_dir: str) -> LanguageModel:
    return fit(read_table(spark, data_dir, "documents").where(learned_from()).select("doc_id", "text", "lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models of the documents that aren't held out."""
    found = identify(read_table(spark, data_dir, "documents"), train(spark, data_dir))
    return found.select("doc_id", (~learned_from()).alias("held_out"), "lang_pred", "score")
