"""Toxic passages by maximum-scoring segments.

Every word carries evidence: the log-odds of the word in toxic against clean texts, with a Dirichlet prior
from both together; a word that wasn't seen often enough takes that of its first
letters. All other words count slightly against a passage. One linear scan over a text finds all its
maximal-scoring segments. For texts without toxic passages, the segments' evidence follows an extreme-value
law that depends on the text's length. Passages that the law makes improbable are significant. A text's best
segments are judged together by the law for their sum, and what it leaves unexplained is calibrated to a
probability on labelled texts that the word evidence wasn't learned from.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shared import short_batches
from changeflow.sources.tables import read_table

WORD = re.compile(r"\w+")
STEM_LETTERS = 4
# Labelled texts to learn from, at most, of either label; and words with evidence, at most.
LABELLED_TEXTS = 20_000
MODEL_TERMS = 50_000
PRIOR_TEXTS = 10.0
# A term has evidence if its log-odds in toxic texts are this much higher, if chance alone would put it there
# so much less often, and if it follows this many different words there: copies of one toxic text repeat all its words, but always after the same ones.
LEAST_GAIN = 1.5
LEAST_DEVIATIONS = 2.5
CONTEXTS = 3
# Words of an ordinary text, to turn shares of texts into shares of words.
TEXT_WORDS = 300
# What a word without evidence counts against a passage.
WORD_COST = 0.05
TOXIC_SCORE = 0.3
# A passage is significant if at most this share of clean texts of the same length hold one as strong.
SIGNIFICANCE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """``words`` and ``stems``: evidence. ``decay``: of the extreme-value law. ``slope``, ``level``: of the
    calibration; a model learned from texts of one label only has slope 0."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float
    slope: float
    level: float


def maximal_segments(places: list[int], evidence: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first word, last word, score), given the words with evidence.

    Every word costs ``cost``. A candidate segment is kept with the running total before and after it, and
    with the nearest earlier candidate that started lower. A new one joins the candidates back to such a one, if it
    also ends higher. Where none started lower, all earlier ones are final. Time is linear in the words."""
    final: list[tuple[int, int, float]] = []
    open_: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for place, gain in zip(places, evidence):
        before = total - cost * place
        total += gain
        first, last, low, high = place, place, before, total - cost * (place + 1)
        if high <= low:
            continue
        lower = len(open_) - 1
        while lower >= 0:
            start, _, its_low, its_high, its_lower = open_[lower]
            if its_low >= low:
                lower = its_lower
            elif its_high >= high:
                break
            else:
                first, low = start, its_low
                del open_[lower:]
                lower = its_lower
        if lower < 0:
            final += [(a, b, top - bottom) for a, b, bottom, top, _ in open_]
            open_ = []
        open_.append((first, last, low, high, lower))
    return final + [(a, b, top - bottom) for a, b, bottom, top, _ in open_]


def word_evidence(model: ToxicityModel, words: list[str]) -> tuple[list[int], list[float]]:
    known, stems = model.words, model.stems
    hits = [(i, known[w] if w in known else stems[w[:STEM_LETTERS]]) for i, w in enumerate(words) if w in known or w[:STEM_LETTERS] in stems]
    return [i for i, _ in hits], [x for _, x in hits]


def excess(model: ToxicityModel, evidence: float, words: int) -> float:
    """A segment's distance from what the best one of a clean text of that length is expected to hold."""
    return model.decay * evidence - math.log(words + 1)


def is_significant(model: ToxicityModel, evidence: float, words: int) -> bool:
    return -math.expm1(-math.exp(-excess(model, evidence, words))) <= SIGNIFICANCE


def surprise(model: ToxicityModel, evidence: list[float], words: int) -> float:
    """How improbable a text's segments are in a clean text of that length, as a negative logarithm.

    The r best segments with a summed excess t have about the probability exp(-t) t^(r-1) / (r! (r-1)!). The r that is
    least probable counts, at half the weight for every further segment, as more sums are tried."""
    ranked = sorted(evidence, reverse=True)
    total = most = excess(model, ranked[0] if ranked else 0.0, words)
    for r, one in enumerate(ranked[1:], start=2):
        more = excess(model, one, words)
        if more <= 0:
            break
        total += more
        most = max(most, total - (r - 1) * math.log(2 * total) + math.lgamma(r + 1) + math.lgamma(r)) if total > r else most
    return most


def scored_batches(batches, model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, surprise, passages). Passages are the character ranges of significant segments, with
    their evidence."""
    for batch in batches:
        raw, passages = [], []
        for text in batch.column(1):
            lower = (text.as_py() or "").lower()
            words = WORD.findall(lower)
            found = maximal_segments(*word_evidence(model, words), WORD_COST)
            raw.append(surprise(model, [x[2] for x in found], len(words)))
            found = [x for x in found if is_significant(model, x[2], len(words))]
            spans = [m.span() for m in WORD.finditer(lower)] if found else []
            passages.append([{"start": spans[a][0], "stop": spans[b][1], "evidence": score} for a, b, score in found])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("evidence", pa.float64())]))
        yield pa.record_batch([batch.column(0), pa.array(raw, pa.float64()), pa.array(passages, kind)], names=["doc_id", "surprise", "passages"])


def with_surprise(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    short_batches(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(
        lambda batches: scored_batches(batches, shared.value),
        "doc_id long, surprise double, passages array<struct<start int, stop int, evidence double>>",
    )


def count_terms(batches) -> Iterator[pa.RecordBatch]:
    """(text, label) to terms: words, and words' first letters with a star. Each has the number of clean and
    of toxic texts with it, and a bitmap of the hashed words before it in toxic texts."""
    for batch in batches:
        counts = (Counter(), Counter())
        before: dict[str, int] = {}
        for text, label in zip(batch.column(0), batch.column(1)):
            words = WORD.findall((text.as_py() or "").lower())
            stems = [w[:STEM_LETTERS] + "*" for w in words]
            counts[label.as_py()].update({*words, *stems})
            if label.as_py():
                last = ""
                for word, stem in zip(words, stems):
                    bit = 1 << zlib.crc32(last.encode("utf-8", "surrogatepass")) % 63
                    before[word] = before.get(word, 0) | bit
                    before[stem] = before.get(stem, 0) | bit
                    last = word
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in (*counts, {t: before.get(t, 0) for t in terms}))],
            names=["term", "clean", "toxic", "before"],
        )


def fit(texts: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``texts`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1); other labels are left out.

    It uses the first ``LABELLED_TEXTS`` rows of each label in the order of a hash of their id: half of
    them for the words' evidence and half for the calibration."""
    short_batches(texts.sparkSession)
    order = F.xxhash64("doc_id")
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), (F.pmod(order, F.lit(2)) == 0).alias("for_words"))
    picked = [chosen.where(F.col("toxic") == y).orderBy(order, "doc_id").limit(LABELLED_TEXTS) for y in (0, 1)]
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "text", "toxic", "for_words")

    sizes = dict(sample.where("for_words").groupBy("toxic").count().collect())
    clean, toxic = float(sizes.get(0, 1)), float(sizes.get(1, 1))
    terms = sample.where("for_words").select("text", "toxic").mapInArrow(count_terms, "term string, clean long, toxic long, before long")
    terms = terms.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or("before")).alias("contexts"))

    def odds(count: Column, size: float) -> Column:
        prior = PRIOR_TEXTS * (F.col("clean") + F.col("toxic")) / (clean + toxic)
        return F.log((count + prior + 0.01) / (size + PRIOR_TEXTS - count - prior + 0.01))

    gain = odds(F.col("toxic"), toxic) - odds(F.col("clean"), clean)
    share = toxic / (clean + toxic)
    chance = (F.col("clean") + F.col("toxic")) * share
    z = (F.col("toxic") - chance) / F.sqrt(chance * (1 - share) + 1e-9)
    kept = terms.where(F.col("contexts") >= CONTEXTS).select("term", "clean", gain.alias("gain"), z.alias("z"))
    kept = kept.where((F.col("gain") > LEAST_GAIN) & (F.col("z") > LEAST_DEVIATIONS))
    rows = kept.orderBy(F.desc("z"), "term").limit(MODEL_TERMS).collect()
    words = {r.term: r.gain for r in rows if not r.term.endswith("*")}
    stems = {r.term[:-1]: r.gain for r in rows if r.term.endswith("*")}
    # The decay x solves E[exp(x * evidence of a clean word)] = 1.
    gains = np.array([r.gain for r in rows if not r.term.endswith("*")])
    rates = np.array([(r.clean + 0.5) / (clean * TEXT_WORDS) for r in rows if not r.term.endswith("*")])
    low, high = 0.0, 10.0
    for _ in range(60):
        x = (low + high) / 2
        mean = (1 - rates.sum()) * math.exp(-x * WORD_COST) + float((rates * np.exp(x * (gains - WORD_COST))).sum())
        low, high = (x, high) if mean < 1 else (low, x)
    model = ToxicityModel(words, stems, max(low, 0.05), 0.0, 0.0)

    held = with_surprise(sample.where(~F.col("for_words")).select("doc_id", "text"), model)
    toxicity = held.join(F.broadcast(picked[0].union(picked[1]).select("doc_id", "toxic")), "doc_id")
    points = toxicity.groupBy(F.round("surprise", 1).alias("x"), F.col("toxic").alias("y")).count().collect()
    return ToxicityModel(words, stems, model.decay, *logistic([p.x for p in points], [p.y for p in points], [p["count"] for p in points]))


def logistic(x: list[float], y: list[int], weight: list[int]) -> tuple[float, float]:
    """Slope and level of a logistic fit with a weak pull to 0; without both labels, slope 0 and the level
    of their share."""
    if not x:
        return 0.0, -20.0
    a, t, w = np.column_stack([x, np.ones(len(x))]), np.array(y, dtype=float), np.array(weight, dtype=float)
    if len(set(y)) < 2:
        return 0.0, 20.0 if y[0] else -20.0
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        pull = np.array([0.05, 0.0])
        hessian = (a * (w * p * (1 - p) + 1e-9)[:, None]).T @ a + np.diag(pull + 1e-6)
        move = np.linalg.solve(hessian, a.T @ (w * (t - p)) - pull * beta)
        beta = beta + np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and toxic passages of every row.

    Null and empty texts have no passages and take the score of a text without evidence. Repeated rows are
    scored each; a null ``doc_id`` stays null; other columns are not read."""
    z = F.col("surprise") * model.slope + model.level
    scored = with_surprise(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), model)
    return scored.select("doc_id", (1 / (1 + F.exp(-z))).alias("score"), "passages")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text reaches the score ``TOXIC_SCORE``."""
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def surprises(texts: pa.Array) -> pa.Array:
        (scored,) = scored_batches([pa.record_batch([texts, texts], names=["doc_id", "text"])], shared.value)
        return scored.column(1)

    z = surprises(F.col("text").cast("string")) * model.slope + model.level
    return docs.where(1 / (1 + F.exp(-z)) < TOXIC_SCORE)


def learned_from(doc_id: str = "doc_id") -> Column:
    """Whether a document may be learned from; a fixed quarter is held out to measure models on."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) != 2


def train(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").where(learned_from())
    return fit(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones that aren't held out."""
    scored = toxicity(read_table(spark, data_dir, "documents"), train(spark, data_dir))
    return scored.select("doc_id", (~learned_from()).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
