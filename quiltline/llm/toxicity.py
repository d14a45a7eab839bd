"""Toxicity by multiple-instance learning.

Only whole documents carry labels. Each sentence gets its own probability
from a logistic model over word stems, and a document is toxic if at least
one of its sentences is: the noisy-or ``1 - prod(1 - p)``. Fitting that
product to the document labels teaches the sentence model which sentences
offend, so scoring can also point at them.

Faint doubts about single sentences would add up to certainty in a text that is
only long enough. Scoring therefore looks at all sentences, but takes the
product over the most suspicious few, and sentences without any weighted stem
count for nothing.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.llm.batches import drawn, filter_texts, text_slices, to_batch

TOKENS = re.compile(r"[^\W\d_]+|[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
CACHE_ENTRIES = 400_000
STEMS = range(3, 13)
STRONGEST = 3  # sentences that decide on a document
ROW_BYTES = 100  # what a training row takes besides its text


def stems(word: str) -> list[str]:
    """Features of a word: its first 3 to 12 letters, and the whole word."""
    return [word[:n] for n in STEMS if n < len(word)] + [f"{word}$"]


class SentenceModel:
    """Weights by stem. The log-odds of a sentence are the bias and the sum
    of its words' weights."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.cache: dict[str, float] = {}

    def word(self, word: str) -> float:
        value = self.cache.get(word)
        if value is None:
            if word[0] in ".!?\n":
                return math.nan  # ends a sentence
            value = sum(map(self.weights.get, stems(word), [0.0] * 99))
            if len(self.cache) >= CACHE_ENTRIES:
                self.cache.clear()
            if len(word) <= 40:
                self.cache[word] = value
        return value

    def sentences(self, text: str) -> np.ndarray:
        """Log-odds of each sentence with a word in it."""
        words = TOKENS.findall(text.lower())
        if not words:
            return np.empty(0)
        values = np.fromiter(map(self.word, words), float, len(words))
        ends = np.isnan(values)
        values[ends] = 0.0
        starts = np.flatnonzero(~ends & np.r_[True, ends[:-1]])
        return np.add.reduceat(values, starts) + self.bias if len(starts) else np.empty(0)

    def score(self, text: str) -> float:
        """Noisy-or over the ``STRONGEST`` sentences with a weighted stem; 0 for
        a text without any. A model without weights gives every text with words
        the probability of its bias."""
        odds = self.sentences(text)
        odds = np.sort(odds[odds != self.bias])[-STRONGEST:] if self.weights else odds[:1]
        return float(-np.expm1(-np.logaddexp(0.0, odds).sum()))

    def locate(self, text: str, least: float) -> list[dict]:
        """The sentences with a probability of ``least`` or more."""
        found = []
        for match in SENTENCE.finditer(text):
            odds = self.sentences(match[0])
            p = float(1 / (1 + np.exp(-odds[0]))) if len(odds) else 0.0
            if p >= least:
                found.append({"begin": match.start(), "end": match.end(), "score": p})
        return found


def fit(texts: list[str], labels: list[int], epochs: int = 300, rate: float = 0.1,
        evidence: float = 20.0, decay: float = 1e-4) -> SentenceModel:
    """Fit the sentence model to document labels by Adam on the noisy-or
    likelihood. Only stems that occur more often in toxic documents than
    chance explains get a weight: their likelihood-ratio statistic must reach
    ``evidence`` (about five occurrences, all toxic). Without both labels the
    model scores all texts alike, by the share of toxic ones."""
    y = np.array(labels, float)
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    constant = SentenceModel({}, math.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return constant

    seen: dict[str, list[int]] = {}
    for toxic, text in zip(labels, texts):
        for stem in {s for word in set(WORD.findall(text.lower())) for s in stems(word)}:
            seen.setdefault(stem, [0, 0])[toxic] += 1
    names, counts = list(seen), np.array(list(seen.values()), float).reshape(-1, 2)
    n, hits = counts.sum(1), counts[:, 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.nan_to_num(hits * np.log(hits / n / share))
                     + np.nan_to_num((n - hits) * np.log((n - hits) / n / (1 - share))))
    kept = np.flatnonzero((ratio >= evidence) & (hits > n * share))
    index = {names[k]: i for i, k in enumerate(kept)}
    if not index:
        return constant

    found, sentence_of, document_of = [], [], []
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text.lower()):
            own = [index[s] for w in WORD.findall(sentence) for s in stems(w) if s in index]
            found += own
            sentence_of += [len(document_of)] * len(own)
            document_of.append(d)
    found, sentence_of, document_of = (np.array(x, np.int64) for x in (found, sentence_of, document_of))
    w, m, v = np.zeros((3, len(index) + 1))  # the last weight is the bias
    w[-1] = -4.0
    for step in range(1, epochs + 1):
        z = np.bincount(sentence_of, w[found], len(document_of)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(document_of, np.log1p(-p), len(texts)))
        pull = np.where(y > 0, -clean / np.maximum(1 - clean, 1e-6), 1.0)  # d loss / d log-odds, over p
        g = pull[document_of] * p / len(texts)
        gw = np.r_[np.bincount(found, g[sentence_of], len(index)) + decay * w[:-1], g.sum()]
        m, v = 0.9 * m + 0.1 * gw, 0.99 * v + 0.01 * gw * gw
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return SentenceModel({s: float(w[i]) for s, i in index.items()}, float(w[-1]))


def fit_on_sample(docs: DataFrame, labels: DataFrame, sample: int = 8000,
                  most_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> SentenceModel:
    """Fit on about ``sample`` labelled documents of any length, chosen by a
    hash of the id. Their texts take ``most_bytes`` at most, so what reaches the
    driver has a fixed bound: in the order of the hashes, documents that no
    longer fit are passed over. Rows with a null text or label are left out."""
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
             .filter("_label is not null"))
    some = drawn("_id", sample, known.count())
    texts = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
             .filter(some & (F.length("_text") > 0)))
    labelled = texts.join(known.filter(some), "_id").withColumn("_place", F.xxhash64("_id"))
    sizes = labelled.groupBy("_place").agg(F.sum(F.octet_length("_text") + F.lit(ROW_BYTES)).alias("size")).collect()
    left, passed_over = most_bytes, []
    for place, size in sorted(sizes):
        if size <= left:
            left -= size
        else:
            passed_over.append(place)
    if passed_over:
        labelled = labelled.filter(~F.col("_place").isin(passed_over))
    chosen = labelled.toPandas().sort_values(["_id", "_text"])
    return fit(chosen["_text"].tolist(), chosen["_label"].tolist())


def score_texts(docs: DataFrame, model: SentenceModel, least: float = 0.7,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``(id_col, score, predicted, offending)``.

    ``predicted`` is 1 from a score of ``least`` on; ``offending`` lists the
    begin, end and score of sentences that reach ``least`` by themselves.
    Null texts and texts without words score 0. Ids may repeat or be null.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    weights, bias = model.weights, model.bias

    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches):
        scorer = SentenceModel(weights, bias)
        for part in text_slices(batches):
            texts = part.column(1).to_pylist()
            scores = [scorer.score(t) if t else 0.0 for t in texts]
            schema = pa.schema([(id_col, part.schema[0].type), ("score", pa.float64()),
                                ("predicted", pa.int32()), ("offending", span)])
            yield to_batch(schema, part.column(0), scores, [int(s >= least) for s in scores],
                           [scorer.locate(t, least) if s >= least else [] for t, s in zip(texts, scores)])

    return rows.mapInArrow(
        score, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double, predicted int, "
               "offending array<struct<begin:int,end:int,score:double>>")


def drop_toxic(docs: DataFrame, model: SentenceModel, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below ``least``."""
    scorer = SentenceModel(model.weights, model.bias)
    return filter_texts(docs, text_col, lambda texts: [not t or scorer.score(t) < least for t in texts])
