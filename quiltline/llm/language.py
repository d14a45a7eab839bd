"""Language identification with a bidirectional gated recurrent network.

The network reads the UTF-8 bytes of the lower-cased text. Two gated recurrent
layers, one per direction, feed a softmax at every position, so each byte of a text gets a language
label; the probabilities of a document are the means over its positions
inside words. Gates and states are clipped linear functions, which cost far
less than logistic ones and separate languages as well. Training is
backpropagation through time in numpy.

Texts are cut into windows of ``WINDOW`` bytes, which run through the network
side by side: time and memory follow the length of the text, not the longest
document. No part of a text is skipped.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.llm.batches import drawn, filter_texts, text_slices, to_batch

WINDOW, LANES, UNITS = 64, 4096, 8
UNKNOWN = "und"
#: Letters, and signs such as fractions that only look like them here.
LETTER = re.compile(r"[^\W\d_]")
#: Bytes that belong to words: ASCII letters, and all bytes of other letters.
IN_WORD = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def has_letter(text: str) -> bool:
    return any(sign[0].isalpha() for sign in LETTER.finditer(text))


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8"), np.uint8)


def windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut bytes into rows of ``WINDOW``; returns them and which are filled."""
    rows = max(1, -(-len(data) // WINDOW))
    cut = np.zeros(rows * WINDOW, np.uint8)
    cut[:len(data)] = data
    return cut.reshape(rows, WINDOW), (np.arange(rows * WINDOW) < len(data)).reshape(rows, WINDOW)


class ByteNetwork:
    """Weights per direction: ``table`` holds each byte's input to the two
    gates and the candidate state, ``gates`` and ``state`` the recurrent parts;
    ``out`` and ``bias`` turn both directions' states into label scores."""

    def __init__(self, labels: list[str], units: int = UNITS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.weights = {}
        for side in "fb":
            self.weights |= {
                f"table_{side}": rng.normal(0, 0.3, (256, 3 * units)) + np.repeat([0.5, 0.5, 0.0], units),
                f"gates_{side}": rng.normal(0, 0.3, (units, 2 * units)),
                f"state_{side}": rng.normal(0, 0.3, (units, units))}
        self.weights |= {"out": rng.normal(0, 0.3, (2 * units, len(labels))), "bias": np.zeros(len(labels))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def run(self, data: np.ndarray, filled: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States at every position of the windows, (position, window, unit).
        ``keep`` collects what backpropagation needs."""
        table, gates, state = (self.weights[f"{name}_{side}"] for name in ("table", "gates", "state"))
        n = state.shape[0]
        h = np.zeros((len(data), n), np.float32)
        states = np.empty((data.shape[1], len(data), n), np.float32)
        full = filled.all(0)
        for t in range(data.shape[1]) if side == "f" else reversed(range(data.shape[1])):
            x = table.take(data[:, t], axis=0)
            g = h @ gates
            g += x[:, :2 * n]
            np.clip(g, 0, 1, out=g)
            update, reset = g[:, :n], g[:, n:]
            c = (reset * h) @ state
            c += x[:, 2 * n:]
            np.clip(c, -1, 1, out=c)
            new = c - h
            new *= update
            new += h
            if not full[t]:
                new *= filled[:, t, None]
            if keep is not None:
                keep.append((t, h, update, reset, c))
            h = states[t] = new
        return states

    def positions(self, data: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Label probabilities of every byte, (position, window, label)."""
        states = np.concatenate([self.run(data, filled, side) for side in "fb"], axis=2)
        return softmax(states @ self.weights["out"] + self.weights["bias"])

    def pooled(self, texts: list[str]) -> np.ndarray:
        """Mean label probabilities of each text over its bytes inside words."""
        total = np.zeros((len(texts), len(self.labels) + 1))
        lanes, owners, held = [], [], 0

        def flush():
            data, filled = (np.concatenate(x) for x in zip(*lanes))
            owner = np.repeat(owners, [len(x[0]) for x in lanes])
            for at in range(0, len(data), LANES):
                some, own = data[at:at + LANES], owner[at:at + LANES]
                counted = (IN_WORD[some] & filled[at:at + LANES]).T[:, :, None]
                p = self.positions(some, filled[at:at + LANES])
                sums = np.concatenate([(p * counted).sum(0), counted.sum(0)], axis=1)
                np.add.at(total, own, sums)

        for i, text in enumerate(texts):
            lanes.append(windows(text_bytes(text)))
            owners.append(i)
            held += len(lanes[-1][0])
            if held >= LANES:
                flush()
                lanes, owners, held = [], [], 0
        if lanes:
            flush()
        return total[:, :-1] / np.maximum(total[:, -1:], 1)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def gradients(net: ByteNetwork, data: np.ndarray, filled: np.ndarray, label: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy over all positions inside words,
    each labelled with its document's language, through time."""
    w, kept = net.weights, {"f": [], "b": []}
    states = np.concatenate([net.run(data, filled, side, kept[side]) for side in "fb"], axis=2)
    counted = (IN_WORD[data] & filled).T[:, :, None]
    error = softmax(states @ w["out"] + w["bias"])
    error[:, np.arange(len(label)), label] -= 1
    error *= counted / max(counted.sum(), 1)
    found = {"out": np.einsum("tnh,tnk->hk", states, error), "bias": error.sum((0, 1))}
    back = error @ w["out"].T
    n = back.shape[2] // 2
    for side, own in (("f", back[:, :, :n]), ("b", back[:, :, n:])):
        gates, state = w[f"gates_{side}"], w[f"state_{side}"]
        table, dgates, dstate = np.zeros_like(w[f"table_{side}"]), np.zeros_like(gates), np.zeros_like(state)
        dh = np.zeros((len(data), n), np.float32)
        for t, h, update, reset, c in reversed(kept[side]):
            dh = (dh + own[t]) * filled[:, t, None]
            dc = dh * update * (np.abs(c) < 1)
            dreset = dc @ state.T
            dg = np.concatenate([dh * (c - h) * ((update > 0) & (update < 1)),
                                 dreset * h * ((reset > 0) & (reset < 1))], axis=1)
            dstate += (reset * h).T @ dc
            dgates += h.T @ dg
            np.add.at(table, data[:, t], np.concatenate([dg, dc], axis=1))
            dh = dh * (1 - update) + dreset * reset + dg @ gates.T
        found |= {f"table_{side}": table, f"gates_{side}": dgates, f"state_{side}": dstate}
    return found


def fit(texts: list[str], labels: list[str], steps: int = 400, batch: int = 256,
        rate: float = 0.02, seed: int = 7) -> ByteNetwork | None:
    """Train on windows drawn from the texts, every label equally often, by
    Adam. Returns ``None`` if no text has a label and a letter."""
    known = [(t, lang) for t, lang in zip(texts, labels) if t and lang is not None and has_letter(t)]
    if not known:
        return None
    names = sorted({lang for _, lang in known})
    net, rng = ByteNetwork(names, seed=seed), np.random.default_rng(seed)
    by_label = [[windows(text_bytes(t)) for t, lang in known if lang == name]
                for name in names]
    m = {k: np.zeros_like(v) for k, v in net.weights.items()}
    v = {k: np.zeros_like(x) for k, x in net.weights.items()}
    for step in range(1, steps + 1):
        label = rng.integers(0, len(names), batch)
        drawn = []
        for k in label:
            data, filled = by_label[k][rng.integers(len(by_label[k]))]
            row = rng.integers(len(data))
            drawn.append((data[row], filled[row]))
        data, filled = (np.stack(x) for x in zip(*drawn))
        for k, g in gradients(net, data, filled, label).items():
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.99 * v[k] + 0.01 * g * g
            change = rate * (1 - step / steps) * m[k] / (1 - 0.9 ** step) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-7)
            net.weights[k] = (net.weights[k] - change).astype(np.float32)
    return net


def fit_on_sample(docs: DataFrame, sample: int = 3000, longest: int = 20_000,
                  text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> ByteNetwork | None:
    """Train on about ``sample`` documents with a language, chosen by a hash of
    the id. Of a longer text, ``longest`` characters from a place that the same
    hash draws are used, so what reaches the driver has a fixed bound. Rows with a
    null text or language are left out."""
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")).filter(
        "_lang IS NOT NULL AND _text <> ''")
    start = F.pmod(F.xxhash64("_id"), F.greatest(F.length("_text") - longest, F.lit(0)) + 1) + 1
    chosen = (known.filter(drawn("_id", sample, known.count()))
              .withColumn("_text", F.substring("_text", start.cast("int"), F.lit(longest)))
              .limit(2 * sample).toPandas().sort_values(["_id", "_text"]))
    return fit(chosen["_text"].tolist(), chosen["_lang"].tolist())


def predict_texts(net: ByteNetwork | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Label and probability of each text."""
    labels, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    read = [i for i, t in enumerate(texts) if net and t and has_letter(t)]
    if read:
        p = net.pooled([texts[i] for i in read])
        for i, best, row in zip(read, p.argmax(1), p):
            labels[i], scores[i] = net.labels[best], float(min(row[best], 1.0))
    return labels, scores


def identify(docs: DataFrame, net: ByteNetwork | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``(id_col, lang_pred, score)``.

    ``score`` is the pooled probability of the predicted language. Null texts
    and texts without a letter get ``und`` and score 0, and so does every text
    if there is no network. Ids may repeat or be null.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def predict(batches):
        for part in text_slices(batches):
            labels, scores = predict_texts(net, part.column(1).to_pylist())
            schema = pa.schema([(id_col, part.schema[0].type), ("lang_pred", pa.string()), ("score", pa.float64())])
            yield to_batch(schema, part.column(0), labels, scores)

    return rows.mapInArrow(
        predict, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, net: ByteNetwork | None, least: float = 0.3,
                    text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text has a language that the
    network names with a probability of ``least`` or more."""
    return filter_texts(docs, text_col, lambda texts: [
        label != UNKNOWN and score >= least for label, score in zip(*predict_texts(net, texts))])
