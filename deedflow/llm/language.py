"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained here in numpy by backpropagation through time, on a bounded sample
of labelled texts. It labels every byte position of a text from what stands on both sides,
and a document's label is the one with the highest mean probability over all positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights of the network: per direction byte inputs, state weights; then the output layer."""

    labels: list[str]
    weights: dict[str, np.ndarray]

    def predict(self, texts: list[str | None], stretch: int = 128, lanes: int = 1024) -> list[tuple[str, float]]:
        """Label and mean probability per text; ``und`` and 0 for NULL or a text without letters.

        Texts are read in full, ``stretch`` bytes at a time, many stretches side by side.
        """
        clear = [i for i, t in enumerate(texts) if t and self.labels and any(map(str.isalpha, t))]
        data = [np.frombuffer(texts[i].encode(), np.uint8) for i in clear]
        counts = np.array([-(-len(b) // stretch) for b in data], np.int64)
        owner, pooled = np.repeat(np.arange(len(data)), counts), np.zeros((len(data), len(self.labels)))
        pieces = (b[i:i + stretch] for b in data for i in range(0, len(b), stretch))
        for at in range(0, len(owner), lanes):
            mine = owner[at:at + lanes]
            x, real = np.zeros((stretch, len(mine)), np.uint8), np.zeros((stretch, len(mine), 1), np.float32)
            for j in range(len(mine)):
                piece = next(pieces)
                x[:len(piece), j], real[:len(piece), j] = piece, 1
            np.add.at(pooled, mine, (_forward(self.weights, x)[0] * real).sum(0))
        out = [(UNKNOWN, 0.0)] * len(texts)
        for i, b, p in zip(clear, data, pooled):
            best = int(p.argmax())
            out[i] = (self.labels[best], min(1.0, float(p[best]) / len(b)))
        return out


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: bounded like the hyperbolic tangent and several times cheaper."""
    x /= 1 + np.abs(x)
    return x


def _forward(w: dict[str, np.ndarray], x: np.ndarray, keep: bool = False):
    """Probabilities per position, and with ``keep`` what training needs of each step."""
    size, steps, trace, sides = len(w["fu0"]), len(x), {}, []
    for side, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
        (e0, e1, e2), (u0, u1, u2) = ([w[f"{side}{k}{i}"] for i in range(3)] for k in "eu")
        h, states = np.zeros((x.shape[1], size), np.float32), np.empty((steps, x.shape[1], size), np.float32)
        seen = []
        for t in order:
            update = 0.5 + 0.5 * _squash(e0.take(x[t], 0) + h @ u0)
            reset = 0.5 + 0.5 * _squash(e1.take(x[t], 0) + h @ u1)
            new = _squash(e2.take(x[t], 0) + (reset * h) @ u2)
            if keep:
                seen.append((t, h, update, reset, new))
            h = h + update * (new - h)
            states[t] = h
        trace[side] = seen
        sides.append(states)
    scores = np.exp(sides[0] @ w["out"][:size] + sides[1] @ w["out"][size:] + w["bias"])
    scores /= scores @ np.ones((scores.shape[-1], 1), np.float32)
    return scores, sides, trace


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy of all positions, by backpropagation through time."""
    p, sides, trace = _forward(w, x, keep=True)
    p[:, np.arange(len(y)), y] -= 1
    p /= p.shape[0] * p.shape[1]
    size, flat = len(w["fu0"]), np.concatenate(sides, axis=2).reshape(-1, len(w["out"]))
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["out"], g["bias"] = flat.T @ p.reshape(-1, p.shape[-1]), p.sum((0, 1))
    back = p @ w["out"].T
    gate_slope = lambda gate: 0.5 * (1 - np.abs(2 * gate - 1)) ** 2
    for side, part in (("f", slice(0, size)), ("b", slice(size, None))):
        (u0, u1, u2), carry = (w[f"{side}u{i}"] for i in range(3)), np.zeros((len(y), size), np.float32)
        for t, h, update, reset, new in reversed(trace[side]):
            d = carry + back[t][:, part]
            d_new = d * update * (1 - np.abs(new)) ** 2
            d_mixed = d_new @ u2.T
            d_update = d * (new - h) * gate_slope(update)
            d_reset = d_mixed * h * gate_slope(reset)
            for i, (grad, state) in enumerate(((d_update, h), (d_reset, h), (d_new, reset * h))):
                g[f"{side}u{i}"] += state.T @ grad
                np.add.at(g[f"{side}e{i}"], x[t], grad)
            carry = d * (1 - update) + d_mixed * reset + d_update @ u0.T + d_reset @ u1.T
    return g


def train(samples: list[tuple[str, str]], units: int = 8, steps: int = 400, length: int = 64, seed: int = 1) -> LanguageModel:
    """Fits the network to ``(text, label)`` pairs; every step draws as many texts of each label."""
    labels, rng = sorted({label for _, label in samples}), np.random.default_rng(seed)
    texts = [[b for t, label in samples if label == one and len(b := t.encode()) > 0] for one in labels]
    shapes = {f"{side}{kind}{i}": (256 if kind == "e" else units, units) for side in "fb" for kind in "eu" for i in range(3)}
    shapes |= {"out": (2 * units, len(labels)), "bias": (len(labels),)}
    w = {k: (rng.normal(0, 0.3, s) * (k != "bias")).astype(np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(labels) > 1 else 1):
        y = np.arange(max(96, len(labels))) % len(labels)
        x = np.zeros((length, len(y)), np.uint8)
        for j, k in enumerate(y):
            b = texts[k][rng.integers(len(texts[k]))]
            at = rng.integers(max(1, len(b) - length + 1))
            x[:, j] = np.resize(np.frombuffer(b[at:at + length], np.uint8), length)
        for k, g in _gradients(w, x, y).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(labels, {k: v.astype(np.float32) for k, v in w.items()})


def fit_language_model(docs: DataFrame, per_label: int = 500, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Trains on about ``per_label`` texts of each label, 400 characters from a random place of each.

    Rows without a label or letters are left out. The sample follows a hash of the id, so it
    does not depend on how the rows are spread.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(label_col).alias("label")).filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = {r["label"]: min(1.0, per_label / r["count"]) for r in rows.groupBy("label").count().collect()}
    if not shares:
        return LanguageModel([], {})
    share = F.lit(0.0)
    for label, s in shares.items():
        share = F.when(F.col("label") == label, s).otherwise(share)
    spot = F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.length("text") - 399, F.lit(1))).cast("int")
    drawn = rows.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000).select(
        F.substring(F.col("text"), spot + 1, F.lit(400)).alias("text"), "label", "id").orderBy("id")
    return train([(r["text"], r["label"]) for r in drawn.collect()])


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (replacing columns of those names).

    NULL texts and texts without a letter are ``und`` with score 0. Repeated rows stay.
    """

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.predict(texts.tolist()), columns=["lang_pred", "score"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(*others, label(F.col(text_col).cast("string")).alias("_found"))
    return found.select(*others, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents; a quarter of them, by a hash of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
