"""Score the quality of documents from their passages, learned from labels of whole documents.

A label says that a document is good or bad, not which part makes it so. Every
passage is therefore encoded on its own. Gated attention, learned with the rest,
decides how much each passage counts, and the weighted mean is classified.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_CHARS = 500
#: Labelled documents that a model is fitted on at most, about; the rest of the corpus is only scored.
FITTED_DOCUMENTS = 20_000
HIDDEN, GATES = 16, 8
STEPS, BATCH, RATE = 600, 1024, 0.02
COMMON_MARKS = ".,;:!?'\"()-"
TRAITS = 10


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """0 lower or caseless letter, 1 upper case, 2 digit, 3 white space, 4 common mark, 5 anything else."""
    kinds = np.full(0x110000, 5, np.uint8)
    for code in range(len(kinds)):
        c = chr(code)
        if c.isalpha():
            kinds[code] = 1 if c.isupper() else 0
        elif c.isdigit():
            kinds[code] = 2
        elif c.isspace():
            kinds[code] = 3
        elif c in COMMON_MARKS:
            kinds[code] = 4
    return kinds


def describe_passages(text: str | None) -> np.ndarray:
    """One row of traits for every ``PASSAGE_CHARS`` characters; an empty text is one empty passage.

    Traits are the shares of each kind of character, of distinct words and of
    words equal to the one before, the mean word length and the passage's length.
    """
    text = text or ""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.arange(0, max(len(points), 1), PASSAGE_CHARS)
    traits = np.zeros((len(starts), TRAITS), np.float32)
    if not len(points):
        return traits
    lengths = np.minimum(PASSAGE_CHARS, len(points) - starts)
    kinds = character_kinds()[points]
    for kind in range(6):
        traits[:, kind] = np.add.reduceat((kinds == kind).astype(np.int32), starts) / lengths
    for row, start in enumerate(starts.tolist()):
        words = text[start : start + PASSAGE_CHARS].split()
        if words:
            traits[row, 6] = len(set(words)) / len(words)
            traits[row, 7] = sum(map(str.__eq__, words, words[1:])) / len(words)
            traits[row, 8] = min(sum(map(len, words)) / len(words) / 10, 5)
    traits[:, 9] = lengths / PASSAGE_CHARS
    return traits


class AttentionModel:
    """Passage encoder, gated attention and classifier; parameters are plain arrays."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.centre, self.spread = np.zeros(TRAITS), np.ones(TRAITS)
        shapes = {"encode": (TRAITS, HIDDEN), "shift": (HIDDEN,), "look": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "weigh": (GATES,), "judge": (HIDDEN,), "bias": (1,)}
        self.parts = {k: draw.normal(0, 0.3, s) if len(s) > 1 or k in ("weigh", "judge") else np.zeros(s) for k, s in shapes.items()}

    def forward(self, traits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The score of each document, whose passages begin at ``starts``."""
        p = self.parts
        x = (traits - self.centre) / self.spread
        hidden = np.tanh(x @ p["encode"] + p["shift"])
        look = np.tanh(hidden @ p["look"])
        gate = 1 / (1 + np.exp(-hidden @ p["gate"]))
        of = np.repeat(np.arange(len(starts)), np.diff([*starts, len(traits)]))
        raw = (look * gate) @ p["weigh"]
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[of])
        weight /= np.add.reduceat(weight, starts)[of]
        pooled = np.add.reduceat(hidden * weight[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ p["judge"] + p["bias"], -30, 30)))
        return score, {"x": x, "hidden": hidden, "look": look, "gate": gate, "of": of, "weight": weight, "pooled": pooled}

    def gradients(self, traits: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss."""
        p = self.parts
        score, s = self.forward(traits, starts)
        error = (score - labels) / len(labels)
        d_pooled = error[:, None] * p["judge"]
        toward = d_pooled[s["of"]]
        pull = (s["hidden"] * toward).sum(axis=1)
        d_raw = s["weight"] * (pull - np.add.reduceat(s["weight"] * pull, starts)[s["of"]])
        d_mixed = d_raw[:, None] * p["weigh"]
        d_look = d_mixed * s["gate"] * (1 - s["look"] ** 2)
        d_gate = d_mixed * s["look"] * s["gate"] * (1 - s["gate"])
        d_hidden = s["weight"][:, None] * toward + d_look @ p["look"].T + d_gate @ p["gate"].T
        d_inner = d_hidden * (1 - s["hidden"] ** 2)
        return {
            "encode": s["x"].T @ d_inner,
            "shift": d_inner.sum(axis=0),
            "look": s["hidden"].T @ d_look,
            "gate": s["hidden"].T @ d_gate,
            "weigh": (s["look"] * s["gate"]).T @ d_raw,
            "judge": s["pooled"].T @ error,
            "bias": np.array([error.sum()]),
        }

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> AttentionModel:
        """Adam steps over random batches; the same input gives the same model."""
        everything = np.concatenate(documents)
        self.centre, self.spread = everything.mean(axis=0), everything.std(axis=0) + 1e-3
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.parts.items()}
        square = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for step in range(1, STEPS + 1):
            batch = draw.integers(0, len(documents), min(BATCH, len(documents)))
            chosen = [documents[i] for i in batch]
            starts = np.cumsum([0, *map(len, chosen[:-1])])
            rate = RATE * (1 - step / (STEPS + 1))
            for k, g in self.gradients(np.concatenate(chosen), starts, labels[batch]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.parts[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = FITTED_DOCUMENTS) -> AttentionModel:
    """Fit a model on ``labels`` (doc_id, label 0 or 1) and the texts of ``docs`` (doc_id, text).

    If there are more than about ``most`` labels, an even share is drawn by a hash
    of the id, so that what is fitted on the driver stays small. NULL labels are
    left out. Without labels every document scores one half.
    """
    labels = labels.where("label is not null")
    count = labels.count()
    slices = 1 << 20
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(slices)) < int(slices * min(1.0, most / max(count, 1)))

    @F.pandas_udf("binary")
    def traits(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: describe_passages(text).tobytes())

    rows = docs.where(drawn).join(labels.where(drawn), "doc_id").select("doc_id", "label", traits("text").alias("traits")).toPandas()
    model = AttentionModel()
    if not len(rows):
        model.parts["judge"][:] = 0
        return model
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    documents = [np.frombuffer(x, np.float32).reshape(-1, TRAITS) for x in rows["traits"]]
    return model.fit(documents, rows["label"].to_numpy(np.float64))


def score_quality(text: Column, model: AttentionModel) -> Column:
    """How likely a whole text has label 1, from 0 to 1; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = []
        for first in range(0, len(texts), 256):
            documents = [describe_passages(text) for text in texts.iloc[first : first + 256]]
            starts = np.cumsum([0, *map(len, documents[:-1])])
            scores.append(model.forward(np.concatenate(documents), starts)[0])
        return pd.Series(np.concatenate(scores) if scores else np.empty(0))

    return score(text)
