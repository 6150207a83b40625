"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read whole, in stretches of ``STRETCH`` bytes that run through the
network side by side.  Every byte gets a probability for each language from
what stands before and after it; a document's probabilities are the mean over
its bytes.  The network is trained in numpy, by backpropagation through time,
on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.session import tune

STRETCH, WIDTH, SIDE_BY_SIDE = 64, 8, 2048
UNKNOWN = "und"


def stretches(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of ``STRETCH`` bytes, filled up with zeros; each row's text and length."""
    sizes = np.array([len(t) for t in texts], np.int64)
    rows = -(-sizes // STRETCH)
    starts = np.cumsum(rows) - rows
    flat = np.zeros(int(rows.sum()) * STRETCH, np.uint8)
    for text, start in zip(texts, (starts * STRETCH).tolist(), strict=True):
        flat[start : start + len(text)] = np.frombuffer(text, np.uint8)
    owner = np.repeat(np.arange(len(texts)), rows)
    lengths = np.minimum(sizes[owner] - (np.arange(len(owner)) - starts[owner]) * STRETCH, STRETCH)
    return flat.reshape(-1, STRETCH), owner, lengths


class ByteGru:
    """Two gated recurrent layers, one per direction, and a softmax at every byte.

    For each direction, ``into`` holds what each byte value adds to the update
    gate, the reset gate and the candidate, and ``back`` what the state adds.
    Gates are ``(1 + tanh) / 2``.
    """

    def __init__(self, languages: Sequence[str], seed: int = 0):
        random = np.random.default_rng(seed)
        self.languages = list(languages)
        draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.weights = {}
        for way in ("ahead", "behind"):
            self.weights[f"{way}_into"] = draw(256, 3 * WIDTH, scale=0.3)
            self.weights[f"{way}_back"] = draw(WIDTH, 3 * WIDTH, scale=WIDTH**-0.5)
            self.weights[f"{way}_out"] = draw(WIDTH, len(languages), scale=WIDTH**-0.5)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _run(self, way: str, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of one direction after each step; ``steps`` is (time, stretch)."""
        into, back = self.weights[f"{way}_into"], self.weights[f"{way}_back"]
        states = np.empty((*steps.shape, WIDTH), np.float32)
        state = np.zeros((steps.shape[1], WIDTH), np.float32)
        order = range(len(steps)) if way == "ahead" else range(len(steps) - 1, -1, -1)
        for t in order:
            inputs, recurrent = into[steps[t]], state @ back
            gates = inputs[:, : 2 * WIDTH] + recurrent[:, : 2 * WIDTH]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:, :WIDTH], gates[:, WIDTH:]
            candidate = recurrent[:, 2 * WIDTH :] * reset
            candidate += inputs[:, 2 * WIDTH :]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((t, state, update, reset, candidate, recurrent[:, 2 * WIDTH :]))
            np.subtract(state, candidate, out=states[t])
            states[t] *= update
            states[t] += candidate
            state = states[t]
        return states

    def _probabilities(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        scores = ahead @ self.weights["ahead_out"] + behind @ self.weights["behind_out"] + self.weights["bias"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores

    def document_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """One row per text: the mean over its bytes of each language's probability."""
        rows, owner, lengths = stretches(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(rows), SIDE_BY_SIDE):
            steps = np.ascontiguousarray(rows[i : i + SIDE_BY_SIDE].T)
            labels = self._probabilities(self._run("ahead", steps), self._run("behind", steps))
            labels *= (np.arange(STRETCH)[:, None] < lengths[i : i + SIDE_BY_SIDE])[:, :, None]
            np.add.at(total, owner[i : i + SIDE_BY_SIDE], labels.sum(axis=0))
        return total / np.maximum([[len(t)] for t in texts], 1)

    def gradients(self, rows: np.ndarray, lengths: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the cross entropy at every byte."""
        steps = np.ascontiguousarray(rows.T)
        kept: dict[str, list] = {"ahead": [], "behind": []}
        states = {way: self._run(way, steps, kept[way]) for way in kept}
        error = self._probabilities(states["ahead"], states["behind"])
        error[:, np.arange(len(rows)), targets] -= 1
        error *= (np.arange(STRETCH)[:, None] < lengths)[:, :, None] / np.float32(lengths.sum())
        found = {"bias": error.sum(axis=(0, 1))}
        for way, history in kept.items():
            back, out = self.weights[f"{way}_back"], self.weights[f"{way}_out"]
            found[f"{way}_out"] = np.tensordot(states[way], error, ([0, 1], [0, 1]))
            from_labels = error @ out.T
            into, into_back = np.zeros((256, 3 * WIDTH), np.float32), np.zeros_like(back)
            later = np.zeros((len(rows), WIDTH), np.float32)
            for t, before, update, reset, candidate, recurrent in reversed(history):
                state = later + from_labels[t]
                to_candidate = state * (1 - update) * (1 - candidate**2)
                # A gate g = (1 + tanh a) / 2 has the slope 2 g (1 - g).
                to_update = state * (before - candidate) * 2 * update * (1 - update)
                to_reset = to_candidate * recurrent * 2 * reset * (1 - reset)
                to_inputs = np.concatenate([to_update, to_reset, to_candidate], axis=1)
                to_recurrent = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
                np.add.at(into, steps[t], to_inputs)
                into_back += before.T @ to_recurrent
                later = state * update + to_recurrent @ back.T
            found[f"{way}_into"], found[f"{way}_back"] = into, into_back
        return found

    def train(self, texts: Sequence[bytes], labels: Sequence[str], updates: int = 400, batch: int = 256, seed: int = 0) -> ByteGru:
        """Adam over random stretches, as many of each language."""
        random = np.random.default_rng(seed)
        rows, owner, lengths = stretches(texts)
        targets = np.array([self.languages.index(label) for label in labels])[owner]
        of_language = [np.flatnonzero(targets == k) for k in range(len(self.languages))]
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for n in range(1, updates + 1):
            some = np.concatenate([random.choice(own, batch // len(of_language) + 1) for own in of_language])
            rate = 0.02 * min(1, 2 * (1 - n / (updates + 1)))
            for k, slope in self.gradients(rows[some], lengths[some], targets[some]).items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                self.weights[k] -= (rate * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-8)).astype(np.float32)
        return self


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def spread_bytes(text: Column, pieces: int, size: int) -> Column:
    """``pieces`` runs of ``size`` bytes at even distances from the start to the end of a text; a shorter text is taken whole."""
    room = F.octet_length(text) - size
    taken = [F.substring(text, (F.lit(i) * room / (pieces - 1)).cast("int") + 1, F.lit(size)) for i in range(pieces)]
    return F.when(F.octet_length(text) > pieces * size, F.concat(*taken)).otherwise(text)


def train_language_model(
    docs: DataFrame, docs_per_language: int = 300, bytes_per_doc: int = 4096, updates: int = 400, most_languages: int = 100
) -> ByteGru | None:
    """A network trained on labelled ``docs (doc_id, text, lang)`` that are not held out.

    The sample has up to ``docs_per_language`` documents of each language, by a
    hash of their ids, and up to ``bytes_per_doc`` bytes of each, from all parts
    of the text.  Of more than ``most_languages`` labels, those with the most
    documents are learned.  Together this bounds what the training process
    holds.  Of rows that share a doc_id, the one with the smallest label and text
    counts.  Returns None if no document has a label.
    """
    labelled = docs.filter(~held_out() & F.col("lang").isNotNull())
    common = labelled.groupBy("lang").count().orderBy(F.col("count").desc(), "lang").limit(most_languages)
    labelled = labelled.filter(F.col("lang").isin([r.lang for r in common.collect()]))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = labelled.select("lang", "doc_id", nth.alias("nth")).filter(F.col("nth") <= docs_per_language).select("doc_id")
    text = spread_bytes(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 8, bytes_per_doc // 8)
    rows = (
        labelled.join(F.broadcast(drawn), "doc_id", "left_semi").select("doc_id", "lang", text.alias("text"))
        .filter(F.octet_length("text") > 0).groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("row")).select("doc_id", "row.*").collect()
    )
    if not rows:
        return None
    rows.sort(key=lambda r: r.doc_id)
    return ByteGru(sorted({r.lang for r in rows})).train([bytes(r.text) for r in rows], [r.lang for r in rows], updates)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(model: ByteGru | None, text: Column) -> Column:
    """The language of a text and its score from 0 to 1, as a struct ``(lang, score)``.

    The language is ``und``, with score 0, for a text that is null or has no
    letter, and for every text if there is no model.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = model.document_probabilities([t or b"" for t in texts])
        return pd.DataFrame({"lang": np.array(model.languages, object)[found.argmax(axis=1)], "score": np.minimum(found.max(axis=1), 1.0)})

    return F.when(has_letter(text), predict.asNondeterministic()(text.cast("binary"))).otherwise(unknown)


def with_known_language(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language can be told.

    If no document has a label to learn from, only texts without letters are dropped.
    """
    tune(docs.sparkSession)
    model = train_language_model(docs, **options)
    if model is None:
        return docs.filter(has_letter(F.col("text")))
    judged = docs.select(F.struct("*").alias("row"), language(model, F.col("text"))["lang"].alias("language"))
    return judged.filter(F.col("language") != UNKNOWN).select("row.*")
