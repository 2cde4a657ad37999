"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, in both directions, and
gives every byte a probability for each learned language; a document's
probabilities are the mean over its bytes. It is trained in numpy by
backpropagation through time on short excerpts of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dapur.llm.sampling import sample_per_label
from dapur.llm.wordhash import text_slices

UNDETERMINED = "und"
WINDOW = 64
HIDDEN = 8
_BATCH = 1024


@dataclass
class LanguageModel:
    """Weights of the network: ``enter``, ``keep`` and ``start`` per direction, and the output layer."""

    languages: list[str]
    enter: list[np.ndarray]  # 3 x 256 x H: what each byte adds to update gate, reset gate and candidate
    keep: list[np.ndarray]  # 3 x H x H: what the last state adds to them
    out: np.ndarray  # 2H x languages
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [*self.enter, *self.keep, self.out, self.bias]


def _gate(x: np.ndarray) -> np.ndarray:
    """Piecewise linear sigmoid, in place."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


def _states(enter: np.ndarray, keep: np.ndarray, codes: np.ndarray, tape: list | None = None) -> np.ndarray:
    """States after each step for byte codes of shape (steps, windows)."""
    steps, n = codes.shape
    size = keep.shape[1]
    states = np.empty((steps, n, size), np.float32)
    state = np.zeros((n, size), np.float32)
    buffers = np.empty((3, n, size), np.float32)
    for t in range(steps):
        update, reset, candidate = buffers if tape is None else np.empty_like(buffers)
        for k, x in enumerate((update, reset, candidate)):
            np.take(enter[k], codes[t], 0, out=x, mode="clip")
        update += state @ keep[0]
        reset += state @ keep[1]
        kept = state @ keep[2]
        _gate(update)
        _gate(reset)
        candidate += reset * kept
        np.tanh(candidate, out=candidate)
        if tape is not None:
            tape.append((state, update, reset, candidate, kept))
        state = np.subtract(state, candidate, out=states[t])
        state *= update
        state += candidate
    return states


def _backward(keep: np.ndarray, codes: np.ndarray, tape: list, upstream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``enter`` and ``keep`` given the loss's gradient at each state."""
    steps, n = codes.shape
    size = keep.shape[1]
    grad_x = np.empty((3, steps, n, size), np.float32)
    grad_keep = np.zeros_like(keep)
    carry = np.zeros((n, size), np.float32)
    slope = lambda gate: ((gate > 0) & (gate < 1)) * np.float32(0.25)
    for t in range(steps - 1, -1, -1):
        state, update, reset, candidate, kept = tape[t]
        grad = upstream[t] + carry
        d_candidate = grad * (1 - update) * (1 - candidate * candidate)
        d_update = grad * (state - candidate) * slope(update)
        d_reset = d_candidate * kept * slope(reset)
        carry = grad * update
        for k, d in enumerate((d_update, d_reset, d_candidate * reset)):
            grad_keep[k] += state.T @ d
            carry += d @ keep[k].T
        grad_x[0, t], grad_x[1, t], grad_x[2, t] = d_update, d_reset, d_candidate
    grad_enter = np.zeros((3, 256, size), np.float32)
    order = np.argsort(codes, axis=None, kind="stable")
    seen, first = np.unique(codes.ravel()[order], return_index=True)
    grad_enter[:, seen] = np.add.reduceat(grad_x.reshape(3, -1, size)[:, order], first, 1)
    return grad_enter, grad_keep


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def fit(excerpts: list[bytes], labels: list[str], *, hidden: int = HIDDEN, window: int = 32,
        steps: int = 250, batch: int = 160, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Train on excerpts with known languages. Repeatable; without excerpts the model knows no language."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    weights = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages, [weights(3, 256, hidden) for _ in "ab"], [weights(3, hidden, hidden) for _ in "ab"],
                          weights(2 * hidden, len(languages)), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return model
    by_language = [[np.frombuffer(x, np.uint8) for x, y in zip(excerpts, labels, strict=True) if y == name and x]
                   or [np.full(1, 32, np.uint8)] for name in languages]
    arrays = model.arrays()
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in arrays]
    for step in range(1, steps + 1):
        target = rng.integers(0, len(languages), batch)
        codes = np.full((window, batch), 32, np.uint8)
        for k, y in enumerate(target):
            text = by_language[y][rng.integers(len(by_language[y]))]
            piece = text[rng.integers(max(1, len(text) - window + 1)):][:window]
            codes[:len(piece), k] = piece
        tapes: list[list] = [[], []]
        ahead = _states(model.enter[0], model.keep[0], codes, tapes[0])
        back = _states(model.enter[1], model.keep[1], codes[::-1], tapes[1])[::-1]
        both = np.concatenate([ahead, back], 2)
        error = _softmax(both @ model.out + model.bias)
        error[:, np.arange(batch), target] -= 1
        error /= window * batch
        up = error @ model.out.T
        first = _backward(model.keep[0], codes, tapes[0], up[..., :hidden])
        second = _backward(model.keep[1], codes[::-1], tapes[1], up[::-1, :, hidden:])
        gradients = [first[0], second[0], first[1], second[1],
                     both.reshape(-1, 2 * hidden).T @ error.reshape(-1, len(languages)), error.sum((0, 1))]
        for a, g, (m, v) in zip(arrays, gradients, moments, strict=True):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            a -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def position_probabilities(model: LanguageModel, codes: np.ndarray) -> np.ndarray:
    """Language probabilities at every byte, for byte codes of shape (steps, windows)."""
    ahead = _states(model.enter[0], model.keep[0], codes)
    back = _states(model.enter[1], model.keep[1], codes[::-1])[::-1]
    half = model.keep[0].shape[1]
    scores = ahead.reshape(-1, half) @ model.out[:half]
    scores += back.reshape(-1, half) @ model.out[half:]
    scores += model.bias
    np.exp(np.minimum(scores, 60, out=scores), out=scores)
    scores /= scores @ np.ones((scores.shape[1], 1), np.float32)
    return scores.reshape(*codes.shape, -1)


def document_probabilities(model: LanguageModel, column: pa.Array, window: int = WINDOW) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; zeros for empty texts."""
    result = np.zeros((len(column), len(model.languages)))
    for row, data, offsets in text_slices(column):
        sizes = np.diff(offsets)
        counts = -(-sizes // window)
        docs = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, ends = offsets[:-1][docs] + nth * window, offsets[1:][docs]
        for at in range(0, len(docs), _BATCH):
            some = slice(at, at + _BATCH)
            place = starts[some] + np.arange(window)[:, None]
            inside = place < ends[some]
            codes = np.where(inside, data[np.minimum(place, len(data) - 1)], 32)
            shares = position_probabilities(model, codes)
            shares[~inside] = 0
            first = np.flatnonzero(np.diff(docs[some], prepend=-1))
            result[row + docs[some][first]] += np.add.reduceat(shares.sum(0), first, 0)
        result[row:row + len(sizes)] /= np.maximum(sizes, 1)[:, None]
    return result


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct ``(lang, score)`` of a text column.

    ``und`` with score 0 for null texts, texts without a letter, and a model
    that knows no language. A model of one language gives it with score 1.
    """
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for column in batches:
            shares = document_probabilities(model, column) if len(model.languages) else np.zeros((len(column), 1))
            known = shares.max(1) > 0
            best = np.where(known, shares.argmax(1), len(model.languages))
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(np.minimum(shares.max(1), 1.0))], ["lang", "score"])

    guess = F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(has_letter, guess["lang"]).otherwise(UNDETERMINED).alias("lang"),
                    F.when(has_letter, guess["score"]).otherwise(0.0).alias("score"))


def train(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = 400, excerpt: int = 400) -> LanguageModel:
    """Fit a model on a bounded sample: about ``per_language`` excerpts of ``excerpt`` characters.

    Rows without a language, key or letter are not used.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("y")).where(
        F.col("y").isNotNull() & F.col("k").isNotNull() & F.col("t").rlike(r"\p{L}"))
    start = F.pmod(F.xxhash64("k"), F.greatest(F.length("t") - excerpt, F.lit(0)) + 1) + 1
    cut = rows.select("k", "y", F.substring("t", start.cast("int"), F.lit(excerpt)).alias("t"))
    sample = sample_per_label(cut, "y", "k", per_language).orderBy("k", "y", "t").collect()
    return fit([r.t.encode() for r in sample], [r.y for r in sample])


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text",
             lang_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """``docs`` with the predicted language of every whole text and its probability."""
    guess = "__language_guess"
    return docs.withColumn(guess, language_of(model, F.col(text))).withColumns(
        {lang_column: F.col(guess)["lang"], score_column: F.col(guess)["score"]}).drop(guess)


def keep_identified(docs: DataFrame, model: LanguageModel, *, min_score: float = 0.4, text: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text is in one of the model's languages with at least ``min_score``; columns unchanged.

    A model that knows no language can't tell texts apart: every text with a letter is kept.
    """
    if not len(model.languages):
        return docs.where(F.col(text).rlike(r"\p{L}"))
    guess = "__language_guess"
    return docs.withColumn(guess, language_of(model, F.col(text))).where(
        F.col(guess)["score"] >= min_score).select(docs.columns)
