"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents are labelled, so a first pass labels tokens: word beginnings
and whole words that occur in toxic documents and hardly ever in clean ones
mark their tokens as toxic. A two-state chain over the words of each sentence
is then fitted to those labels. Forward-backward gives every word of a whole
text its marginal probability of being toxic; the words above one half give
the offending spans, and the expected number of toxic words gives the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dapur.llm.sampling import sample_per_label
from dapur.llm.wordhash import LOWER, Words, find_words, text_slices, windows

# Letters and all bytes of non-ASCII characters make words; everything else separates them.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[65:91] = _NO_LETTER[97:123] = _NO_LETTER[128:] = False
_SENTENCE_END = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))
PREFIXES = (4, 5, 6, 7)  # bytes of a word's beginning that make a feature of their own
_LONGEST_SENTENCE = 64


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, the chain's weights and the document calibration."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    enter: float  # toxic after clean, against clean after clean
    stay: float  # toxic after toxic, against clean after toxic
    slope: float
    offset: float


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words, and one row of feature hashes per kind: the whole word, then its beginnings (0 where it is shorter)."""
    words = find_words(data, offsets, _NO_LETTER, LOWER)
    kinds = [words.hashes()]
    for size in PREFIXES:
        part = words.span_hash(words.starts, np.minimum(words.starts + size, words.ends)) ^ np.uint64(size)
        part[words.ends - words.starts < size] = 0
        kinds.append(part)
    return words, np.stack(kinds)


def _emissions(model: ToxicityModel, kinds: np.ndarray) -> np.ndarray:
    """Log odds that a word is toxic before its neighbours are seen."""
    total = np.full(kinds.shape[1], model.bias)
    if len(model.features):
        for row in kinds:
            at = np.minimum(np.searchsorted(model.features, row), len(model.features) - 1)
            total += np.where(model.features[at] == row, model.weights[at], 0.0)
    return total


def _sentences(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and lengths of the chains: sentences, cut after 64 words."""
    n = len(words.starts)
    ends = np.concatenate([[0], np.cumsum(_SENTENCE_END[data])])
    new = np.ones(n, bool)
    new[1:] = (words.docs[1:] != words.docs[:-1]) | (ends[words.starts[1:]] > ends[words.starts[:-1]])
    first = np.flatnonzero(new)
    nth = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    first = np.flatnonzero(nth % _LONGEST_SENTENCE == 0)
    return first, np.diff(np.append(first, n))


def _messages(model: ToxicityModel, emissions: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Odds that reach each word from before (with its own emission) and from behind.

    With two states a message is one number. All chains step together, the
    longest first, so a step touches only chains that are long enough.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    still = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    own = np.exp(np.clip(emissions, -30, 30))
    enter, stay = np.exp(model.enter), np.exp(model.stay)
    ahead, behind = own.copy(), np.ones(len(own))
    for t in range(1, len(still)):
        at = first[:still[t]] + t
        before = ahead[at - 1]
        # weights of toxic and clean now, summed over the state before
        ahead[at] = own[at] * (enter + before * stay) / (1 + before)
    for t in range(len(still) - 1, 0, -1):
        at = first[:still[t]] + t
        after = own[at] * behind[at]
        behind[at - 1] = (1 + after * stay) / (1 + after * enter)
    return ahead, behind


def _marginals(model: ToxicityModel, data: np.ndarray, words: Words, kinds: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic, given its whole sentence."""
    ahead, behind = _messages(model, _emissions(model, kinds), *_sentences(data, words))
    odds = ahead * behind
    return odds / (1 + odds)


def _seed_features(kinds: np.ndarray, words: Words, toxic: np.ndarray, ratio: float) -> np.ndarray:
    """Features that stand in toxic texts far more often than chance and copying explain.

    Texts that share the smallest hash of their word pairs count once, so the
    words of a toxic text with many near copies don't look toxic themselves.
    """
    pairs, whole = windows(kinds[0], words.firsts, 2)
    smallest = np.full(len(toxic), np.uint64(2**64 - 1))
    np.minimum.at(smallest, words.docs[whole], pairs[whole])
    smallest[smallest == np.uint64(2**64 - 1)] = np.flatnonzero(smallest == np.uint64(2**64 - 1))
    group = np.unique(smallest, return_inverse=True)[1].astype(np.uint64)
    bad = toxic[words.docs]

    def counts(row: np.ndarray, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each feature with the number of different ``who`` it occurs with."""
        order = np.lexsort((who, row))
        row, who = row[order], who[order]
        new = np.append(True, (row[1:] != row[:-1]) | (who[1:] != who[:-1]))[:len(row)]
        return np.unique(row[new], return_counts=True)

    seeds = []
    n_toxic, n_clean = len(np.unique(group[toxic])), int((~toxic).sum())
    for row in kinds:
        features, hits = counts(row[bad & (row > 0)], group[words.docs[bad & (row > 0)]])
        others, misses = counts(row[~bad & (row > 0)], words.docs[~bad & (row > 0)])
        clean = np.zeros(len(features))
        if len(others):
            at = np.minimum(np.searchsorted(others, features), len(others) - 1)
            clean = np.where(others[at] == features, misses[at], 0)
        likelier = (hits + 0.5) / (n_toxic + 1) > ratio * (clean + 0.5) / (n_clean + 1)
        # so many toxic texts by chance: less than one feature of all is expected to do it
        surprising = (hits - 2 * clean) * np.log((n_toxic + n_clean) / n_toxic) > np.log(len(features) + 1)
        seeds.append(features[likelier & surprising])
    return np.unique(np.concatenate(seeds))


def fit(texts: list[str], toxic: list[bool], *, ratio: float = 10.0, steps: int = 40) -> ToxicityModel:
    """Label tokens, fit the chain to them by gradient ascent, then calibrate the document score.

    Without toxic or without clean examples every document scores near the
    share of toxic examples (0 when there are none).
    """
    bad = np.array(toxic, bool)
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -6.0, 0.0, 0.5, 0.0, -6.0)
    if not bad.any() or bad.all():
        model.offset = 6.0 if bad.any() else -6.0
        return model
    parts = [(row, data, offsets, *_words(data, offsets)) for row, data, offsets in text_slices(pa.array(texts, pa.string()), 1 << 30)]
    _, data, offsets, words, kinds = parts[0]
    seeds = _seed_features(kinds, words, bad, ratio)
    if not len(seeds):
        model.offset = float(np.log(bad.mean() / (1 - bad.mean())))
        return model
    at = np.minimum(np.searchsorted(seeds, kinds), len(seeds) - 1)
    kind, word = np.nonzero(seeds[at] == kinds)  # occurrences of the seeds
    feature = at[kind, word]
    labels = np.zeros(kinds.shape[1], bool)
    labels[word] = True
    labels &= bad[words.docs]
    model.features, model.weights = seeds, np.zeros(len(seeds))
    first, sizes = _sentences(data, words)
    last_of_chain = np.zeros(len(labels), bool)
    last_of_chain[first + sizes - 1] = True
    linked = np.flatnonzero(~last_of_chain)  # words with a next word in their chain
    count = np.bincount(feature, minlength=len(seeds)) + 1.0
    for _ in range(steps):
        emissions = model.bias + np.bincount(word, model.weights[feature], len(labels))
        ahead, behind = _messages(model, emissions, first, sizes)
        odds = ahead * behind
        error = labels - odds / (1 + odds)
        # joint odds of the four pairs of neighbouring states
        left, right = ahead[linked], np.exp(np.clip(emissions[linked + 1], -30, 30)) * behind[linked + 1]
        from_clean, from_toxic = right * np.exp(model.enter), left * right * np.exp(model.stay)
        total = 1 + from_clean + left + from_toxic
        now, then = labels[linked], labels[linked + 1]
        model.enter += 4 * float(np.sum(~now & then) - np.sum(from_clean / total)) / max(20, labels.sum())
        model.stay += 4 * float(np.sum(now & then) - np.sum(from_toxic / total)) / max(20, labels.sum())
        model.bias += 4 * float(error.sum()) / max(20, labels.sum())
        model.weights += 6 * np.bincount(feature, error[word], len(seeds)) / count - 0.002 * model.weights
        model.bias, model.enter, model.stay = (float(np.clip(x, -12, 6)) for x in (model.bias, model.enter, model.stay))
    expected = np.bincount(words.docs, _marginals(model, data, words, kinds), len(bad))
    _calibrate(model, expected, bad)
    return model


def _signal(expected: np.ndarray) -> np.ndarray:
    return np.log(expected + 0.01)


def _calibrate(model: ToxicityModel, expected: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression of the label on the log of the expected number of toxic words."""
    x = np.stack([_signal(expected), np.ones(len(toxic))])
    beta = np.zeros(2)
    for _ in range(30):  # Newton's method with a little shrinkage
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        slope = x @ (toxic - p) - 0.05 * beta
        beta += np.linalg.solve((x * p * (1 - p)) @ x.T + 0.05 * np.eye(2), slope)
    model.slope, model.offset = float(beta[0]), float(beta[1])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Struct ``(score, spans)`` of a text column.

    ``score`` is between 0 and 1. ``spans`` lists (start, end, score) of runs of
    toxic words in code points of the text. Null and empty texts have the
    score of a text without toxic words, and no spans.
    """
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            expected = np.zeros(len(column))
            spans: list[list[dict]] = [[] for _ in range(len(column))]
            for row, data, offsets in text_slices(column):
                words, kinds = _words(data, offsets)
                p = _marginals(model, data, words, kinds)
                expected[row:row + len(offsets) - 1] = np.bincount(words.docs, p, len(offsets) - 1)
                found = np.flatnonzero(p > 0.5)
                if not len(found):
                    continue
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
                joined = (np.diff(found) == 1) & (words.docs[found[1:]] == words.docs[found[:-1]])
                for run in np.split(found, np.flatnonzero(~joined) + 1):
                    doc, a, b = words.docs[run[0]], words.starts[run[0]], words.ends[run[-1]]
                    base = chars[offsets[doc]]
                    spans[row + doc].append({"start": int(chars[a] - base), "end": int(chars[b] - base), "score": float(p[run].max())})
            total = 1 / (1 + np.exp(-np.clip(model.slope * _signal(expected) + model.offset, -30, 30)))
            yield pa.StructArray.from_arrays([pa.array(total), pa.array(spans, span_type)], ["score", "spans"])

    kind = "score double, spans array<struct<start: int, end: int, score: double>>"
    return F.arrow_udf(score, kind).asNondeterministic()(text)


def train(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
          per_label: int = 1500, longest: int = 10_000) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled texts.

    At most about ``per_label`` toxic and as many clean texts are learned from,
    and only texts of up to ``longest`` characters. Rows without key, text or
    label are not used.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), (F.col(toxic) > 0).alias("y")).where(
        F.col("k").isNotNull() & F.col("y").isNotNull() & (F.length("t") <= longest))
    sample = sample_per_label(rows, "y", "k", per_label).orderBy("k", "t").collect()
    return fit([r.t for r in sample], [r.y for r in sample])


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``: the score and the offending spans of every whole text."""
    return docs.withColumn("toxicity", toxicity(model, F.col(text)))
