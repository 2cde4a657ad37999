"""Exact byte-pair encoding by backtracking over longest matches, and decoding through an offset table.

An Aho-Corasick automaton finds every token that occurs in a word. The encoder
takes the longest one at each place as long as it is compatible with the token
before it, and steps back otherwise. Two tokens are compatible when encoding
their joined text gives the two again; a row of tokens that are all compatible
with their neighbours is what merging by rank would give.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "\n"  # stands for the end-of-word suffix; no byte is written as a line break
_NEVER = 1 << 60
_KEPT_PIECES = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class TokenTexts:
    """The text of every token in one blob with an offset table: all that decoding needs."""

    def __init__(self, tokens: dict[str, int]) -> None:
        texts = [b""] * (max(tokens.values()) + 1)
        for token, number in tokens.items():
            texts[number] = token.encode() + b" "
        self.blob = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def __call__(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts of consecutive runs of ids: tokens joined with a blank, copied from the blob by their offsets."""
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        out = np.concatenate([[0], np.cumsum(sizes)])
        text = self.blob[np.arange(out[-1]) + np.repeat(self.offsets[ids] - out[:-1], sizes)]
        stops = out[np.concatenate([[0], ends])]
        keep = np.ones(len(text), bool)
        keep[stops[1:][np.diff(stops) > 0] - 1] = False  # the blank behind each text's last token
        lengths = np.maximum(np.diff(stops) - 1, 0)
        return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)])), pa.py_buffer(text[keep]))


def _stored_tokens(stored: dict) -> dict[str, int]:
    """Ids of all tokens in a tokenizers file, special ones included."""
    return stored["model"]["vocab"] | {token["content"]: token["id"] for token in stored["added_tokens"]}


class Vocabulary:
    """A BPE model read from a tokenizers JSON file with an end-of-word suffix."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        suffix = model["end_of_word_suffix"]
        ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        steps = [step if step["type"] == "Split" else None for step in stored["pre_tokenizer"]["pretokenizers"]]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.characters = byte_characters()
        internal = lambda token: token.removesuffix(suffix) + _END if token.endswith(suffix) and token != suffix else token
        self.automaton = ahocorasick.Automaton()
        for token, number in ids.items():
            if token not in self.special:
                self.automaton.add_word(internal(token), (number, len(internal(token))))
        self.automaton.make_automaton()
        # How each token was merged, and with which rank each pair merges
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = (ids[left], ids[right])
            self.ranks[pair] = rank
            self.made.setdefault(ids[left + right], (*pair, rank))
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.decode = TokenTexts(_stored_tokens(stored))

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Parts of a token that stood at its left (0) or right (1) end, each with the rank of the merge that ended it."""
        parts, until = [(token, _NEVER)], _NEVER
        while token in self.made:
            until = self.made[token][2]
            token = self.made[token][side]
            parts.append((token, until))
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether the joined text of two tokens is encoded as these two."""
        pair = (left, right)
        if (known := self.compatible.get(pair)) is None:
            # A merge across the seam happens if it comes before the merges that use up either part.
            # Equal ranks go from left to right.
            known = self.compatible[pair] = not any(
                (rank := self.ranks.get((a, b), _NEVER)) < until_a and rank <= until_b and rank < _NEVER
                for a, until_a in self._edge(left, 1) for b, until_b in self._edge(right, 0))
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word; its bytes are looked up as characters, the last with the end of the word."""
        text = "".join(map(self.characters.__getitem__, word.encode())) + _END
        matches: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, (token, size) in self.automaton.iter(text):
            matches[last + 1 - size].append((token, last + 1))  # ends rise, so the longest comes last
        tokens: list[int] = []
        starts = [0]
        while starts[-1] < len(text):
            options = matches[starts[-1]]
            while options:
                token, end = options.pop()
                # A place without options left can't be passed; it was tried before.
                if (end == len(text) or matches[end]) and (not tokens or self.fits(tokens[-1], token)):
                    tokens.append(token)
                    starts.append(end)
                    break
            else:
                starts.pop()
                tokens.pop()
        return tokens

    def _encode_piece(self, piece: str) -> bytes:
        ids: list[bytes] = []
        for part in self.cut_special(piece):
            if part in self.special:
                ids.append(np.int32(self.special[part]).tobytes())
                continue
            plain = part if part.isascii() else unicodedata.normalize("NFC", part)
            lower = plain.lower() if plain.isascii() else "".join(map(str.lower, plain))
            for word in self.split(lower):
                if (own := self.words.get(word)) is None:
                    own = self.words[word] = np.array(self.encode_word(word), np.int32).tobytes()
                ids.append(own)
        return b"".join(ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. White space is dropped, so pieces between blanks are encoded once each."""
        known, parts = self.known, text.split(" ")
        for part in parts:
            if part not in known:
                known[part] = self._encode_piece(part)
        ids = np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)
        for kept in (known, self.words, self.compatible):
            if len(kept) > _KEPT_PIECES:
                kept.clear()
        return ids


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per Python worker and file."""
    return Vocabulary(path)


@lru_cache(maxsize=2)
def token_texts(path: str) -> TokenTexts:
    """One offset table per Python worker and file. Workers that decode need no more than that."""
    with open(path, encoding="utf-8") as file:
        return TokenTexts(_stored_tokens(json.load(file)))


def encode(text: Column, path: str) -> Column:
    """Ids of every whole text as ``array<int>``; none for null, empty and blank texts."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = vocabulary(path)
        for column in batches:
            ids = [model.encode(x) if (x := value.as_py()) else np.zeros(0, np.int32) for value in column]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def decode(ids: Column, path: str) -> Column:
    """Text of every array of ids, special tokens included; empty for null and empty arrays."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = token_texts(path)
        for column in batches:
            parts = [pa.array([], pa.large_string())]
            for at in range(0, len(column), 256):
                some = column.slice(at, 256)
                sizes = some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                parts.append(texts(some.flatten().to_numpy(), np.cumsum(sizes)))
            yield pa.concat_arrays(parts).cast(pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(ids)
