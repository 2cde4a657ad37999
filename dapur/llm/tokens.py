"""Token ids of whole texts from a public tokenizer file, at the cost of their different words.

Byte-pair encoding never merges across the blank before a word. So a text is
cut there, each different piece is encoded once by the tokenizers library, and
a text's ids are those of its pieces, joined. Plain pieces such as "end.\\nNext"
are cut further, into letters, marks and line breaks. The result equals
encoding the whole text at once.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

_KEPT_PIECES = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# White space beside a blank, or at either end; elsewhere a blank is a safe place to cut.
_SPACE = r"[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]"
_IRREGULAR = f" {_SPACE}|{_SPACE} |^{_SPACE}|{_SPACE}$"
# Pieces of letters, some marks and single line breaks, which byte-pair encoding never joins with one another. The
# letters are Latin and Cyrillic ones that stay single letters when normalised and in lower case.
_PLAIN = regex.compile(r"( ?[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁ]+| ?[.,;:!?$%&*#]+|(?<=\S)\n(?=\S))+")
_PIECES_A_CALL = 1000


def _cut_irregular(text: str) -> list[str]:
    """Cut before every single blank that stands between two characters that aren't white space."""
    parts = text.split(" ")
    result = [parts[0]]
    for part in parts[1:]:
        if part and result[-1] and not part[0].isspace() and not result[-1][-1].isspace():
            result.append(" " + part)
        else:
            result[-1] += " " + part
    return result


class PieceEncoder:
    """Encodes texts with a tokenizers file and remembers the ids of pieces, up to about a million."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A special token cuts a text before anything else does, so it can stand between pieces encoded in one call.
        special = self.tokenizer.get_added_tokens_decoder()
        self.between_id = next(number for number, token in special.items() if not (token.lstrip or token.rstrip or token.single_word))
        self.between = special[self.between_id].content
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null texts are empty."""
        if len(self.known) > _KEPT_PIECES:
            self.known.clear()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        irregular = pc.match_substring_regex(texts, _IRREGULAR)
        result = self._regular(pc.if_else(irregular, "", texts))
        for k in np.flatnonzero(irregular.to_numpy(zero_copy_only=False)).tolist():
            result[k] = b"".join(self._look_up(_cut_irregular(texts[k].as_py())))
        return result

    def _regular(self, texts: pa.Array) -> list[bytes]:
        """Ids of texts that can be cut at every blank; each different piece of them is looked up once."""
        cut = pc.split_pattern(texts, " ")
        coded = cut.flatten().dictionary_encode()
        pieces, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
        starts = cut.offsets.to_numpy()
        first = [pieces[k] for k in which[starts[:-1]]]  # the only pieces without a blank before them
        which[starts[:-1]] = len(pieces) + np.arange(len(first))
        ids = self._look_up([" " + piece for piece in pieces] + first)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins, lengths = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        joined = np.frombuffer(b"".join(ids), "<u4")[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)]
        return [joined[a:b].tobytes() for a, b in pairwise(ends[starts].tolist())]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that stand as they are, blanks included."""
        known = self.known
        new = {piece for piece in pieces if piece not in known}
        if new:
            cut = {piece: units for piece in new if not piece[1:].isalpha() and (found := _PLAIN.fullmatch(piece)) and len(units := found.captures(1)) > 1}
            self._learn([*{unit for units in cut.values() for unit in units if unit not in known} | (new - cut.keys())])
            known.update((piece, b"".join(map(known.__getitem__, units))) for piece, units in cut.items())
        return [*map(known.__getitem__, pieces)]

    def _learn(self, new: list[str]) -> None:
        """Encode pieces, many in one call."""
        for at in range(0, len(new), _PIECES_A_CALL):
            some = new[at:at + _PIECES_A_CALL]
            ids = self._encode(self.between.join(some))
            cuts = (4 * np.flatnonzero(ids == self.between_id)).tolist()
            if len(cuts) == len(some) - 1:
                stored = ids.tobytes()
                self.known.update((piece, stored[a + 4:b]) for piece, (a, b) in zip(some, pairwise([-4, *cuts, len(stored)]), strict=True))
            else:  # a piece holds the special token itself
                self.known.update((piece, self._encode(piece).tobytes()) for piece in some)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker and file, so what it remembers serves later tasks too."""
    return PieceEncoder(path)
