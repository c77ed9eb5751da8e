"""Token ids of whole texts, from the ``tokenizers`` library, with a cache of text pieces.

A byte-level BPE tokenizer first cuts a text into runs of letters, of marks and of white space,
and encodes each by itself.  Most of these pieces are repeats in a corpus; their ids come from a
dictionary, and only new ones go through the tokenizer, many in one call.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np

FAR = r"\U00010000-\U0010ffff"
#: The tokenizer always cuts between these pieces: English endings, words or marks with a space before them,
#: white space.  Nothing here matches rare characters whose kind depends on the Unicode version.
PIECE = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[^\W_{FAR}]+| ?(?:[^\s\w{FAR}]|[_\U0001f000-\U0001faff])+"
                   r"|[^\S\x1c-\x1f]+(?!\S)|[^\S\x1c-\x1f]+")
#: New pieces in one call of the tokenizer.
PIECES_PER_CALL = 1000
#: Longer pieces are encoded each time instead of being kept.
LONGEST_KEPT = 64

_encoders: dict[tuple[str, int], "CachedEncoder"] = {}


def encoder(path: str, cache_pieces: int = 1_200_000) -> "CachedEncoder":
    """The encoder of this Python process for a tokenizer file; its cache outlives a task."""
    key = (path, cache_pieces)
    if key not in _encoders:
        _encoders[key] = CachedEncoder(path, cache_pieces)
    return _encoders[key]


class _Pieces(dict):
    """Ids of known pieces.  Looking up a new one gives an empty place in ``new``, to be filled before it is read."""

    def __init__(self):
        self.new: dict[str, bytearray] = {}

    def __missing__(self, piece: str) -> bytearray:
        return self.new.setdefault(piece, bytearray())


class CachedEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``encode(text, add_special_tokens=False)`` does.

    ``cache_pieces`` bounds the memory: a full cache starts anew.  Strings of special tokens
    inside a text are read as the tokenizer file says; such a text is encoded as a whole.
    """

    def __init__(self, path: str, cache_pieces: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache_pieces = cache_pieces
        self.known = _Pieces()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.opens = {first: np.zeros(max(vocabulary.values()) + 1, bool) for first in " \n"}  # ids that begin with it
        for first, written in ((" ", "Ġ"), ("\n", "Ċ")):
            self.opens[first][[i for token, i in vocabulary.items() if token.startswith(written)]] = True

    def whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in order; many texts in one call share the work on new pieces."""
        pieces = [PIECE.findall(t) for t in texts]
        cut = [len("".join(p)) == len(t) and not any(s in t for s in self.special) for t, p in zip(texts, pieces)]
        if len(self.known) > self.cache_pieces:
            self.known = _Pieces()
        found = [list(map(self.known.__getitem__, p)) if ok else [self.whole(t)] for t, p, ok in zip(texts, pieces, cut)]
        new, self.known.new = self.known.new, {}
        self._learn(new)
        for piece, place in new.items():
            place += self.known[piece]
            if len(piece) > LONGEST_KEPT:
                del self.known[piece]
        return [b"".join(f) for f in found]

    def _learn(self, new: Iterable[str]) -> None:
        spaced = [p for p in new if p[0] == " " and not p.isspace()]
        bare = [p for p in new if not p[0].isspace()]
        self.known.update((p, self.whole(p)) for p in new if p.isspace())
        for pieces, first, before in (spaced, " ", ""), (bare, "\n", "\n"):
            for k in range(0, len(pieces), PIECES_PER_CALL):
                self._learn_together(pieces[k:k + PIECES_PER_CALL], first, before)

    def _learn_together(self, pieces: list[str], first: str, before: str) -> None:
        """Encodes pieces in one text, with ``before`` ahead of each.  An id that begins with ``first`` starts the next."""
        found = self.tokenizer.encode_batch_fast([before + before.join(pieces)], add_special_tokens=False)[0]
        ids = np.asarray(found.ids, dtype="<u4")
        begins = np.flatnonzero(self.opens[first][ids]) * 4
        if len(begins) != len(pieces):  # a tokenizer that cuts otherwise
            self.known.update((p, self.whole(p)) for p in pieces)
            return
        ends, ids, skip = [*begins[1:].tolist(), 4 * len(ids)], ids.tobytes(), 4 * len(before)
        self.known.update((p, ids[a + skip:b]) for p, a, b in zip(pieces, begins.tolist(), ends))
