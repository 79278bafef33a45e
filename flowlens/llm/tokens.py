"""Token ids of whole texts, computed piece by piece on the executors."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

#: Unicode white space, which pre-tokenizers call \s.
SPACE = r"\t-\r \x85\xa0  -     　"
#: A run of plain letters that punctuation or a space ends; no token crosses that end.
_LETTERS = r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ \n.,;:!?&%$#*|])"
#: For tokenizers that drop white space: a piece never crosses a space or line break.
WORDS = re.compile(rf"{_LETTERS}|[^ \n]+")
#: For byte-level tokenizers: a token holds white space only at its start, so pieces begin there.
SPACED_WORDS = re.compile(f"[{SPACE}]*{_LETTERS}|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_BREAK = re.compile(f"(?<=[^{SPACE}])[ \n]")


class PieceEncoder:
    """Encodes texts with a tokenizer file and remembers the ids of pieces seen before.

    The ids are those of encoding the whole text, as no token crosses the
    border of a piece.  Strings that the tokenizer file adds to its vocabulary,
    such as end marks, become their one id.  At most `remember` pieces are
    kept, about 200 MB.
    """

    def __init__(self, path: str, pieces: re.Pattern, remember: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # added strings are cut out first
        added = self.tokenizer.get_added_tokens_decoder()
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added.values()):
            raise ValueError(f"{path} adds tokens that depend on the text around them")
        self.added = {t.content: array("I", [i]).tobytes() for i, t in added.items()}
        self.cuts = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.pieces, self.remember = pieces, remember
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; null counts as empty."""
        text = text or ""
        if not any(t in text for t in self.added):
            return self._encode_plain(text)
        return b"".join([self.added.get(part) or self._encode_plain(part) for part in self.cuts.split(text)])

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._encode_part, _parts(text)))

    def _encode_part(self, text: str) -> bytes:
        pieces = self.pieces.findall(text)
        known = self.known
        try:
            return b"".join([known[p] for p in pieces])
        except KeyError:
            pass
        if len(known) > self.remember:
            known.clear()
        new = list({p for p in pieces if p not in known})
        for piece, coded in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            known[piece] = array("I", coded.ids).tobytes()
        return b"".join([known[p] for p in pieces])


@lru_cache(maxsize=1)
def piece_encoder(path: str, pieces: re.Pattern) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its pieces from task to task."""
    return PieceEncoder(path, pieces)


def _parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A text in parts of about `size` characters, cut where pieces end."""
    start = 0
    while len(text) - start > size and (at := _BREAK.search(text, start + size)):
        yield text[start : at.start()]
        start = at.start()
    yield text[start:]
