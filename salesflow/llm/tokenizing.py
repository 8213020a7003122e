"""Byte-level BPE encoding of whole texts with the ``tokenizers`` library.

Byte-level BPE never merges across the pieces of its split pattern, so the ids
of a text are the ids of its pieces in order.  Words repeat, and encoding a
piece costs far more than looking one up, so each Python worker remembers the
pieces it met last.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import regex

# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# The same for texts within Latin-1, where the classes are short enough to spell out for the faster ``re``.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_PIECES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")

REMEMBERED = 32  # characters; longer pieces rarely repeat, and would fill the memory


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes each byte as one printable character: itself where
    it is printable in Latin-1, else the next unused one from U+0100 on."""
    same = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in same)
    return {b: b for b in same} | {b: 256 + i for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``memo_size`` bounds the pieces remembered in each of two generations;
    pieces in use move to the new one when the old one is dropped.
    """

    def __init__(self, tokenizer_file: str, memo_size: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._model, self.vocabulary = tokenizer, tokenizer.model, tokenizer.get_vocab_size()
        self._added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        encode_piece, older = self._encode_piece, {}

        class Memo(dict):
            def __missing__(self, piece):
                nonlocal older
                ids = older.get(piece) or encode_piece(piece)
                if len(piece) > REMEMBERED:
                    return ids
                if len(self) >= memo_size:
                    older = dict(self)
                    self.clear()
                self[piece] = ids
                return ids

        self._ids_of = Memo().__getitem__

    def _encode_piece(self, piece: str) -> bytes:
        letters = piece.encode("utf-8").decode("latin-1").translate(self._letters)
        ids = [t.id for t in self._model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null counts as empty.  A token added to the
        vocabulary, such as an end mark, has its own id in a text too."""
        if not text:
            return b""
        if any(token in text for token in self._added):  # rare, and the library knows each token's rules
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        try:
            text.encode("latin-1")
            pieces = LATIN_PIECES
        except UnicodeEncodeError:
            pieces = PIECES
        return b"".join(map(self._ids_of, pieces.findall(text)))


@functools.cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return TextEncoder(tokenizer_file)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
