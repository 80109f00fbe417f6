"""Byte-level BPE token ids, encoded word by word with a cache."""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

#: How this vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank inside or at the end of a longer run of white space: such texts are encoded whole.
BLANK_RUN = re.compile(r"\s (?:\s|$)|  ")
#: Control tokens that the vocabulary recognises in any text.
CONTROL = {"<|endoftext|>": 50256}
CACHED_WORDS = 300_000


class _WordIds(dict):
    """Ids of words that follow a blank; a missing one is encoded when it is looked up."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(" " + word)
        if len(word) < 64:
            self[word] = ids
        return ids


class ByteBPE:
    """Encoder over a file of ranks (one base64 token and its id per line).

    No token spans a blank that follows a non-blank character, so a text with
    single blanks can be encoded word by word, and most words are cached. A control
    token that a text spells out gets its own id and parts the text around it.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        ranks = {token: rank for token, rank in ranks.items() if rank not in CONTROL.values()}
        self._encoder = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=CONTROL)
        self._words = _WordIds(self._encode)

    def _encode(self, text: str) -> bytes:
        return array("I", self._encoder.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in CONTROL):
            return array("I", self._encoder.encode(text, allowed_special="all")).tobytes()
        if BLANK_RUN.search(text):
            return self._encode(text)
        first, *words = text.split(" ")
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        return self._encode(first) + b"".join(map(self._words.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text that :meth:`encode` turned into ``ids``, or whole parts of it."""
        return self._encoder.decode_bytes(array("I", ids)).decode()


@lru_cache(maxsize=1)
def loaded(ranks_file: str) -> ByteBPE:
    """The encoder, kept with its cache between the tasks of a worker process."""
    return ByteBPE(ranks_file)
