"""SentencePiece ids for byte-pair models, found with a suffix array.

The new words of a batch are joined to one text and all its suffixes are sorted.
Each vocabulary piece is then one range of the suffix array, found by binary
search, and that range lists all places where the piece occurs. Sorted by
position, these places are the edges of a lattice, which one pass from left to
right relaxes: of the pieces that end at a position, exactly one continues the
encoding of the text before it.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLANK = "▁"
UNIT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
WORD_END = b"\xfe"  # never part of UTF-8
SLICE_CHARS = 4 << 20
CACHED_WORDS = 300_000
CACHED_PAIRS = 2_000_000


class PieceModel:
    """Vocabulary of a SentencePiece byte-pair model with byte fallback.

    The model must keep white space as it is and put a blank in front, and no
    piece may have a blank after another character; ValueError otherwise.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("a  b") != f"{BLANK}a{BLANK}{BLANK}b":
            raise ValueError("the model changes white space")
        self.pieces, self.scores, self.byte_ids = {}, {}, [model.unk_id()] * 256
        self.texts: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.texts.append(b"")
            else:
                if re.search(f"[^{BLANK}]{BLANK}", piece):
                    raise ValueError("a piece spans several words")
                self.pieces[piece], self.scores[piece] = i, model.get_score(i)
                self.texts.append(piece.replace(BLANK, " ").encode())
        self._names = sorted(self.pieces)
        self._lengths = np.array([len(p.encode()) for p in self._names])
        self._depth = max(8, int(self._lengths.max()))
        self._first = np.array([p.encode() for p in self._names], f"S{self._depth}")
        self._after = np.array([p.encode().ljust(self._depth, b"\xff") for p in self._names], f"S{self._depth}")
        self._neighbours: dict[int, bool] = {}
        self._cache: dict[str, bytes] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from single characters ends in these two pieces."""
        known = self.scores.get
        parts = list(left + right)
        scores = [known(a + b, -np.inf) for a, b in itertools.pairwise(parts)]
        while scores and (best := max(scores)) != -np.inf:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = known(parts[at - 1] + parts[at], -np.inf)
            if at < len(scores):
                scores[at] = known(parts[at] + parts[at + 1], -np.inf)
        return parts == ([left, right] if left else [right])

    def _edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece number of every occurrence of every piece."""
        padded = np.frombuffer(text + WORD_END * self._depth, np.uint8)
        starts = np.flatnonzero(((padded[:len(text)] & 0xC0) != 0x80) & (padded[:len(text)] != WORD_END[0]))
        # Numbers sort faster than strings, so the first eight bytes bring most suffixes into place.
        order = np.argsort(np.lib.stride_tricks.sliding_window_view(padded, 8)[starts].view(">u8").ravel().astype(np.uint64))
        windows = np.lib.stride_tricks.sliding_window_view(padded, self._depth)
        suffixes = windows[starts[order]].view(f"S{self._depth}").ravel()
        rest = np.argsort(suffixes, kind="stable")
        order, suffixes = order[rest], suffixes[rest]
        low, high = np.searchsorted(suffixes, self._first), np.searchsorted(suffixes, self._after, "right")
        found = high - low
        piece = np.repeat(np.arange(len(found)), found)
        place = starts[order[np.arange(len(piece)) + np.repeat(low - np.cumsum(found) + found, found)]]
        return place, piece

    def _apart(self, left: np.ndarray, right: np.ndarray, names: list[str], codes: np.ndarray) -> np.ndarray:
        """``_stay_apart`` for pairs of piece numbers; -1 on the left is the start of a word.

        Answers are kept under ``codes``, which mean the same piece in every batch.
        """
        pairs, where = np.unique((left + 1) * len(names) + right, return_inverse=True)
        left, right = pairs // len(names), pairs % len(names)
        keys = (np.where(left > 0, codes[left - 1] + 1, 0) * (1 << 32) + codes[right]).tolist()
        if len(self._neighbours) > CACHED_PAIRS:
            self._neighbours.clear()
        known = list(map(self._neighbours.get, keys))
        for i in [i for i, answer in enumerate(known) if answer is None]:
            known[i] = self._neighbours[keys[i]] = self._stay_apart(names[left[i] - 1] if left[i] else "", names[right[i]])
        return np.array(known, bool)[where]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words, as little-endian 32-bit numbers.

        All words are relaxed side by side, one byte position after the other.
        """
        if not words:
            return {}
        raw = [w.encode() for w in words]
        text = WORD_END.join(raw)
        sizes = np.array([len(r) for r in raw])
        starts = np.cumsum(sizes + 1) - sizes - 1
        place, piece = self._edges(text)
        # A character that is no piece is an edge of its own, spelt in bytes at the end.
        strange = sorted({c for c in set("".join(words)) if c not in self.pieces})
        names = self._names + strange
        spelt = [[self.pieces[n]] for n in self._names] + [[self.byte_ids[b] for b in c.encode()] for c in strange]
        for i, char in enumerate(strange):
            at = np.array([m.start() for m in re.finditer(re.escape(char.encode()), text)])
            place, piece = np.concatenate([place, at]), np.concatenate([piece, np.full(len(at), len(self._names) + i)])
        lengths = np.concatenate([self._lengths, np.array([len(c.encode()) for c in strange], np.int64)])
        codes = np.concatenate([np.arange(len(self._names)), np.array([len(self._names) + ord(c) for c in strange], np.int64)])
        offset = place - np.repeat(starts, sizes + 1)[place]
        # Short numbers are sorted by radix, in linear time.
        order = np.argsort(offset.astype(np.uint16) if sizes.max() < 1 << 16 else offset, kind="stable")
        place, piece, offset = place[order], piece[order], offset[order]
        last = np.full(len(text) + 1, -2)  # the piece that ends here, if the encoding may stop here
        last[starts] = -1
        bounds = np.searchsorted(offset, np.arange(int(sizes.max()) + 1))
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            left = last[place[lo:hi]]
            open_edges = np.flatnonzero(left != -2)
            if len(open_edges):
                right = piece[lo:hi][open_edges]
                valid = self._apart(left[open_edges], right, names, codes)
                right = right[valid]
                last[place[lo:hi][open_edges[valid]] + lengths[right]] = right
        found, position, word = [], starts + sizes, np.arange(len(words))
        while len(word):
            ending = last[position]
            found.append((word, ending))
            position = position - lengths[ending]
            more = position > starts[word]
            position, word = position[more], word[more]
        word, token = np.concatenate([w for w, _ in found[::-1]]), np.concatenate([t for _, t in found[::-1]])
        token = token[np.argsort(word, kind="stable")]
        spelt_length = np.array([len(s) for s in spelt])[token]
        ids = np.array([i for s in spelt for i in s], "<i4")
        first = np.cumsum([0, *(len(s) for s in spelt)])[token]
        total = np.cumsum(spelt_length)
        flat = ids[np.arange(total[-1]) + np.repeat(first - total + spelt_length, spelt_length)].tobytes()
        ends = np.cumsum(np.bincount(np.repeat(np.sort(word), spelt_length), minlength=len(words))) * 4
        return {w: flat[a:b] for w, a, b in zip(words, [0, *ends[:-1].tolist()], ends.tolist(), strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; an empty text has none."""
        units = [UNIT.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        cache = self._cache
        if len(cache) > CACHED_WORDS:
            cache.clear()
        new = list(set().union(*units).difference(cache))
        cache.update(self._encode_words(new))
        return [b"".join(map(cache.__getitem__, words)) for words in units]

    def decode(self, ids: np.ndarray) -> str:
        """Text of a list of ids, without the blank that encoding puts in front."""
        text = b"".join([self.texts[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def loaded(model_file: str) -> PieceModel:
    """The model, kept with its caches between the tasks of a worker process."""
    return PieceModel(model_file)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about SLICE_CHARS characters; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > SLICE_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _encoded(model: PieceModel, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str], pa.ListArray]]:
    """Ids, texts and piece lists of a batch, slice by slice."""
    start = 0
    for texts in _slices([t or "" for t in batch.column("text").to_pylist()]):
        ids = model.encode(texts)
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        yield batch.column("doc_id").slice(start, len(texts)), texts, pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
        start += len(texts)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``pieces`` (list of ids) of every row's ``text``; NULL and empty texts have none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded(model_file)
        for batch in batches:
            for ids, _, lists in _encoded(model, batch):
                yield pa.RecordBatch.from_arrays([ids, lists], names=["doc_id", "pieces"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, pieces array<int>")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the ``text`` of its ``pieces``; NULL for a NULL list."""
    kept = [f for f in encoded.schema if f.name != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded(model_file)
        for batch in batches:
            texts = [None if p.as_py() is None else model.decode(np.asarray(p.values)) for p in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())],
                                             names=[*(f.name for f in kept), "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return encoded.select(*[f.name for f in kept]).mapInArrow(decode, f"{fields}, text string")


def encode_and_check(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``pieces``, ``n_pieces`` and ``round_trip``: the ids decode to the text itself.

    A text with the model's own blank sign (U+2581) decodes to one with plain
    blanks, so it is not equal. NULL counts as empty. The ids are decoded next to
    the text they come from, so nothing is joined.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded(model_file)
        for batch in batches:
            for ids, texts, lists in _encoded(model, batch):
                values = np.asarray(lists.values)
                ends = np.asarray(lists.offsets)
                same = [model.decode(values[a:b]) == t for t, a, b in zip(texts, ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([ids, lists, pa.array(np.diff(ends)), pa.array(same)],
                                                 names=["doc_id", "pieces", "n_pieces", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, pieces array<int>, n_pieces int, round_trip boolean")
