"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The words of a batch of texts lie one after the other in flat NumPy arrays of
symbols.  Each round looks up the merge rank of every adjacent pair, finds the
best rank of each word, and merges that pair in all words at once, leftmost
first; words without a pair left are done and leave the arrays.  Words are
encoded once per process and then looked up.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from strata.llm.frames import text_of

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Encoded words kept per process, to be dropped all together when there are more.
KEPT_WORDS = 200_000
#: A word of more characters is cut where no merge can cross.
LONG_WORD = 2000
#: Characters of words encoded at once.
ROUND_CHARS = 1 << 20
#: Bytes of texts encoded at once (about), whatever the number of texts in a batch.
SLICE_BYTES = 1 << 19

_NONE = np.int32(2**31 - 1)
_SAMPLE = "  Aa b\n\nc \t d.  1é　ﬁ ① \x00é "


# Each byte that is no part of a character becomes one U+FFFD.
codecs.register_error("one-by-one", lambda e: ("\ufffd" * (e.end - e.start), e.end))


def _gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and lengths, one after the other."""
    where = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    where += np.arange(len(where))
    return values[where]


class PieceCoder:
    """Encodes and decodes as the ``sentencepiece`` library does with a BPE model.

    ``model`` is the content of the model file.  The model must take texts as
    they are (no normalisation) with one space put in front, have bytes for
    characters outside its vocabulary, and no piece with a space after another
    character; others are refused.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        byte_ids = [i for i in range(size) if library.is_byte(i)]
        special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i)} | set(byte_ids)
        ids = {p: i for i, p in enumerate(pieces) if i not in special}
        if len(byte_ids) != 256 or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids):
            raise ValueError("the model lacks byte pieces or has pieces across words")
        self._bytes = np.array(byte_ids)
        self._size = size
        # Symbols are piece ids; a character outside the vocabulary is `size` plus its code point.
        self._symbol = np.arange(size, size + 0x110000, dtype=np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self._symbol[ord(p)] = i
        self._symbol[32] = self._symbol[ord(SPACE)]
        scores = np.array([library.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs = sorted((ids[p[:k]] * size + ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self._pairs = np.array([key for key, _ in pairs], dtype=np.int64)
        self._made = np.array([i for _, i in pairs], dtype=np.int32)
        self._rank = rank[self._made]
        # A merge may open a pair that goes before its own further occurrences: these merge one at a time.
        self._alone = np.zeros(rank.max() + 1, dtype=bool)
        for part in (self._pairs // size, self._pairs % size):
            self._alone[rank[part[self._rank <= rank[part]]]] = True
        breaks = "" if "\n" in "".join(ids) else "\n"
        self._words = re.compile(f" *[^ {breaks}]+| +" + "|\n" * bool(breaks))
        self._beside = np.unique([ord(a) << 21 | ord(b) for p in ids for a, b in pairwise(p.replace(SPACE, " "))]).astype(np.int64)
        self._forget()
        contents = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for b, i in enumerate(byte_ids):
            contents[i] = bytes([b])
        self._unknown = next(i for i in range(size) if library.is_unknown(i))
        contents[self._unknown] = " ⁇ ".encode()
        self._lengths = np.array([len(c) for c in contents])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._contents = np.frombuffer(b"".join(contents), dtype=np.uint8)
        if self.encode([_SAMPLE])[0].tolist() != library.encode(_SAMPLE):
            raise ValueError("the model changes texts before it encodes them")

    def _pairs_at(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of the pair that begins at each place, and the piece it makes."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        key = left.astype(np.int64) * self._size + right
        found = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        valid = (self._pairs[found] == key) & (after > at) & (word[at] == word[after]) & (left < self._size) & (right < self._size)
        return np.where(valid, self._rank[found], _NONE), self._made[found]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words, given each symbol's word, until no pair remains."""
        done = [(symbols[:0], word[:0])]
        rank, made = self._pairs_at(np.arange(len(symbols)), symbols, word)
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            stays = best < _NONE
            # Of pairs that overlap, every second one from the left merges.
            hits = np.flatnonzero((rank == best) & stays)
            fresh = np.append(True, np.diff(hits) > 1)[:len(hits)]
            place = np.arange(len(hits)) - np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
            leftmost = np.append(True, word[hits[1:]] != word[hits[:-1]])[:len(hits)]
            hits = hits[(place % 2 == 0) & (leftmost | ~self._alone[rank[hits]])]
            symbols[hits] = made[hits]
            done.append((symbols[~stays], word[~stays]))
            stays[hits + 1] = False
            merged = np.cumsum(stays)[hits] - 1
            symbols, word, rank, made = symbols[stays], word[stays], rank[stays], made[stays]
            changed = np.concatenate((merged, np.maximum(merged - 1, 0)))
            rank[changed], made[changed] = self._pairs_at(changed, symbols, word)
        order = np.argsort(np.concatenate([w for _, w in done]), kind="stable")
        return np.concatenate([s for s, _ in done])[order], np.concatenate([w for _, w in done])[order]

    def _fragments(self, word: str) -> list[str]:
        """Cut a word between characters that no piece has side by side: no
        merge can join them, so the parts are encoded each for itself."""
        codes = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        beside = codes[:-1] << 21 | codes[1:]
        joined = self._beside[np.minimum(np.searchsorted(self._beside, beside), len(self._beside) - 1)] == beside
        cuts = [0, *(np.flatnonzero(~joined) + 1).tolist(), len(word)]
        return [word[i:j] for i, j in pairwise(cuts)]

    def _learn(self, words: list[str]) -> None:
        """Encode words and keep the results."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        lengths = [len(w) for w in words]
        symbols, word = self._merge(self._symbol[codes], np.repeat(np.arange(len(words)), lengths))
        # Characters without a piece become their UTF-8 bytes.
        odd = np.flatnonzero(symbols >= self._size)
        if len(odd):
            spelled = [self._bytes[list(chr(c).encode())] for c in (symbols[odd] - self._size).tolist()]
            times = np.ones(len(symbols), dtype=np.int64)
            times[odd] = [len(s) for s in spelled]
            ends = np.cumsum(times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            for end, ids in zip(ends[odd].tolist(), spelled, strict=True):
                symbols[end - len(ids):end] = ids
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words)), strict=True))
        self._kept = [np.concatenate((self._kept[0], symbols)), np.concatenate((self._kept[1], np.bincount(word, minlength=len(words))))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin or end ids; none for an empty text."""
        cut = [self._words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        cut = [[f for w in words for f in ((w,) if len(w) <= LONG_WORD else self._fragments(w))] for words in cut]
        if len(self._known) > KEPT_WORDS:
            self._forget()
        some, chars = [], 0
        for w in set().union(*cut) - self._known.keys():
            some.append(w)
            chars += len(w)
            if chars >= ROUND_CHARS:
                self._learn(some)
                some, chars = [], 0
        if some:
            self._learn(some)
        ids, lengths = self._kept
        starts = np.cumsum(lengths) - lengths
        found = []
        for words in cut:
            which = np.fromiter(map(self._known.__getitem__, words), dtype=np.int64, count=len(words))
            found.append(_gathered(ids, starts[which], lengths[which]))
        return found

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._kept = [np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int64)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        text = _gathered(self._contents, self._starts[ids], self._lengths[ids]).tobytes().decode(errors="one-by-one")
        return text[1:] if len(ids) and text[:1] == " " and ids[0] != self._unknown and ids[0] not in self._bytes else text


@lru_cache(maxsize=4)
def load_coder(model: bytes) -> PieceCoder:
    """The coder, built once per process."""
    return PieceCoder(model)


def _encoded_slices(coder: PieceCoder, batches: Iterator[pa.Array]) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """All texts and their ids, in order, a few texts at a time."""
    for batch in batches:
        sizes = pc.binary_length(batch).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        for first, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]):
            texts = batch[first:end].to_pylist()
            yield texts, coder.encode(texts)


def _listed(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, dtype=np.int32), *ids])))


def encoded(model: bytes, text: str = "text") -> Column:
    """The piece ids of each text as an array; empty for NULL and empty texts."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, found in _encoded_slices(load_coder(model), batches):
            yield _listed(found)

    return ids(text_of(text))


def round_trip(model: bytes, text: str = "text") -> Column:
    """A struct of the piece ids of each text (``ids``) and the text decoded
    from them (``decoded``), made in one pass by one Python process per task."""
    @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = load_coder(model)
        for _, ids in _encoded_slices(coder, batches):
            yield pa.StructArray.from_arrays([_listed(ids), pa.array(map(coder.decode, ids), pa.string())], ["ids", "decoded"])

    return both(text_of(text))


def verified(model: bytes, text: str = "text") -> Column:
    """A struct of the piece ids of each text (``ids``) and whether they decode
    to just that text (``exact``); decoded texts don't leave the Python process."""
    @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("exact", BooleanType())]))
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = load_coder(model)
        for texts, ids in _encoded_slices(coder, batches):
            exact = [coder.decode(i) == t for i, t in zip(ids, texts, strict=True)]
            yield pa.StructArray.from_arrays([_listed(ids), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return checked(text_of(text))


def decoded(model: bytes, ids: Column) -> Column:
    """The text of each array of piece ids; empty for NULL."""
    @F.arrow_udf(StringType())
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = load_coder(model)
        for batch in batches:
            yield pa.array([coder.decode(x.values.to_numpy() if x.is_valid else np.empty(0, dtype=np.int64)) for x in batch], pa.string())

    return texts(ids)
