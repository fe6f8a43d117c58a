"""Token counts of whole texts, long ones in overlapping chunks.

A byte-level tokenizer cuts a text before it merges bytes, and always between
a character that is not white space and a single space with a letter after
it; the rest of the text is then cut alike, whatever stood before.  A
long text is encoded in chunks that overlap, and two chunks are joined at such
a boundary inside their overlap, checked against the token offsets of both.
An overlap without one is widened until it has one or the text ends.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.llm.frames import text_of

#: Characters of a chunk, and of the first overlap tried.
CHUNK, OVERLAP = 1 << 16, 256
#: How byte-level tokenizers of this family cut a text into pieces before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BOUNDARY = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?= [A-Za-z])")


class ByteTokenizer:
    """Encodes like the tokenizer of a ``tokenizers`` JSON file of kind byte-level BPE.

    ``tiktoken`` does the merging, which takes a fraction of the time; it
    needs the order of merges to be the order of ids, which is checked.
    """

    def __init__(self, definition: bytes):
        import tiktoken

        self._definition = definition
        parts = json.loads(definition)
        model, cut = parts["model"], parts["pre_tokenizer"] or {}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if parts["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) \
                or any(model["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(pairs)):
            raise ValueError("not a byte-level BPE tokenizer whose ids follow its merges")
        # Visible Latin-1 characters stand for their bytes; the other bytes have the characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        names = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(names[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        self._coder = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self._widths = np.zeros(max([*ranks.values(), *added.values()]) + 1, dtype=np.int64)
        for token, i in [*ranks.items(), *((name.encode(), i) for name, i in added.items())]:
            self._widths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Token ids; special tokens written out in the text are recognised."""
        try:
            return self._coder.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space by the million is too much for its pattern engine
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_buffer(self._definition).encode(text, add_special_tokens=False).ids, dtype=np.int64)

    def ends(self, text: str) -> np.ndarray:
        """The byte offset at which each token of the text ends."""
        return np.cumsum(self._widths[self.encode(text)])


@lru_cache(maxsize=4)
def load_tokenizer(definition: bytes) -> ByteTokenizer:
    """The tokenizer, built once per process."""
    return ByteTokenizer(definition)


def _tokens_before(ends: np.ndarray, offset: int) -> int | None:
    """How many tokens lie before a byte offset; None if a token spans it."""
    before = int(np.searchsorted(ends, offset, side="right"))
    return before if offset == (ends[before - 1] if before else 0) else None


def count_long(tokenizer: ByteTokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, encoded about ``chunk`` characters at a time."""
    def before(ends: np.ndarray, start: int, at: int) -> int | None:
        return _tokens_before(ends, len(text[start:at].encode()))

    # The tokens of text[start:end] count from `begin` on, a boundary or the start of the text.
    total, start, begin, end = 0, 0, 0, min(chunk, len(text))
    ends, counted = tokenizer.ends(text[:end]), 0
    while end < len(text):
        width, reach = overlap, min(len(text), end + chunk)
        while True:
            at = max(begin, end - width)
            if m := _BOUNDARY.search(text, at + 1, end):
                following = tokenizer.ends(text[at:reach])
                here, there = before(ends, start, m.start()), before(following, at, m.start())
                if here is not None and there is not None:
                    total += here - counted
                    start, begin, end, ends, counted = at, m.start(), reach, following, there
                    break
            if at == begin:
                # No boundary since `begin`: encode on from there, at least twice as far.
                end = min(len(text), max(reach, 2 * end - begin))
                start, ends, counted = begin, tokenizer.ends(text[begin:end]), 0
                break
            width *= 4
    return total + len(ends) - counted


def token_counts(definition: bytes, text: str = "text", chunk: int = CHUNK) -> Column:
    """The number of tokens of each text, as the tokenizer gives them for the
    whole text without added special tokens; 0 for NULL and empty texts.

    ``definition`` is the content of the tokenizer's JSON file.
    """
    @F.arrow_udf(LongType())
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            texts = (t.as_py() for t in batch)
            yield pa.array([len(tokenizer.encode(t)) if len(t) <= chunk else count_long(tokenizer, t, chunk) for t in texts], pa.int64())

    return counts(text_of(text))
