"""Spelling variants: rare words grouped with the frequent word one edit away.

Every word's possible edits are made in its own task and probed against Bloom
filters of the vocabulary, one filter for each word length.  Only edits that a
filter lets through are shuffled, to meet the vocabulary itself, which drops
the filters' false hits.  Deletions and replacements are enough: an insertion
is a deletion seen from the longer word.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import column, text_of, written
from strata.llm.shingles import mixed

#: Latin letters, those of Western European languages included.
LETTERS = "[A-Za-zÀ-ÿ]"
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A word is a variant of a near word that occurs so many times as often.
FREQUENCY_RATIO = 5
#: Bits of filter for each word, up to the filter's largest size; beyond it, more false hits are shuffled.
BITS_PER_WORD, FILTER_BYTES = 16, 32 << 20
#: Words from this length on share a filter.
LONGEST = 64
#: Edits probed at once, and words that one task probes (about).
PROBES, TASK_WORDS = 1 << 20, 20_000

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def words(docs: DataFrame, *keys: str, text: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """One row per run of at least ``least`` letters in the texts, as ``word``
    with A-Z lower-cased, beside the columns ``keys``; none for NULL."""
    runs = docs.select(*[column(k) for k in keys], F.explode(F.regexp_extract_all(text_of(text), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))).alias("word"))
    return runs.withColumn("word", ascii_lower(F.col("word")))


def ascii_lower(word: Column) -> Column:
    """A-Z in lower case, other capitals as they are."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_uppercase.lower()))


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, one after the other, and each word's length."""
    listed = texts.to_pylist()
    return np.frombuffer("".join(listed).encode("utf-32-le"), dtype=np.uint32), np.array([len(w) for w in listed], dtype=np.int64)


def _value(codes: np.ndarray) -> np.ndarray:
    return mixed(codes.astype(np.uint64) + np.uint64(_STEP))


class _Spelled:
    """Hashes of a batch of words and of their edits.  A word's hash is the sum
    of its letters' values, each times a power of ``_STEP``, so that an edit's
    hash follows from its word's."""

    def __init__(self, texts: pa.Array):
        self.codes, self.lengths = _codes(texts)
        self.word = np.repeat(np.arange(len(self.lengths)), self.lengths)
        starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.codes)) - starts[self.word]
        self.power = np.multiply.accumulate(np.append(np.uint64(1), np.full(self.lengths.max(initial=0), _STEP, dtype=np.uint64)))
        self.term = _value(self.codes) * self.power[self.place]
        sums = np.append(np.uint64(0), np.cumsum(self.term, dtype=np.uint64))
        self.hash = sums[starts + self.lengths] - sums[starts]
        self.before = sums[:-1] - sums[starts][self.word]

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """The places whose letter can go, once for letters in a row, and the hashes without it."""
        fresh = np.append(True, (self.codes[1:] != self.codes[:-1]) | (self.place[1:] == 0))[:len(self.codes)]
        at = np.flatnonzero(fresh)
        rest = self.hash[self.word[at]] - self.before[at] - self.term[at]
        return at, self.before[at] + rest * np.uint64(_BACK)

    def replacements(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The hashes with the letters at these places replaced by each of the given ones."""
        kept = self.hash[self.word[at]] - self.term[at]
        return kept[:, None] + values[None, :] * self.power[self.place[at]][:, None]


class LengthFilters:
    """Blocked Bloom filters, one for each word length, in one array.

    A word sets some bits in a single block of 64, so a probe reads memory
    once.  ``sizes`` counts the words of each length.
    """

    def __init__(self, sizes: dict[int, int]):
        counts = np.zeros(LONGEST + 1, dtype=np.int64)
        for length, n in sizes.items():
            counts[min(length, LONGEST)] += n
        blocks = counts * BITS_PER_WORD // 64 + 1
        if (most := FILTER_BYTES // 8) < blocks.sum():
            blocks = (blocks * (most / blocks.sum())).astype(np.int64) + 1
        self.blocks = blocks
        self.starts = np.cumsum(blocks) - blocks
        self.bits = np.zeros(int(blocks.sum()), dtype=np.uint64)

    def places(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and the bits that it sets there."""
        spread, size = mixed(hashes), np.minimum(lengths, LONGEST)
        block = ((spread >> np.uint64(32)) * self.blocks[size].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        bits = np.uint64(1) << (spread & np.uint64(63))
        for k in (6, 12, 18, 24):
            bits |= np.uint64(1) << (spread >> np.uint64(k) & np.uint64(63))
        return self.starts[size] + block, bits

    def holds(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        block, bits = self.places(hashes, lengths)
        return self.bits[block] & bits == bits


def _filled(vocabulary: DataFrame, sizes: dict[int, int]) -> LengthFilters:
    """The filters of a vocabulary.  Blocks are put together on the cluster;
    the driver receives no more than ``FILTER_BYTES`` of them."""
    filters = LengthFilters(sizes)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = _Spelled(batch.column(0))
            block, bits = filters.places(spelled.hash, spelled.lengths)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = vocabulary.select("word").mapInArrow(set_bits, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.bits[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of vocabulary words that differ by one inserted, deleted or
    replaced character: ``word``, ``near`` and the count ``n`` of the latter,
    each pair in both directions.  ``vocabulary`` has distinct words with
    their counts, and should be a written table."""
    sizes = {r["length"]: r["count"] for r in vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).count().collect()}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    filters = vocabulary.sparkSession.sparkContext.broadcast(_filled(vocabulary, sizes))
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), dtype=np.uint32)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = filters.value, _value(alphabet)
        rows = max(1, PROBES // max(1, len(alphabet)))
        for batch in batches:
            listed, counts, spelled = batch.column(0).to_pylist(), batch.column(1), _Spelled(batch.column(0))
            at, hashes = spelled.deletions()
            at = at[known.holds(hashes, spelled.lengths[spelled.word[at]] - 1)]
            found = [(at, np.full(len(at), -1))]
            for first in range(0, len(spelled.codes), rows):
                at = np.arange(first, min(first + rows, len(spelled.codes)))
                hits = known.holds(spelled.replacements(at, values), spelled.lengths[spelled.word[at]][:, None])
                # From the word with the smaller letter only, so that each pair appears once.
                place, letter = np.nonzero(hits & (alphabet[None, :] > spelled.codes[at][:, None]))
                found.append((at[place], letter))
            at, letter = (np.concatenate(x) for x in zip(*found, strict=True))
            which = spelled.word[at]
            made = [listed[w][:i] + (chr(alphabet[c]) if c >= 0 else "") + listed[w][i + 1:]
                    for w, i, c in zip(which.tolist(), spelled.place[at].tolist(), letter.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which)), counts.take(pa.array(which)), pa.array(made, pa.string())], ["word", "n", "near"])

    tasks = sum(sizes.values()) // TASK_WORDS + 1
    probed = vocabulary.select("word", "n").repartition(tasks, "word").mapInArrow(edits, "word string, n long, near string")
    pairs = probed.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.explode(F.array(F.struct("word", "near", F.col("near_n").alias("n")), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), "n")))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms of forms lead: ``word`` and ``root``.  A form is several
    times as frequent as its word, so chains are short and end; each turn
    doubles the steps taken."""
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = written(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def variants(occurrences: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FREQUENCY_RATIO) -> DataFrame:
    """Group spelling variants of the words in ``occurrences`` (column ``word``, a row each time).

    One row per distinct word with enough letters and occurrences: ``word``,
    its count ``n``, ``n_near`` (words one edit away), ``form`` (the most
    frequent of them, the first by code point among equals, if it occurs at
    least ``ratio`` times as often; else NULL) with its count ``form_n``, and
    ``root``, where the forms of forms end: the word itself if it has none.
    NULL words are left out; without words the result is empty.
    """
    counts = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = written(counts.filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("near"))).alias("best"))
    rows = vocabulary.join(best, "word", "left")
    form_n = -F.col("best.less")
    rows = written(rows.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), *[
        F.when(form_n >= ratio * F.col("n"), v).alias(name) for name, v in (("form", F.col("best.near")), ("form_n", form_n))]), "forms")
    roots = _roots(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
