"""Near duplicates by the Jaccard similarity of word shingles, exactly.

Shingles are ordered, rare ones first.  Two texts that are similar enough
share shingles early in that order, so only a prefix of each text is indexed:
rare shingles one by one, frequent ones in pairs, for which the prefix is
extended so that similar texts still share an entry.  Texts that meet in the
index are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from strata.llm.components import components
from strata.llm.frames import WORD, column, packed, text_of, unpacked, written
from strata.llm.shingles import mixed, shingle_sets

#: A shingle in more texts is frequent.
RARE = 16
#: Bits of the map in which every task looks up whether a shingle is frequent.
#: A rare one may share a frequent one's bit and count as frequent; that changes the index, never the links.
MAP_BITS = 1 << 27
#: Bytes of text whose shingles are counted in one group (about), and shingles gathered before they are sent on.
COUNT_BYTES, COUNT_SHINGLES = 16 << 20, 1 << 22
#: Texts that are compared with as many others in one group (about); a long one counts once for every so many shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 500
#: Texts under one entry whose pairs are listed; more are compared in blocks.
FEW = 16
#: How often the texts under an entry are lined up at random, each to be compared with the next.
LINES = 3

_PAIR = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
_ENTRY = pa.schema([("entry", pa.int64()), ("text_id", pa.int64()), ("n", pa.int32()), ("held", pa.int32()), ("doc_id", pa.int64()), ("is_doc", pa.bool_())])


def least_shared(n: int) -> int:
    """How many of its ``n`` shingles a text shares with any similar one at least."""
    return (3 * n + 3) // 4


def map_places(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word of the map and the bit in it for the leading bits of shingle hashes."""
    place = mixed(heads) % np.uint64(MAP_BITS)
    return (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, int]:
    """A map of the frequent shingles, and how many bits to drop from a
    shingle's hash to look it up.  ``docs`` has one column, ``text``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // COUNT_BYTES).bit_length())
    drop = np.uint64(32 - bits)

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        heads = np.sort(np.concatenate(sets) >> drop)
        first = np.flatnonzero(np.append(True, heads[1:] != heads[:-1]))
        times = np.diff(np.append(first, len(heads))).astype(np.uint32)
        heads = heads[first]
        cuts = np.searchsorted(heads, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        cuts[-1] = len(heads)
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return pa.RecordBatch.from_pydict({
            "part": pa.array([i for i, _, _ in parts], pa.int32()),
            "heads": pa.array([heads[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary()),
            "times": pa.array([times[a:b].tobytes() for _, a, b in parts], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, n = [], 0
        for batch in batches:
            for s in shingle_sets(batch["text"]):
                sets.append(s)
                n += len(s)
                if n >= COUNT_SHINGLES:
                    yield counted(sets)
                    sets, n = [], 0
        if n:
            yield counted(sets)

    def frequent(rows: pa.Table) -> pa.Table:
        heads, times = (np.frombuffer(b"".join(rows[c].to_pylist()), dtype=np.uint32) for c in ("heads", "times"))
        order = np.argsort(heads, kind="stable")
        heads, times = heads[order], times[order]
        first = np.flatnonzero(np.append(True, heads[1:] != heads[:-1]))
        total = np.add.reduceat(times.astype(np.int64), first)
        word, bit = map_places(heads[first][total > RARE].astype(np.uint64) + (np.uint64(rows["part"][0].as_py()) << np.uint64(32)))
        return pa.table({"word": word, "bit": bit.view(np.int64)})

    found = docs.mapInArrow(count, "part int, heads binary, times binary").groupBy("part").applyInArrow(frequent, "word bigint, bit bigint")
    found = found.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    known = np.zeros(-(-MAP_BITS // 64), dtype=np.uint64)
    known[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return known, int(drop)


def _pairs(tokens: np.ndarray, part: np.ndarray, level: int) -> np.ndarray:
    """An entry for every two tokens in the same part."""
    order = np.argsort(part, kind="stable")
    tokens, part = tokens[order], part[order]
    found, apart = [], 1
    while len(same := np.flatnonzero(part[apart:] == part[:-apart])):
        found.append(mixed(tokens[same] * _PAIR[0] + tokens[same + apart] * _PAIR[1] + np.uint64(level)))
        apart += 1
    return np.concatenate(found) if found else tokens[:0]


def index_entries(tokens: np.ndarray, frequent: np.ndarray, drop: int) -> tuple[np.ndarray, int]:
    """The index entries of a shingle set, and how many frequent shingles its
    prefix holds.  Entries of single shingles are even, others odd.

    Similar sets share an entry.  A similar set has ``least_shared`` of these
    shingles.  Frequent ones are dealt into parts by their hash; if no pair of
    them is shared, at most one per part is.  So the prefix ends where the
    shingles after it and one for each part in it can't make up that number.
    """
    n, one = len(tokens), np.uint64(1)
    whole = mixed(tokens.sum(keepdims=True) + np.uint64(n)) | one
    word, bit = map_places(tokens >> np.uint64(drop))
    known = frequent[word] & bit != 0
    rare, prefix = tokens[~known], n - least_shared(n) + 1
    if len(rare) >= prefix:
        return np.concatenate((rare[:prefix] & ~one, whole)), 0
    entries, held, tokens = [rare & ~one, whole], 0, tokens[known]
    # The number of parts goes with the length of the longer text, which is in this class of lengths or the next.
    for level in {n.bit_length(), (4 * n // 3).bit_length()}:
        part = mixed(tokens) % np.uint64(max(1, (1 << level) // 16))
        fresh = np.zeros(len(tokens), dtype=np.int64)
        fresh[np.unique(part, return_index=True)[1]] = 1
        enough = len(tokens) - np.arange(1, len(tokens) + 1) + np.cumsum(fresh) < least_shared(n)
        k = int(np.argmax(enough)) + 1 if enough.any() else len(tokens)
        entries.append(_pairs(tokens[:k], part[:k], level) | one)
        held = max(held, k)
    return np.concatenate(entries), held


def index(docs: DataFrame, frequent: np.ndarray, drop: int) -> DataFrame:
    """One row for each document and for each index entry that several texts share.

    ``docs`` has ``doc_id``, ``text`` and ``text_id``, a hash of the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, sizes, rows, n_rows = batch["text_id"].to_pylist(), [], [], 0
            for i, tokens in zip(ids, shingle_sets(batch["text"]), strict=True):
                sizes.append(len(tokens))
                if len(tokens) and i not in seen:
                    seen.add(i)
                    found, held = index_entries(tokens, shared.value, drop)
                    rows.append((found, i, len(tokens), held))
                    n_rows += len(found)
                if n_rows > 500_000:
                    yield listed(rows)
                    rows, n_rows = [], 0
            if rows:
                yield listed(rows)
            yield pa.RecordBatch.from_arrays([
                batch["text_id"], batch["text_id"], pa.array(sizes, pa.int32()), pa.array([0] * len(ids), pa.int32()),
                batch["doc_id"].cast(pa.int64()), pa.array([True] * len(ids))], schema=_ENTRY)

    def listed(rows: list) -> pa.RecordBatch:
        times = [len(r[0]) for r in rows]
        values = [np.repeat(np.array([r[k] for r in rows], dtype=kind), times) for k, kind in ((1, np.int64), (2, np.int32), (3, np.int32))]
        total = sum(times)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)), *map(pa.array, values),
                                           pa.nulls(total, pa.int64()), pa.array(np.zeros(total, dtype=bool))], schema=_ENTRY)

    rows = docs.mapInArrow(entries, "entry bigint, text_id bigint, n int, held int, doc_id bigint, is_doc boolean")
    # Equal texts adjoin under an entry, so a neighbour of another text tells that there are several.
    entry = Window.partitionBy("entry", "is_doc", "doc_id").orderBy("text_id")
    several = [F.coalesce(beside("text_id").over(entry) != F.col("text_id"), F.lit(False)) for beside in (F.lag, F.lead)]
    kept = written(rows.withColumn("kept", F.col("is_doc") | several[0] | several[1]).filter("kept").drop("kept"), "index")
    shared.unpersist()
    return kept


@F.arrow_udf(BooleanType())
def _similar_texts(a: pa.Array, b: pa.Array) -> pa.Array:
    found = []
    for x, y in zip(shingle_sets(a), shingle_sets(b), strict=True):
        shared = len(np.intersect1d(x, y, assume_unique=True))
        found.append(shared > 0 and 100 * shared >= 75 * (len(x) + len(y) - shared))
    return pa.array(found, pa.bool_())


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("text_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.filter(_similar_texts("text_a", "text_b")).select("a", "b")


def rare_candidates(entries: DataFrame) -> DataFrame:
    """Pairs of texts that share enough rare shingles to be similar.

    An entry has few texts, so all its pairs are listed.  Of similar texts,
    the one whose prefix ends first has a known number of common shingles in
    it, of which the frequent ones may be missing here.
    """
    lengths = 4 * F.least("x.n", "y.n") >= 3 * F.greatest("x.n", "y.n")
    met = (F.col("x.entry") == F.col("y.entry")) & (F.col("x.text_id") < F.col("y.text_id")) & lengths
    pairs = entries.alias("x").join(entries.alias("y"), met).groupBy(
        F.col("x.text_id").alias("a"), F.col("y.text_id").alias("b"), F.col("x.n").alias("na"), F.col("y.n").alias("nb"),
        F.least("x.held", "y.held").alias("held")).agg(F.count(F.lit(1)).alias("shared"))
    overlap = F.floor((3 * (F.col("na") + F.col("nb")) + 6) / 7)
    in_prefix = F.least(*[overlap + 1 - F.floor((3 * F.col(n) + 3) / 4) for n in ("na", "nb")])
    return pairs.filter(F.col("shared") >= in_prefix - F.col("held")).select("a", "b")


def neighbours(entries: DataFrame) -> DataFrame:
    """Some pairs ``a``, ``b`` under every entry: each text with the next one
    in a few random lines.  Where most texts under an entry are similar, these
    few connect most of them, and no text is in many pairs."""
    def following(line: int) -> Column:
        return F.lead("text_id").over(Window.partitionBy("entry").orderBy(F.xxhash64(F.lit(line), "text_id")))

    lined = entries.select("text_id", F.array(*map(following, range(LINES))).alias("next"))
    pairs = lined.select("text_id", F.explode("next").alias("next")).filter("next is not null")
    return pairs.select(F.least("text_id", "next").alias("a"), F.greatest("text_id", "next").alias("b")).distinct()


def _group_links(rows: pa.Table) -> pa.Table:
    """Links that connect the similar texts of one or two blocks, no more than
    there are texts.  Texts of the same ``part`` are connected already."""
    ids, block = rows["text_id"].to_numpy(), rows["block"].to_numpy()
    sets = list(shingle_sets(rows["text"].combine_chunks()))
    sizes, group = np.array([len(s) for s in sets]), np.unique(rows["part"].to_numpy(), return_inverse=True)[1]
    # Texts are looked up by shingle among those of the last block (of the only one, if there is one).
    stored = np.flatnonzero(block == block.max())
    tokens, owner = np.concatenate([sets[i] for i in stored]), np.repeat(stored, sizes[stored])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    found: tuple[list[int], list[int]] = ([], [])
    for i in np.flatnonzero(block == block.min()):
        if (group[stored] == group[i]).all():
            continue
        first, last = (np.searchsorted(tokens, sets[i], side=side) for side in ("left", "right"))
        times = last - first
        places = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
        shared = np.bincount(owner[places], minlength=len(ids))
        near = np.flatnonzero((shared > 0) & (100 * shared >= 75 * (sizes + sizes[i] - shared)) & (group != group[i]))
        for other in np.unique(group[near], return_index=True)[1]:
            found[0].append(ids[i])
            found[1].append(ids[near[other]])
        group[np.isin(group, group[near])] = group[i]
    return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})


def crowded_links(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar texts meeting under entries with many texts.

    ``entries`` has ``entry``, ``text_id``, ``n`` and ``part``, the texts that are
    connected already.  Texts that a chain of entries joins form a family,
    cut into blocks; every two blocks are compared in one group, without
    listing pairs.  A large part has blocks of its own, and they aren't
    compared with each other.
    """
    hubs = entries.groupBy("entry").agg(F.min("text_id").alias("hub"))
    families = components(entries.join(hubs, "entry").select("text_id", "hub"))
    families = families.union(families.select("root", "root")).distinct().withColumnsRenamed({"node": "text_id", "root": "family"})
    weight = F.greatest(F.lit(1), F.col("n") / BLOCK_SHINGLES)
    rows = written(families.join(entries.select("text_id", "part", weight.alias("weight")).distinct(), "text_id"), "families")
    large = rows.groupBy("family", "part").agg(F.sum("weight").alias("size")).filter(F.col("size") > BLOCK_TEXTS)
    rows = rows.join(large.select("family", "part", F.col("part").alias("own")), ["family", "part"], "left")
    blocks = rows.groupBy("family", "own").agg(F.ceil(F.sum("weight") / BLOCK_TEXTS).alias("blocks"))
    same = F.col("r.family").eqNullSafe(F.col("s.family")) & F.col("r.own").eqNullSafe(F.col("s.own"))
    rows = rows.alias("r").join(blocks.alias("s"), same).select("r.*", F.xxhash64("r.own", F.pmod(F.xxhash64("text_id"), "blocks")).alias("block"))
    listed = rows.select("family", "own", "block").distinct()
    apart = F.coalesce(F.col("x.own") != F.col("y.own"), F.lit(True))
    tasks = listed.alias("x").join(listed.alias("y"), (F.col("x.family") == F.col("y.family")) & (F.col("x.block") <= F.col("y.block")) & apart)
    tasks = tasks.select(F.col("x.family").alias("family"), F.col("x.block").alias("i"), F.col("y.block").alias("j"))
    tasks = tasks.withColumn("block", F.explode(F.array_distinct(F.array("i", "j"))))
    placed = tasks.join(rows.select("family", "block", "text_id", "part"), ["family", "block"])
    return placed.join(texts, "text_id").groupBy("family", "i", "j").applyInArrow(_group_links, "a bigint, b bigint")


def frequent_links(entries: DataFrame, texts: DataFrame, known: DataFrame) -> DataFrame:
    """All further links between texts that share an entry of frequent shingles.

    ``known`` holds links found so far.  Entries whose texts are all connected
    by them are done.  Of the others, those with few texts have the pairs
    listed that are not connected, the rest is compared in blocks.
    """
    parts = components(known).withColumnsRenamed({"node": "text_id", "root": "part"})
    placed = entries.join(parts, "text_id", "left").withColumn("part", F.coalesce("part", "text_id"))
    open_ones = placed.groupBy("entry").agg(F.count(F.lit(1)).alias("texts"), F.min("part").alias("least"), F.max("part").alias("most")).filter("least < most")
    placed = written(placed.join(open_ones.select("entry", "texts"), "entry"), "open")
    few = placed.filter(F.col("texts") <= FEW)
    met = ((F.col("x.entry") == F.col("y.entry")) & (F.col("x.text_id") < F.col("y.text_id")) & (F.col("x.part") != F.col("y.part"))
           & (4 * F.least("x.n", "y.n") >= 3 * F.greatest("x.n", "y.n")))
    pairs = few.alias("x").join(few.alias("y"), met).select(F.col("x.text_id").alias("a"), F.col("y.text_id").alias("b")).distinct()
    links, crowded = _compared(pairs, texts), placed.filter(F.col("texts") > FEW)
    return links if crowded.isEmpty() else links.union(crowded_links(crowded, texts))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that a chain of similar texts connects.

    Two texts are similar if they have 75% or more of all their shingles in
    common (see ``strata.llm.shingles``).  Returns a row per input row:
    ``doc_id``, ``text_id`` (a hash of the text), ``n_shingles``, ``root`` (the
    group) and ``component_id``, the smallest key in it.  Equal texts are compared
    once; texts are told apart by their 64-bit hashes.  NULL texts and texts
    without words have no group, but their own key.  Keys must be whole
    numbers; a NULL key never names a group.
    """
    rows = docs.select(column(key).cast("bigint").alias("doc_id"), text_of(text).alias("text"), F.xxhash64(text_of(text)).alias("text_id"))
    found = index(rows, *frequent_shingles(rows.select("text")))
    entries = found.filter("not is_doc").select("entry", "text_id", "n", "held").distinct()
    single = F.col("entry").bitwiseAND(F.lit(1)) == 0
    paired = written(entries.filter(~single).select("entry", "text_id", "n"), "paired")
    candidates = written(rare_candidates(entries.filter(single)).union(neighbours(paired)).distinct(), "candidates")
    met = candidates.select(F.explode(F.array("a", "b")).alias("text_id")).union(paired.select("text_id")).distinct()
    texts = written(rows.select("text_id", "text").join(met, "text_id", "left_semi").dropDuplicates(["text_id"]), "texts")
    links = written(_compared(candidates, texts), "similar")
    roots = components(links.union(frequent_links(paired, texts, links)))
    rows = found.filter("is_doc").select("doc_id", "text_id", F.col("n").cast("long").alias("n_shingles"))
    # Texts without words are all alike, and take no part in the joins.
    placed = rows.filter("n_shingles > 0").join(roots.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root").select("doc_id", "text_id", "n_shingles", "root", "component_id").union(
        rows.filter("n_shingles = 0").select("doc_id", "text_id", "n_shingles", F.lit(None).cast("long"), "doc_id"))


def without_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of ``similar_groups``, that with the smallest
    key (rows with keys before those without, any one of repeated rows).
    Texts without words have no group and all stay."""
    groups = similar_groups(docs, key, text).filter("root is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("keyless"), "doc_id", "text_id")).alias("first")
    chosen = groups.groupBy("root").agg(first).select(F.col("first.doc_id").alias("key"), F.col("first.text_id").alias("text_id"))
    rows = packed(docs, number=column(key).cast("bigint"), text_id=F.xxhash64(text_of(text)), worded=text_of(text).rlike(WORD))
    chosen = chosen.withColumn("chosen", F.lit(True))
    met = rows.join(chosen, "text_id", "left").filter(~F.col("worded") | F.col("chosen") & F.col("number").eqNullSafe(F.col("key")))
    # Rows of one text already lie together after the join.
    turn = F.row_number().over(Window.partitionBy("text_id").orderBy("number"))
    return unpacked(met.withColumn("turn", turn).filter(~F.col("worded") | (F.col("turn") == 1)), docs.columns)
