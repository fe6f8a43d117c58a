"""Operators over whole tables, against brute force on small made-up rows."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import jobs, mixing, neighbours, overlap, sharding
from strata.llm.components import components

DOCS = "doc_id long, text string, source string, shard string, `position` int"


def documents(spark, rows):
    """(doc_id, text, source) rows with two columns named like an operator's own."""
    return spark.createDataFrame([(*r, "s", 1) for r in rows], DOCS)


def similar_by_hand(texts):
    """The root of each text's group, and its shingle count."""
    sets = []
    for t in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root, [len(s) for s in sets]


def test_similar_groups_against_all_pairs(spark, monkeypatch):
    # Low bounds, so that frequent shingles, several blocks and chains all occur.
    monkeypatch.setattr(overlap, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(overlap, "FEW", 5)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [None, "", " ", "one", "ONE", "one two", "one two three four five six"]
    origin = [word() for _ in range(80)]
    for _ in range(70):  # copies of one text, some of them too far from any other
        copy = list(origin)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    passage = " ".join(word() for _ in range(60))
    texts += [passage + " " + " ".join(word() for _ in range(rng.choice((3, 15, 60)))) for _ in range(40)]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 60))]
        texts += [" ".join(base), " ".join(base[: -rng.randint(1, 4)]), " ".join(base)]
    ids = rng.sample(range(10_000), len(texts))
    root, sizes = similar_by_hand(texts)
    least = defaultdict(list)
    for i, r in enumerate(root):
        least[r].append(ids[i])
    want = {ids[i]: (sizes[i], min(least[root[i]]) if sizes[i] else ids[i]) for i in range(len(texts))}
    docs = documents(spark, [(i, t, "a") for i, t in zip(ids, texts, strict=True)])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in overlap.similar_groups(docs).collect()}
    assert got == want
    kept = overlap.without_similar(docs.union(docs))
    assert kept.columns == docs.columns
    once = Counter(r["doc_id"] for r in kept.filter("text rlike '[a-zA-Z]'").collect())
    assert once == Counter({c for n, c in want.values() if n})


def test_similar_groups_of_nothing_and_of_null_keys(spark):
    assert overlap.similar_groups(documents(spark, [])).count() == 0
    rows = documents(spark, [(None, "a b c d e f", "a"), (None, "a b c d e f", "a"), (None, None, None)])
    assert [r["component_id"] for r in overlap.similar_groups(rows).collect()] == [None] * 3
    assert overlap.without_similar(rows).count() == 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 90)] + [(5, 5)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 100 for i in range(101, 161)) and all(found[i] == 7 for i in range(20, 90)) and 5 not in found


def test_targets_fill_small_sources_first(spark):
    sizes = {"a": 10, "b": 1000, "c": 1000, "d": 2000, None: 500}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weight = dict(zip(("a", "b", "c", "d", None), (5, 2, 1, 5, 2), strict=True))
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = left / sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else share * weight[s] for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            break
        full |= over
    assert {r["source"]: pytest.approx(r["target"]) for r in rows} == target


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 50), rng.choice(["a", "a", "a", "b", None])) for i in range(1500)] + [(1, "x", "a")] * 20 + [(None, None, "b")]
    docs = documents(spark, rows)
    decided = mixing.mixed(docs).collect()
    assert len(decided) == len(rows) and max(r["copies"] for r in decided) <= 3
    taken, target = Counter(), {}
    for r in decided:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 55 for s in target)
    key = lambda rs: Counter((r["doc_id"], r["source"], r["copies"]) for r in rs)
    assert key(decided) == key(mixing.mixed(docs).collect())
    mix = mixing.mix(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r["copies"] for r in decided)
    assert mixing.mixed(documents(spark, [])).count() == 0


def mix_by_hand(sizes, target, offset, most=3):
    """Copies of documents of one source, from the largest to the smallest, one by one."""
    unit = 1 << mixing.UNIT_BITS
    whole = left = sum(sizes)
    copies, reached, rate, anew = [], offset, 0, True
    for size in sizes:
        if anew:
            rate = round(min(max(target / left, 0), most) * unit) if left else 0
        anew = size > whole * mixing.LARGE_SHARE
        copies.append((reached + rate) // unit - reached // unit)
        reached += rate
        target, left = target - copies[-1] * size, left - size
    return copies


def test_mix_against_one_document_after_the_other(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([1, 2, 5, 9, 400 * (i % 40 == 0)]), "abc"[i % 17 % 3]) for i in range(900)] + [(900, "w " * 9000, "c"), (901, None, "d")]
    decided = mixing.mixed(documents(spark, rows)).withColumn(
        "offset", F.expr(f"pmod(xxhash64(11, 'offset', '=' || source), {1 << mixing.UNIT_BITS})")).collect()
    groups = defaultdict(list)
    for r in decided:
        groups[r["source"]].append(r)
    for source, own in groups.items():
        own.sort(key=lambda r: -r["size"])
        expected = Counter(zip([r["size"] for r in own], mix_by_hand([r["size"] for r in own], own[0]["target"], own[0]["offset"]), strict=True))
        assert Counter((r["size"], r["copies"]) for r in own) == expected, source


def test_large_documents_are_made_up_for(spark):
    # One document holds half of its source's words: left out or taken, the others level it out.
    rows = [(i, "w " * 10, "a") for i in range(500)] + [(500, "w " * 5000, "a")] + [(600 + i, "w " * 10, "b") for i in range(1000)]
    decided = mixing.mixed(documents(spark, rows)).collect()
    for source in "ab":
        own = [r for r in decided if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 20


@pytest.mark.parametrize("n", [0, 3, 1001])
def test_shards_are_level_and_gapless(spark, tmp_path, n):
    docs = documents(spark, [(i % 900, f"t{i % 7}", None) for i in range(n)])
    placed = sharding.shuffled(docs, 40, row_bytes=F.lit(100), bucket_bytes=10_000)
    assert placed.columns == ["doc_id", "text", "source", "position", "shard", "slot"]
    rows = placed.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert Counter(r["doc_id"] for r in rows) == Counter(i % 900 for i in range(n))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(40))
    counts = [len(slots[s]) for s in range(40)]
    assert max(counts) - min(counts) <= 1
    if n > 40:
        assert [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))] != [i % 900 for i in range(n)]
        sharding.write_shards(docs, str(tmp_path / "out"), 40)
        assert spark.read.parquet(str(tmp_path / "out")).count() == n


def test_shard_plan_lists_the_documents_written(spark, tmp_path, monkeypatch):
    texts = {i: None if i == 3 else f"text {i}é" for i in range(100)}
    documents(spark, [(i, t, "web") for i, t in texts.items()]).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(jobs, "fresh_folder", lambda _, label: str(tmp_path / label))
    rows = jobs.shard_plan(spark, str(tmp_path)).collect()
    raw = {i: (t or "").encode() for i, t in texts.items()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + sharding.ROW_BYTES, zlib.crc32(t)) for i, t in raw.items()}
    shards = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {r["doc_id"]: r["text"] for r in shards} == texts
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in shards} == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}


def test_neighbours_reach_recall_and_break_ties(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((3000, 16)).astype("float32").astype(float)
    vectors[1000:1400] = vectors[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] * 16), (3400, [1.0, 2.0]), (None, [1.0] * 16)]
    found = defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for q, got in found.items():
        gaps = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(3000), gaps)) if i != q][:10]
        assert [r for r, _, _ in sorted(got)] == list(range(1, 11))
        assert all(s == pytest.approx(gaps[i], abs=1e-12) for _, i, s in got)
        hits += len({i for _, i, _ in got} & set(want))
        if 1000 <= q < 1400:
            assert [i for _, i, _ in sorted(got)] == want
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert neighbours.nearest(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
    few = spark.createDataFrame([(0, [1.0]), (1, [3.0]), (2, [2.0])], schema)
    assert [tuple(r) for r in neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 2, 1.0), (0, 2, 1, 2.0)]
