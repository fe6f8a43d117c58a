"""Every stage of the corpus pipeline on the given documents, judged by its own input."""

import os
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline as pipeline
from strata.llm import mixing, overlap, secrets
from strata.llm.frames import written


@pytest.fixture(scope="module")
def docs(spark, sf):
    return spark.read.parquet(f"{sf}/documents.parquet")


def test_stages_chain():
    assert [name for name, _ in pipeline.STAGES] == ["quality", "similar documents", "secrets", "source mix", "encoding"]


def test_bad_documents_go_and_good_ones_stay(spark, sf, docs):
    kept = pipeline.good_documents(spark, docs, sf)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    unseen = [r for r in spark.read.parquet(f"{sf}/labels.parquet").collect() if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1]
    share = {q: [r["doc_id"] in ids for r in unseen if r["quality"] == q] for q in (0, 1)}
    assert sum(share[1]) >= 0.95 * len(share[1]) and sum(share[0]) <= 0.1 * len(share[0])


def test_one_document_of_each_group_stays(spark, sf, docs):
    kept = written(pipeline.distinct_documents(spark, docs, sf), "kept")
    assert kept.columns == docs.columns
    groups = {r["doc_id"]: r["component_id"] for r in overlap.similar_groups(docs).collect()}
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert sorted(ids) == sorted(set(groups.values())) and len(ids) < docs.count()


def test_no_secret_stays_and_other_texts_do(spark, sf, docs):
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = pipeline.documents_without_secrets(spark, docs, sf)
    assert after.columns == docs.columns
    rows, masked = after.collect(), 0
    assert len(rows) == len(before)
    for r in rows:
        text, found = before[r["doc_id"]], secrets.find_secrets(before[r["doc_id"]] or "")
        for _, start, end in found:
            assert text[start:end] not in r["text"]
        masked += bool(found)
        assert found or r["text"] == text
        assert text is None or r["n_chars"] == len(r["text"])
    assert masked


def test_sources_come_near_their_targets(spark, sf, docs):
    mixed = pipeline.mixed_documents(spark, docs, sf)
    assert mixed.columns == docs.columns
    rows = docs.select("doc_id", "source", mixing.word_count().alias("n")).collect()
    size, source = {r["doc_id"]: r["n"] for r in rows}, {r["doc_id"]: r["source"] for r in rows}
    taken, longest, copies = Counter(), defaultdict(int), Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    for d, n in size.items():
        taken[source[d]] += n * copies[d]
        longest[source[d]] = max(longest[source[d]], n)
    target = {r["source"]: r["target"] for r in mixing.mixed(docs).select("source", "target").distinct().collect()}
    assert max(copies.values()) <= 3
    for s, t in target.items():
        assert abs(taken[s] - t) <= longest[s] + 1, s


def test_ids_decode_to_the_texts(spark, sf, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = pipeline.encoded_documents(spark, docs, sf).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]])
        assert r["ids"] == ids and r["n_tokens"] == len(ids) and r["decodes"] == (library.decode(ids) == texts[r["doc_id"]])
