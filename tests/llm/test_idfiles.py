"""Files of token ids: the code against its definition, and exact round trips."""

import heapq
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import idfiles, queries


def plain_huffman_cost(counts):
    heap, cost = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=200).map(sorted))
def test_lengths_form_a_code_and_match_huffman_where_the_limit_does_not_bind(counts):
    counts = np.array(counts, np.int64)
    lengths = idfiles.code_lengths(counts, 40)
    assert sum(2.0**-lengths) == 1 and (np.diff(lengths) <= 0).all()
    assert int((lengths * counts).sum()) == plain_huffman_cost(counts.tolist())
    tight = idfiles.code_lengths(counts, 8)
    assert tight.max() <= 8 and sum(2.0**-tight) == 1


@pytest.mark.parametrize("sizes", [[], [1], [1, 1], [1024, 1, 1023], [1025, 2048, 3], [40_000, 5, 0, 7]])
def test_ids_come_back(sizes):
    sizes = np.array(sizes, np.int64)
    rng = np.random.default_rng(int(sizes.sum()))
    ids = np.minimum(rng.zipf(1.3, sizes.sum()), 70_000)
    known, counts = np.unique(ids, return_counts=True)
    order = np.argsort(counts, kind="stable")
    code = idfiles.Code(known[order], idfiles.code_lengths(counts[order]))
    coded = code.encode(ids, sizes)
    lengths = np.array([len(x) for x in coded], np.int64)
    assert (code.decode(b"".join(coded), np.cumsum(lengths) - lengths, sizes) == ids).all()


def test_files_return_every_document(spark, tmp_path):
    texts = ["The cat sat.", "", None, "the the the", "word " * 3000, "Éa!", "The cat sat."]
    ids = [5, 3, 9, None, 1, None, 5]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, t, "x") for i, t in zip(ids, texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(queries.stored_token_ids(spark, str(tmp_path)).collect(), key=lambda r: r["start"])
    tokenizer, at, expected = Tokenizer.from_file(path), 0, []
    for i, text in zip(ids, texts):
        tokens = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        expected.append((i is not None, i or 0, len(tokens) // 4, zlib.crc32(tokens)))
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["n_tokens"], r["ids_crc32"]) for r in found) == sorted(expected)
    for r in found:
        assert r["start"] == at
        at += r["n_tokens"]
    named = [r["doc_id"] for r in found if r["doc_id"] is not None]
    assert named == sorted(named)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.stored_token_ids(spark, str(tmp_path)).count() == 0
