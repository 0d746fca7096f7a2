"""Token counts against the tokenizer libraries, and exact round trips of packed documents."""

from __future__ import annotations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tillsight.llm.packing import choose_cuts, pack_documents
from tillsight.llm.tokens import byte_encoder, count_tokens, tokenizer_path

ODD = [None, "", " ", "a", "Hello  world\n\n x\t\ty ", "don't  we'll", "<|endoftext|> a<|endoftext|>", "naïve 日本語 🙂 ß", "\u00a0 \u2003x",
       "a\r\n b \n\n\nc", "x" * 5000, "12345 67", "a" + " " * 300 + "b", "word " * 30_000]


@pytest.fixture
def path():
    return tokenizer_path("byte_bpe_50k.json")


def test_counts_match_the_libraries(frame, path):
    docs = frame(list(enumerate(ODD)))
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    assert got == {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(ODD)}
    pieces = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=pieces)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, pieces).collect()}
    assert got == {k: len(model.encode(t or "")) for k, t in enumerate(ODD)}
    assert count_tokens(frame([]), path).count() == 0


def test_long_texts_are_cut_where_tokens_end(path):
    encoder = byte_encoder(path)
    text = "Some  words,  \n and more words. " * 50
    joined = np.concatenate([encoder.encode(p) for p in encoder.parts(text, 100)])
    assert len(list(encoder.parts(text, 100))) > 5
    assert joined.tolist() == encoder.encode(text).tolist()


def test_very_long_white_space(frame, path):
    texts = ["a " + " " * 2_000_000 + "b", "\n" * 2_000_000, "word " * 200_000 + "\t" * 1_100_000 + "  end"]
    library = Tokenizer.from_file(path)
    want = {k: len(library.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(frame(list(enumerate(texts))), path).collect()} == want
    packed = pack_documents(frame(list(enumerate(texts))), path).groupBy("doc_id").sum("length").collect()
    assert {r[0]: r[1] - 1 for r in packed} == want


def test_packing_round_trip(frame, prose, path):
    texts = [*ODD, *(prose(k, 10 + 13 * k) for k in range(60))]
    library = Tokenizer.from_file(path)
    rows = pack_documents(frame(list(enumerate(texts))), path, size=256).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(bytes(r.token_ids), "<u4").tolist()
        assert len(ids) == r.length > 0 and r.start == len(found.get(r.doc_id, []))
        found.setdefault(r.doc_id, []).extend(ids)
    assert found == {k: [*library.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in rows)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert pack_documents(frame([]), path).count() == 0


def test_cuts_cost_no_more_than_any_others():
    rng = np.random.default_rng(4)
    for _ in range(40):
        places = np.r_[0, np.cumsum(rng.integers(1, 6, 9))]
        penalties = rng.integers(0, 5, 10)
        costs = {0: 0}
        for j in range(1, 10):
            costs[j] = min(costs[i] + 10 - (places[j] - places[i]) + penalties[j] for i in range(j) if places[j] - places[i] <= 10)
        cuts = choose_cuts(places, penalties, 10, final=True)
        at = [int(np.searchsorted(places, c)) for c in cuts]
        assert sum(10 - (b - a) for a, b in zip(cuts, cuts[1:], strict=False)) + sum(penalties[at[1:]]) == costs[9]


def test_pipeline_keeps_clean_documents(spark, frame, prose, tmp_path):
    item = prose(900, 40)
    clean = [(k, prose(k, 60)) for k in range(20)]
    rows = [*clean, (30, clean[3][1].upper().replace("W", "w")), (31, clean[4][1] + " more"), (32, f"{prose(50, 30)} {item}"), (33, None)]
    frame(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept == (set(range(20)) - {3}) | {30, 33}
