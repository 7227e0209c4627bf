"""Token shards, piece encoding and byte shards: exact round trips and library results."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_documents import ODD_TEXTS, odd_documents
from tokenizers import Tokenizer

from yorumflow.llm import pieces
from yorumflow.llm.pieces import PieceEncoder, default_model, encode_texts, few_texts
from yorumflow.llm.shards import write_shards
from yorumflow.llm.token_shards import (
    WaveletMatrix, WordEncoder, encoded_documents, read_documents, read_token_shards, token_positions, write_token_shards)

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
with open(default_model(), "rb") as file:
    PIECES = PieceEncoder(file.read())
with open(BPE, encoding="utf-8") as file:
    WORDS = WordEncoder(file.read())
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=default_model())
TOKENIZER = Tokenizer.from_file(BPE)
SPACED = st.text(st.sampled_from("ab'st \n\té1,.日🙂") | st.characters(codec="utf-8", exclude_characters="▁\0"), max_size=60)


@given(st.lists(st.integers(0, 70000), max_size=1500))
@settings(max_examples=30, deadline=None)
def test_wavelet_matrix_answers(ids):
    ids = np.array(ids, dtype=np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    for at in range(0, len(ids), 97):
        symbol = int(ids[at])
        before = int((ids[:at] == symbol).sum())
        assert (matrix.access(at), matrix.rank(symbol, at), matrix.select(symbol, before)) == (symbol, before, at)


@given(SPACED)
@settings(max_examples=300, deadline=None)
def test_encoders_agree_with_their_libraries(text):
    assert np.frombuffer(WORDS.encode(text), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids
    assert PIECES.encode(text).tolist() == LIBRARY.encode(text)
    assert PIECES.decode(PIECES.encode(text)) == text


def test_many_texts_with_little_memory(monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 60)
    monkeypatch.setattr(pieces, "KNOWN_PAIRS", 40)
    with open(default_model(), "rb") as file:
        encoder = PieceEncoder.kept(file.read())
    texts = [f"word{i} né{i * 7919} {chr(97 + i % 26) * (i % 9)}ing, 日🙂{i}" for i in range(200)]
    slices = [few.to_pylist() for few in few_texts(pa.array([*texts, None]), 200)]
    assert sum(slices, []) == [*texts, None] and max(map(len, slices)) < 15
    for some in slices:
        given = [x or "" for x in some]
        assert [ids.tolist() for ids in encoder.encode_all(given)] == [LIBRARY.encode(x) for x in given]
        assert len(encoder.known) <= 60
    PieceEncoder.current = None


def test_parts_of_near_and_far_characters():
    every = "".join(chr(i) + "a 1"[i % 3] for i in range(0x3100) if chr(i) != "\u2581")
    assert WORDS.NEAR_PARTS.findall(every) == WORDS.ANY_PARTS.findall(every)
    for text in (every, every + "🙂𝒳 𝟙"):
        assert np.frombuffer(WORDS.encode(text), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_added_tokens_keep_their_id():
    text = "one <|endoftext|> two<|endoftext|>"
    ids = np.frombuffer(WORDS.encode(text), "<u4").tolist()
    assert ids == TOKENIZER.encode(text, add_special_tokens=False).ids
    assert ids.count(TOKENIZER.token_to_id("<|endoftext|>")) == 2


def test_paths_without_cuts_settle_on_the_way():
    text = "abcdefgh" * 4000
    assert PIECES.encode(text).tolist() == LIBRARY.encode(text)


def test_token_shards_round_trip(spark, tmp_path):
    docs = odd_documents(spark, ODD_TEXTS * 2, [*range(9), *range(8, -1, -1)])
    write_token_shards(docs, BPE, str(tmp_path / "a"), shard_bytes=2000)
    shards = read_token_shards(spark, str(tmp_path / "a"))
    rows = sorted(read_documents(shards).collect(), key=lambda r: r.start)
    want = sorted((i, t or "") for i, t in zip([*range(9), *range(8, -1, -1)], ODD_TEXTS * 2, strict=True))
    start, everything = 0, []
    for row, (doc_id, text) in zip(rows, want, strict=True):
        ids = [*TOKENIZER.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
        everything += ids
    found = sorted(r.position for r in token_positions(shards, 2).collect())
    assert found == [i for i, x in enumerate(everything) if x == 2]


def test_pieces_keep_other_columns(spark):
    docs = odd_documents(spark, ODD_TEXTS)
    coded = encode_texts(docs, default_model())
    assert coded.columns == [*docs.columns, "_ids", "round_trip"]
    assert all(r.round_trip for r in coded.collect())


@pytest.mark.parametrize("shards", [1, 4])
def test_byte_shards_are_even_and_contiguous(spark, tmp_path, shards):
    texts = [*ODD_TEXTS[:-1], *["y" * (i % 37) for i in range(400)]]
    rows = write_shards(odd_documents(spark, texts), str(tmp_path / "s"), shards, block_bytes=500).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(texts)))
    assert [r.document.doc_id for r in rows] == list(range(len(texts)))
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 2 * 38


def test_empty_tables(spark, tmp_path):
    none = odd_documents(spark, [None]).limit(0)
    assert write_shards(none, str(tmp_path / "s"), 3).count() == 0
    write_token_shards(none, BPE, str(tmp_path / "t"))
    assert encode_texts(none, default_model()).count() == 0


def test_tokens_of_no_documents(spark, tmp_path):
    odd_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert encoded_documents(spark, str(tmp_path)).collect() == []
