"""Token ids, packing and stored codes against the tokenizers library itself."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rxmart.llm.packing import pack_documents
from rxmart.llm.token_codes import Segment, encode_segment, read_token_codes, read_tokens, write_token_codes
from rxmart.llm.tokens import PartTokenizer

PIECES = ["a", "B", "é", " ", " ", "\n", "\t", "'", "'t", "'ll", "3", "½", "!", "##", "×", "ß", "Ж", "中", "́", "İ", "😀",
          "\x1c", "Σ", "\r\n", "the", " ", "<|endoftext|>", "<|startoftext|>", "<|endof", "text|>"]
TEXTS = ["", None, "x", "a  b", " a\n\n b", "The end.", "The end.", "don't stop " * 900, "Überraschung, 3 mal! " * 40,
         "One.<|endoftext|> Two <|endoftext|>", "<|endoftext|><|endoftext|>"]


def _expected(path, texts, end):
    library = Tokenizer.from_file(path)
    return [[*code.ids, end] for code in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("file", ["byte_tokenizer", "word_tokenizer"])
def test_part_ids_equal_whole_text_ids(file, request):
    path, draw = request.getfixturevalue(file), random.Random(1)
    texts = ["", *("".join(draw.choices(PIECES, k=draw.randint(0, 12))) for _ in range(20_000))]
    ids, bounds = PartTokenizer(path).encode(pa.array(texts), 7)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == _expected(path, texts, 7)


def test_packing_holds_every_token_once(documents, byte_tokenizer):
    rows = pack_documents(documents(TEXTS), byte_tokenizer, capacity=64).toPandas()
    expected = _expected(byte_tokenizer, TEXTS, 0)
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == expected[doc_id]
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all()
        assert (pieces.doc_tokens == len(expected[doc_id])).all()
    assert set(rows.doc_id) == set(range(len(TEXTS)))
    padding = 0
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        size = pieces.length.sum()
        assert size <= 64 and (pieces.offset == pieces.length.cumsum() - pieces.length).all()
        padding += 0 if size & (size - 1) == 0 else 64 - size
    assert padding < 0.05 * rows.length.sum()
    assert pack_documents(documents([]), byte_tokenizer).isEmpty()


def test_codes_give_every_id_alone_and_all_together():
    for top in (1, 256, 70_000, 2**32):
        ids = np.random.default_rng(top).integers(0, top, 5_000).astype(np.uint32)
        segment = Segment(encode_segment(ids))
        assert segment.all().tolist() == ids.tolist()
        assert [segment[i] for i in range(0, 5_000, 37)] == ids[::37].tolist()
        with pytest.raises(IndexError):
            segment[5_000]
    assert len(Segment(encode_segment(np.empty(0, np.uint32)))) == 0


def test_stored_codes_read_back_in_order(spark, documents, word_tokenizer, tmp_path):
    shuffled = documents(TEXTS).orderBy("text")
    write_token_codes(shuffled, str(tmp_path / "codes"), word_tokenizer)
    at, expected = 0, _expected(word_tokenizer, TEXTS, 2)
    for row in read_token_codes(spark, str(tmp_path / "codes")).orderBy("doc_id").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (ids, row.start, row.n_tokens) == (expected[row.doc_id], at, len(ids))
        at += len(ids)
    write_token_codes(documents([]), str(tmp_path / "none"), word_tokenizer)
    assert read_token_codes(spark, str(tmp_path / "none")).isEmpty()


def test_single_tokens_are_read_from_their_segments_only(spark, documents, word_tokenizer, tmp_path):
    path = str(tmp_path / "codes")
    write_token_codes(documents(TEXTS).repartition(3), path, word_tokenizer)
    corpus = [token for ids in _expected(word_tokenizer, TEXTS, 2) for token in ids]
    asked = [0, 1, 5, 5, len(corpus) // 2, len(corpus) - 1, len(corpus), -1]
    found = read_tokens(spark, path, asked)
    assert sorted(tuple(r) for r in found.collect()) == [(p, corpus[p]) for p in sorted(set(asked[:6]))]
    one = read_tokens(spark, path, [1])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(part," in one and "segment" in one.split("PushedFilters")[1]
    assert read_tokens(spark, path, []).isEmpty()
