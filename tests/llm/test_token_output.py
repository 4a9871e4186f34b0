import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from affectlake.llm.entropy_coding import DamagedBlock, decode_block, encode_block, shared_frequencies
from affectlake.llm.piece_matching import encode_documents, encode_pieces, model_path
from affectlake.llm.token_files import read_token_files, write_token_files


def odd_texts():
    rng = random.Random(6)
    parts = ["the", "The", " ", "  ", "   ", "\n", "\t", "it's", "a|b", "|", "é", "é", "́", "Σας", "日本", "▁", " ",
             "3.14159", "<s>", "<|endoftext|>", "</w>", "!!", "👩‍👩‍👧", "\x00", "\x7f", "internationalisation", "ing", " und", "ß", "İ", "'S"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(rng.randrange(40))) for _ in range(400)]
    return [*texts, "", None, " ", "x" * 3000, "ab" * 700 + "the" * 300, "wordword " * 2000, " lead", "trail "]


def test_piece_ids_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    texts, library = odd_texts(), SentencePieceProcessor(model_file=model_path())
    got = [ids[a:b].tolist() for _, ids, place in encode_pieces(pa.array(texts), model_path())
           for a, b in zip(place, place[1:], strict=False)]
    for text, ids in zip(texts, got, strict=True):
        assert ids == library.encode(text or ""), repr(text)[:200]


def test_encoded_documents_decode_to_their_texts(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    got = {r.doc_id: r for r in encode_documents(docs, model_path()).collect()}
    assert len(got) == len(texts) and all(r.restored for r in got.values())
    assert all(r.n_pieces == len(r.pieces) and r.ids_crc32 == crc32(np.array(r.pieces, "<u4").tobytes()) for r in got.values())
    assert encode_documents(docs.limit(0), model_path()).count() == 0


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(3 * i, t) for i, t in enumerate(odd_texts())] + [(None, "null id"), (6, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    write_token_files(docs, f"{tmp_path}/files", path, end_id=1, vocabulary=49408)
    got = sorted(read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.id for r in got] == [None, *sorted(i for i, _ in rows if i is not None)]
    texts, at = dict(rows[:-2]), 0
    for r in got:
        if r.id not in (None, 6):
            assert r.tokens == [*tokenizer.encode(texts[r.id] or "", add_special_tokens=False).ids, 1], repr(texts[r.id])[:200]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.tokens), crc32(np.array(r.tokens, "<u4").tobytes()))
        at += r.n_tokens
    write_token_files(docs.limit(0), f"{tmp_path}/none", path, end_id=1, vocabulary=49408)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_marker_texts_become_their_own_tokens(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: documents that quote the tokenizer's markers.
    texts = ["a <|endoftext|> b", "x<|startoftext|>y|z <|endoftext|><|startoftext|>", "<|ENDOFTEXT|> <|endoftext", "after"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    write_token_files(docs, f"{tmp_path}/files", path, end_id=1, vocabulary=49408)
    got = {r.id: r for r in read_token_files(spark, f"{tmp_path}/files").collect()}
    assert got[0].tokens == [320, 49407, 321, 1]
    plain = [[*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert [got[i].tokens for i in range(4)] == plain
    assert got[3].start == sum(map(len, plain[:3]))


def test_blocks_restore_their_tokens_and_notice_damage():
    rng = np.random.default_rng(1)
    for n in (0, 1, 17, 8192, 8193, 300_001):
        tokens = rng.zipf(1.3, n) % 5000
        freq = shared_frequencies(np.bincount(tokens, minlength=5000))
        block = encode_block(tokens, freq)
        assert (decode_block(block, freq) == tokens).all()
    damaged = bytearray(block)
    damaged[len(block) // 2] ^= 1
    with pytest.raises(DamagedBlock):
        decode_block(bytes(damaged), freq)
    assert len(block) < 300_001 * 1.6
