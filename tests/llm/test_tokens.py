"""Token ids: equal to the libraries' own encoders, exact round trips, damaged files."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fibreline.llm import pieces, token_records
from fibreline.session import scratch_path

TEXTS = ["", " ", "a", "  a  b \t\n<s> é漢́", "it's ² ½ a_b\x1c'tis\n\n  x ", "x" * 5000, "😀 日本語 ١٢٣", "<0x41> ...!!"]


def _random_texts(count: int) -> list[str]:
    """Made-up strings of characters that tokenizers treat specially."""
    rng = random.Random(1)
    return ["".join(rng.choice("   aeinrst'.,1éß漢\n\t") for _ in range(rng.randint(1, 20))) for _ in range(count)]


def test_pieces_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    model = pieces.PieceModel(pieces.read_model(pieces.default_model()))
    for text in TEXTS + _random_texts(3000):
        assert model.encode(text).tolist() == library.encode(text), text
        assert model.decode(model.encode(text)) == text


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_character_map_equals_the_library(kind):
    written, odd = io.BytesIO(), "ﬁ①ｶﾞe\u0301A\u030aÅ㌔\u200b\x01\u1112\u1161\u11ab▁ ²a\u0323\u0302\t\u3000…"
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(_random_texts(2000)), model_writer=written, model_type=kind, vocab_size=350,
        byte_fallback=True, hard_vocab_limit=False, minloglevel=2,
    )
    library = sentencepiece.SentencePieceProcessor(model_proto=written.getvalue())
    model, rng = pieces.PieceModel(written.getvalue()), random.Random(2)
    made_up = ["".join(rng.choice(odd) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    for text in [*TEXTS, *odd, *made_up]:
        assert model.decode(model.encode(text)) == library.decode(library.encode(text)), text
        assert model.encode(text).tolist() == library.encode(text), text


def test_unigram_path_is_the_cheapest():
    piece = lambda name, score, kind: bytes([10, len(name.encode())]) + name.encode() + b"\x15" + np.float32(score).tobytes() + bytes([24, kind])
    listed = [("<unk>", 0, 2), ("▁", -2, 1), ("a", -3, 1), ("b", -3, 1), ("▁a", -4, 1), ("ab", -3.5, 1)]
    model = b"".join(bytes([10, len(p)]) + p for p in (piece(*x) for x in listed)) + bytes([18, 2, 24, 1])
    found = pieces.PieceModel(model).encode("ab").tolist()
    assert found == [1, 5]  # "▁" + "ab" costs 5.5, "▁a" + "b" costs 7


def test_documents_round_trip(spark):
    rows = [(i, text, "x") for i, text in enumerate([None, *TEXTS, TEXTS[3]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    found = pieces.encode_documents(docs, pieces.read_model(pieces.default_model())).collect()
    assert [r["decoded"] for r in found] == [text or "" for _, text, _ in rows]
    assert [len(r["ids"]) for r in found] == [r["n_tokens"] for r in found]
    assert pieces.encode_documents(docs.limit(0), pieces.read_model(pieces.default_model())).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_word_ids_equal_whole_text_ids(tokenizer):
    encode, library = token_records.TextEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    for text in [*TEXTS, *_random_texts(3000), "one<|endoftext|> two", "<|endoftext|>"]:
        assert np.frombuffer(encode(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_records_come_back_in_order_and_by_index(spark, tokenizer):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)][::-1] + [(None, "null id", "x"), (3, None, "x"), (3, None, "x")]
    path = scratch_path(spark, "test-records")
    token_records.write_records(spark.createDataFrame(rows, "doc_id bigint, text string, start string"), path, tokenizer)
    index = token_records.build_index(spark, path)
    found = sorted(token_records.read_records(spark, path, index).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 0, 1, 2, 3, 3, 3, 4, 5, 6, 7]
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found])[:-1].tolist()
    assert all(r["ids"][-1] == token_records.END_OF_DOCUMENT and len(r["ids"]) == r["n_tokens"] for r in found)
    sums = token_records.read_records(spark, path, index.filter("doc_id = 5"), checksums=True).collect()
    assert [r["ids_crc32"] for r in sums] == [zlib.crc32(np.array(r["ids"], "<u4")) for r in found if r["doc_id"] == 5]


def test_files_come_in_the_order_of_their_numbers(spark):
    totals = [("part-100000-x.txt", 5), ("part-99999-x.txt", 3), ("part-00000-x.txt", 2)]
    starts = token_records.file_starts(spark.createDataFrame(totals, "file string, total bigint"))
    assert {r["file"]: r["first"] for r in starts.collect()} == {"part-00000-x.txt": 0, "part-99999-x.txt": 2, "part-100000-x.txt": 5}


def test_memory_of_words_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(token_records, "_REMEMBERED", 100)
    monkeypatch.setattr(pieces, "_REMEMBERED", 100)
    monkeypatch.setattr(pieces, "_PAIRS", 50)
    encode, model = token_records.TextEncoder(tokenizer), pieces.PieceModel(pieces.read_model(pieces.default_model()))
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choice("漢字日本語") for _ in range(rng.choice([5, 90])))  # no spaces
        encode(text)
        model.encode(text)
    assert len(encode._known) + len(encode._older) <= 100
    assert len(model._paths) + len(model._older) <= 100 and len(model._apart) < 200
    assert max(map(len, [*encode._known, *model._paths])) <= 64


def test_damaged_record_is_refused():
    record = bytearray(token_records.frame(1, b"\x01\x00", 2))
    assert token_records.unframe(memoryview(record), 0)[1].tolist() == [1]
    record[-6] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(memoryview(record), 0)


def test_no_documents(spark, tokenizer):
    path = scratch_path(spark, "test-no-records")
    token_records.write_records(spark.createDataFrame([], "doc_id bigint, text string"), path, tokenizer)
    assert token_records.read_records(spark, path, token_records.build_index(spark, path)).count() == 0
