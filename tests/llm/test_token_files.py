"""Token files against direct encoding, and the perfect hash on its own."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spokeline.config import new_work_dir
from spokeline.llm import perfect_hash, token_files
from spokeline.llm.hashing import mix
from tests.llm.samples import documents, odd_texts


def test_round_trip(spark):
    # Made-up texts with white space of every kind and a string that looks like a special token.
    texts = [*odd_texts(6), (80, " two  spaces \n and\ttabs "), (81, "<|endoftext|> is text"), (86, "a<|endoftext|>b c"), (87, "x!?\n\n\ny it's I'LL Ünï_9% \n"), (82, "  x  y"),
             (83, " "), (84, "don't  we'll\n\n 12 345"), (85, "a \x1c b")]
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    path = new_work_dir(spark, "token-test")
    token_files.write_token_files(documents(spark, texts), path, token_files.default_tokenizer())
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    ordered = sorted(((2**63 - 1 if i is None else i, zlib.crc32((t or "").encode()), t or "") for i, t in texts))
    start = 0
    assert tokenizer.encode("<|endoftext|> is text", add_special_tokens=False).ids == [50256, 318, 2420]
    assert len(got) == len(texts)
    for row, (doc, _, text) in zip(got, ordered):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (2**63 - 1 if row.doc_id is None else row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pieces_of_text_have_the_ids_of_the_whole():
    # Made-up texts with every character, next to letters, digits, signs, white space and itself.
    definition = open(token_files.default_tokenizer(), encoding="utf-8").read()
    tokenizer, encode = Tokenizer.from_str(definition), token_files.encoder(definition)
    around = "a{0}b {0}7{0}{0} .{0}, {0} {0}'s\n{0}  {0}é"
    chars = [chr(c) for c in (*range(0xD800), *range(0xE000, 1 << 16), *range(0x1F300, 0x1FB00), *range(0x10000, 0x110000, 997))]
    texts = ["".join(map(around.format, chars[i:i + 20])) for i in range(0, len(chars), 20)]
    whole = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, np.uint16).tolist() for ids in encode(texts)] == [e.ids for e in whole]


def test_every_byte_has_its_character():
    characters, split = token_files.byte_characters(), ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    assert len(set(characters)) == 256
    for char in map(chr, (*range(0xD800), *range(0x10000, 0x110000, 4096))):
        assert "".join(characters[byte] for byte in char.encode()) == split(char)[0][0]


def test_distinct_words_are_encoded_once_whatever_follows_them(monkeypatch):
    encode = token_files.encoder(open(token_files.default_tokenizer(), encoding="utf-8").read())
    asked = []
    missing = token_files.PieceIds.__missing__
    monkeypatch.setattr(token_files.PieceIds, "__missing__", lambda self, piece: asked.append(piece) or missing(self, piece))
    encode(["so qwertzuiop, qwertzuiop. (qwertzuiop) qwertzuiop; qwertzuiop!\nQwertzuiop"])
    assert asked.count(" qwertzuiop") == 1 and sum("qwertzuiop" in piece for piece in asked) == 2


def test_a_worker_keeps_few_and_short_pieces(monkeypatch):
    monkeypatch.setattr(token_files, "MEMO", 3)
    kept = token_files.PieceIds(Tokenizer.from_file(token_files.default_tokenizer()))
    for piece in (" one", " two", "x" * 5000, " three", " four", " five"):
        assert len(kept[piece]) and len(kept) <= 3
        assert (piece in kept) == (len(piece) < 100)


def test_perfect_hash_fills_every_slot():
    for n in (1, 2, 3, 50, 5000):
        keys = mix(np.arange(1, n + 1, dtype=np.uint64))
        assert sorted(perfect_hash.find(keys, perfect_hash.build(keys), n)) == list(range(n))


def test_perfect_hash_places_buckets_together(monkeypatch):
    rounds, slots_of = [], perfect_hash.slots_of
    monkeypatch.setattr(perfect_hash, "slots_of", lambda *args: rounds.append(1) or slots_of(*args))
    perfect_hash.build(mix(np.arange(1, 20_001, dtype=np.uint64)))
    assert len(rounds) < 2000  # there are 5001 buckets


def test_absent_documents_are_told_apart():
    shard = token_files.unpack(token_files.make_shard(0, [b"\0\0"] * 50, list(range(50)), [0] * 50, 2).to_pylist()[0])
    assert (token_files.find_document(shard, np.arange(50), np.zeros(50)) == np.arange(50)).all()
    assert (token_files.find_document(shard, np.arange(1000, 2000), np.zeros(1000)) == -1).all()


def test_empty_table(spark):
    path = new_work_dir(spark, "token-test")
    token_files.write_token_files(documents(spark, []), path, token_files.default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0
