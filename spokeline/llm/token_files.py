"""Write documents as token ids in binary shards, with constant-time access by document id.

A row of the written Parquet files is one shard:

- ``ids``: the token ids of its documents, end to end, as little-endian
  unsigned integers of ``width`` bytes, in ascending document order;
- ``offsets``: where each document starts in ``ids``, and the end of the last;
- ``keys``: the document ids, ``copies``: 0, 1, ... for rows that repeat an id;
- ``seeds``, ``places``, ``prints``: a minimal perfect hash from a key to a
  slot, the document in that slot, and 32 bits to tell keys that are absent.

Spark's committer writes the files, so a failed or repeated task leaves no part
of a shard behind, and any store that Spark writes to will do.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spokeline.config import new_work_dir
from spokeline.llm import perfect_hash
from spokeline.llm.hashing import U64, mix
from spokeline.llm.repeats import LAST, keyed
from spokeline.sources.tables import read_table

END_ID = 0
SHARD_IDS = 2_000_000
MEMO = 500_000  # encoded pieces of text that a worker keeps at a time
LONG = 100  # characters; longer pieces rarely recur and aren't kept
ARRAYS = {"offsets": np.int64, "keys": np.int64, "copies": np.int32, "seeds": np.int32, "places": np.int32, "prints": np.uint32}
SHARD = "shard long, n_ids long, width int, ids binary, " + ", ".join(f"{n} binary" for n in ARRAYS)

_encoders: dict[str, Callable] = {}

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@cache
def piece_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Patterns for the pieces that byte-level BPE encodes one by one, and for characters of no certain kind.

    Letters, digits and other characters are told apart as far as their kind
    has stayed the same since Unicode 3.2, so that it doesn't depend on a
    library's version. Where another character follows, the rest of the word
    is one piece, for the tokenizer to split.
    """
    kinds: dict[str, list[str]] = {"L": [], "N": [], "": []}
    for char in map(chr, range(1 << 16)):
        kind = unicodedata.category(char)
        if kind == unicodedata.ucd_3_2_0.category(char) and kind not in ("Cn", "Cs") and not re.match(f"[{SPACE}]", char):
            kinds[kind[0] if kind[0] in "LN" else ""].append(re.escape(char))
    letters, digits, others = map("".join, kinds.values())
    unsure = f"[^{SPACE}{letters}{digits}{others}]"
    return re.compile(f"'(?:[stmd]|re|ve|ll)|(?: ?[{letters}]++| ?[{digits}]++| ?[{others}]++)(?!{unsure})"
                      f"| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"), re.compile(unsure)


def byte_characters() -> str:
    """The 256 characters that stand for the bytes in a byte-level vocabulary: the byte's own, where it has a visible one."""
    alphabet = set(ByteLevel.alphabet())
    others = iter(sorted(c for c in alphabet if ord(c) > 255))
    return "".join(chr(b) if chr(b) in alphabet else next(others) for b in range(256))


def splits_into_pieces(definition: dict) -> bool:
    """Whether a text's ids are those of its pieces: byte-level BPE with its own pattern."""
    before = definition.get("pre_tokenizer") or {}
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not definition.get("normalizer") and not definition.get("truncation") and not definition.get("padding"))


class PieceIds(dict):
    """The packed ids of each piece of text, encoded when it is first asked for and kept unless it is long."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.kind = tokenizer, tokenizer.model, np.dtype(id_type(tokenizer)).char
        self.characters, self.unsure = byte_characters(), piece_patterns()[1]

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() or not self.unsure.search(piece):
            ids = [t.id for t in self.model.tokenize(charmap_decode(piece.encode(), "strict", self.characters)[0])]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        packed = array(self.kind, ids).tobytes()
        if len(piece) <= LONG:
            if len(self) >= MEMO:
                self.clear()
            self[piece] = packed
        return packed


def encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their packed ids; pieces that recur are encoded once per worker."""
    if definition in _encoders:
        return _encoders[definition]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task of its own
    tokenizer = Tokenizer.from_str(definition)
    kind, settings = id_type(tokenizer), json.loads(definition)
    special = [token["content"] for token in settings.get("added_tokens") or ()]

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, kind).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(texts: list[str]) -> list[bytes]:
        return [encode([text])[0] if any(token in text for token in special) else b"".join(map(memo.__getitem__, split(text)))
                for text in texts]

    _encoders.clear()
    if splits_into_pieces(settings):
        memo, split = PieceIds(tokenizer), piece_patterns()[0].findall
        _encoders[definition] = encode_pieces
    else:
        _encoders[definition] = encode
    return _encoders[definition]


def id_type(tokenizer: Tokenizer) -> type:
    return np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32


def hash_keys(keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return mix(mix(keys.astype(np.int64).view(U64)) + copies.astype(U64))


def make_shard(number: int, ids: list[bytes], keys: list[int], copies: list[int], width: int) -> pa.RecordBatch:
    hashed = hash_keys(np.array(keys), np.array(copies))
    seeds = perfect_hash.build(hashed)
    slots = perfect_hash.find(hashed, seeds, len(keys))
    places, prints = np.zeros(len(keys), np.int32), np.zeros(len(keys), np.uint32)
    places[slots], prints[slots] = np.arange(len(keys)), hashed >> U64(32)
    parts = {"offsets": np.cumsum([0, *(len(i) // width for i in ids)]), "keys": keys, "copies": copies,
             "seeds": seeds, "places": places, "prints": prints}
    columns = {"shard": pa.array([number]), "n_ids": pa.array([sum(map(len, ids)) // width]),
               "width": pa.array([width], pa.int32()), "ids": pa.array([b"".join(ids)], pa.binary())}
    return pa.RecordBatch.from_pydict(columns | {
        n: pa.array([np.asarray(parts[n], kind).tobytes()], pa.binary()) for n, kind in ARRAYS.items()})


def find_document(shard: dict, key: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """The place of each document in a shard (a row, with its arrays unpacked), or -1 if it isn't there."""
    hashed = hash_keys(key, copy)
    if not len(shard["keys"]):
        return np.full(len(key), -1)
    slot = perfect_hash.find(hashed, shard["seeds"], len(shard["keys"]))
    return np.where(shard["prints"][slot] == (hashed >> U64(32)).astype(np.uint32), shard["places"][slot], -1)


def unpack(row: dict) -> dict:
    """A shard's row with arrays in place of bytes."""
    kind = np.uint16 if row["width"] == 2 else np.uint32
    return row | {n: np.frombuffer(row[n], t) for n, t in (ARRAYS | {"ids": kind}).items()}


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, end it with ``end_id``, and write the shards to ``path``.

    Documents stand in ascending id order, those with a null id last; rows
    that repeat an id are ordered by a checksum of their text and numbered as
    copies. Null and empty texts have the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = np.dtype(id_type(Tokenizer.from_str(definition))).itemsize
    end = end_id.to_bytes(width, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, number = encoder(definition), TaskContext.get().partitionId() << 32
        ids, keys, copies, size = [], [], [], 0
        last, copy = None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for key, packed in zip(part.column("doc").to_pylist(), pack(part.column("text").to_pylist())):
                    copy = copy + 1 if key == last else 0
                    last = key
                    ids.append(packed + end)
                    keys.append(key)
                    copies.append(copy)
                    size += len(ids[-1]) // width
                    if size >= SHARD_IDS:
                        yield make_shard(number, ids, keys, copies, width)
                        ids, keys, copies, size, number = [], [], [], 0, number + 1
        if ids:
            yield make_shard(number, ids, keys, copies, width)

    (keyed(documents, id_column, text_column).select("doc", "version", "text")
     .repartitionByRange("doc").sortWithinPartitions("doc", "version").mapInArrow(encode, SHARD)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document from the files, found by its key: doc_id, copy, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is that
    of the ids as little-endian unsigned 32-bit integers.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in map(unpack, batch.to_pylist()):
                place = find_document(shard, shard["keys"], shard["copies"])
                begins, ends = shard["offsets"][place], shard["offsets"][place + 1]
                sums = [zlib.crc32(shard["ids"][a:b].astype("<u4").tobytes()) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(len(place), shard["shard"]), "doc_id": shard["keys"], "copy": shard["copies"],
                    "begins": begins, "n_tokens": ends - begins, "ids_crc32": np.array(sums, np.int64)})

    shards = spark.read.schema(SHARD).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row per shard
    starts = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    rows = shards.mapInArrow(look_up, "shard long, doc_id long, copy int, begins long, n_tokens long, ids_crc32 long")
    return rows.join(starts, "shard").select(
        F.when(F.col("doc_id") != LAST, F.col("doc_id")).alias("doc_id"), "copy", (F.col("before") + F.col("begins")).alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_report(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the files written for all documents."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file or default_tokenizer())
    return read_token_files(spark, path).drop("copy")
