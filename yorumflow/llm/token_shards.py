"""Token ids in wavelet-matrix shards.

Documents are encoded in ascending doc_id order and cut into shards.  A shard is one
compressed Parquet file with one row: the bit-planes of a wavelet matrix over its ids, with
a directory of set bits for each plane, and where each document ends.  From that one file a
token can be read, counted or located without decoding the rest.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yorumflow.llm.corpus import char_class, documents, texts
from yorumflow.llm.shards import ordered_blocks
from yorumflow.session import scratch_path

END_ID = 2
SHARD_BYTES = 16 << 20  # of text
BLOCK = 64  # bytes of a plane between two entries of its directory
KNOWN_WORDS = 600_000  # that a worker remembers


class WaveletMatrix:
    """Bit-planes over a sequence of ids, the highest bit first."""

    def __init__(self, length: int, planes: list[bytes], ranks: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, dtype="<u4") for r in ranks]  # set bits before each block, and in all

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ranks = [], []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
            plane = np.packbits(ones)
            padded = np.zeros(-(-len(plane) // BLOCK) * BLOCK, dtype=np.uint8)
            padded[:len(plane)] = plane
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 8).sum(axis=1)
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Set bits of a plane before position ``end``."""
        block = end // (8 * BLOCK)
        part = np.unpackbits(self.planes[level][block * BLOCK:(block + 1) * BLOCK])
        return int(self.ranks[level][block]) + int(part[:end - block * 8 * BLOCK].sum())

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (7 - (at & 7)) & 1

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ranks[level][-1])

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, at), self._ones(level, at)
            at = self._zeros(level) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, symbol: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``symbol`` before ``end`` lie in the last order."""
        first = 0
        for level in range(len(self.planes)):
            bit = symbol >> (len(self.planes) - 1 - level) & 1
            a, b = self._ones(level, first), self._ones(level, end)
            first, end = (self._zeros(level) + a, self._zeros(level) + b) if bit else (first - a, end - b)
        return first, end

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` occurs before position ``end``."""
        if symbol >> len(self.planes):
            return 0
        first, last = self._range(symbol, end)
        return last - first

    def select(self, symbol: int, number: int) -> int:
        """Position of an occurrence of ``symbol``, the first being number 0."""
        if not 0 <= number < self.rank(symbol, self.length):
            raise IndexError(number)
        at = self._range(symbol, self.length)[0] + number
        for level in reversed(range(len(self.planes))):
            bit = symbol >> (len(self.planes) - 1 - level) & 1
            want = at - self._zeros(level) if bit else at  # this many bits of that kind come before
            before = self.ranks[level].astype(np.int64)
            if not bit:
                before = np.minimum(np.arange(len(before)) * 8 * BLOCK, self.length) - before
            block = int(np.searchsorted(before, want, side="right")) - 1
            part = np.unpackbits(self.planes[level][block * BLOCK:(block + 1) * BLOCK])
            at = block * 8 * BLOCK + int(np.flatnonzero(part == bit)[want - int(before[block])])
        return at

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            zeros = self.length - int(np.count_nonzero(ones))
            before = np.empty_like(ids)
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | ids.dtype.type(1 << bit)
            ids = before
        return ids


class WordEncoder(dict[str, bytes]):
    """Encodes texts with a byte-level BPE tokenizer, and remembers the ids of words.

    Such a tokenizer splits a text by ``PARTS`` and encodes each part on its own, so the model
    sees only parts that are new.  Texts that spell out an added token, such as an end mark, go
    through the whole tokenizer, which gives the token its own id.
    """

    #: How byte-level tokenizers split text before they look at its bytes.
    PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
    ANY_PARTS = regex.compile(PARTS)
    #: The same for texts without characters from U+10000 on, three times as fast.
    NEAR_PARTS = re.compile(re.sub(r"\\p{.}|\\s", lambda kind: char_class(kind[0]), PARTS))
    FAR = re.compile("[\U00010000-\U0010ffff]")

    def __init__(self, definition: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        split = json.loads(definition)["pre_tokenizer"]
        if tokenizer.normalizer is not None or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only byte-level tokenizers that keep text as it is are supported")
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        added = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(added) or r"(?!)")
        # The characters that stand for bytes: visible Latin-1 is itself, the rest follows from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = count(256)
        self.letters = "".join(chr(b if b in visible else next(hidden)) for b in range(256))

    @classmethod
    def kept(cls, definition: str) -> WordEncoder:
        """This process's encoder.  It stays for later tasks, which then know the words already."""
        own = cls.__dict__.get("current")
        if own is None or own[0] != definition:
            own = cls.current = (definition, cls(definition))
        return own[1]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        if self.added.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        parts = self.ANY_PARTS if self.FAR.search(text) else self.NEAR_PARTS
        return b"".join(map(self.__getitem__, parts.findall(text)))

    def __missing__(self, part: str) -> bytes:
        spelled, _ = charmap_decode(part.encode(), "strict", self.letters)
        ids = array("I", [t.id for t in self.tokenize(spelled)]).tobytes()
        if len(self) >= KNOWN_WORDS:  # start again: frequent words are soon back
            self.clear()
        self[part] = ids
        return ids


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode documents in doc_id order and write one file per shard below ``path``.

    A null text counts as empty and gives the end id alone.  Equal ids are ordered by text, and
    rows without doc_id come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    docs = texts(docs)
    shard, shards = ordered_blocks(docs, shard_bytes)
    end = array("I", [end_id]).tobytes()

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, current, ids, lengths, parts = WordEncoder.kept(definition), None, [], [], []

        def finished() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.concatenate(parts))
            return pd.DataFrame({
                "shard": [current], "length": [matrix.length], "doc_ids": [ids[:]], "doc_lengths": [lengths[:]],
                "planes": [[p.tobytes() for p in matrix.planes]], "ranks": [[r.tobytes() for r in matrix.ranks]]})

        for batch in batches:
            for number, doc_id, text in zip(batch["shard"], batch["doc_id"], batch["text"], strict=True):
                if current is not None and number != current:
                    yield finished()
                    ids, lengths, parts = [], [], []
                found = np.frombuffer(encoder.encode(text) + end, dtype=np.uint32)
                current = number
                ids.append(None if pd.isna(doc_id) else doc_id)
                lengths.append(len(found))
                parts.append(found.astype(np.uint16) if found.max() < 1 << 16 else found)
        if parts:
            yield finished()

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.withColumn("shard", shard).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "doc_id", "text").mapInPandas(
        build, shard_schema(kind)).write.partitionBy("shard").option("compression", "zstd").parquet(path)


def shard_schema(kind: str) -> str:
    """The columns of written shards; ``kind`` is the type of doc_id."""
    return f"shard int, length long, doc_ids array<{kind}>, doc_lengths array<long>, planes array<binary>, ranks array<binary>"


def read_token_shards(spark: SparkSession, path: str, kind: str = "long") -> DataFrame:
    """The shards, each with ``first``: how many ids all shards before it hold.  ``kind`` is the type of doc_id."""
    written = spark.read.schema(shard_schema(kind)).parquet(path)
    sizes = written.select("shard", "length")
    firsts = sizes.select("shard", (F.sum("length").over(Window.orderBy("shard")) - F.col("length")).alias("first"))
    return written.join(F.broadcast(firsts), "shard")  # one row per shard


def read_documents(shards: DataFrame, with_ids: bool = True) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and, if asked for, ids of every document."""
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = WaveletMatrix(row.length, row.planes, row.ranks).decode()
                ends = np.cumsum(row.doc_lengths)
                starts = ends - row.doc_lengths
                for at in range(0, len(ends), 5000):
                    bounds = list(zip(starts[at:at + 5000], ends[at:at + 5000], strict=True))
                    out = {"doc_id": row.doc_ids[at:at + 5000], "start": row.first + starts[at:at + 5000],
                           "n_tokens": row.doc_lengths[at:at + 5000],
                           "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in bounds]}
                    if with_ids:
                        out["ids"] = [ids[a:b].astype(np.int32) for a, b in bounds]
                    yield pd.DataFrame(out)

    return shards.mapInPandas(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def token_positions(shards: DataFrame, token: int) -> DataFrame:
    """Global position of every occurrence of a token, looked up without decoding."""

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                matrix = WaveletMatrix(row.length, row.planes, row.ranks)
                found = (row.first + matrix.select(token, i) for i in range(matrix.rank(token, row.length)))
                yield pd.DataFrame({"position": list(found)}, dtype="int64")

    return shards.select("length", "planes", "ranks", "first").mapInPandas(locate, "position long")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ids of each document lie in the written shards, and their checksum."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_documents(read_token_shards(spark, path), with_ids=False)
