"""Token shards stored as wavelet matrices.

A wavelet matrix keeps a sequence as one bit-plane for each bit of its
values, most significant first; after each plane the values are regrouped
stably, zeros before ones. Counts of ones every ``BLOCK`` bits let single
tokens be read, counted and located without decoding the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.pretokens import encode_texts
from lodgeflow.llm.textbytes import pieces

BITS = 16
BLOCK = 512
#: A shard is closed once it holds so many tokens.
SHARD_TOKENS = 1 << 22
SHARD_SCHEMA = "part int, number int, n_tokens long, doc_ids binary, lengths binary, zeros binary, planes binary, ones binary"


class WaveletMatrix:
    """Rank, select and access over a sequence of 16-bit token ids."""

    def __init__(self, n: int, zeros: np.ndarray, planes: np.ndarray, ones: np.ndarray):
        self.n, self.zeros, self.planes, self.ones = n, zeros, planes, ones

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        n = len(tokens)
        width = -(-n // BLOCK) * (BLOCK // 8)
        zeros, planes, ones = np.zeros(BITS, np.int64), np.zeros((BITS, width), np.uint8), np.zeros((BITS, width * 8 // BLOCK + 1), np.int64)
        for level in range(BITS):
            bits = (tokens & (1 << (BITS - 1 - level))) != 0
            packed = np.packbits(bits)
            planes[level, : len(packed)] = packed
            np.cumsum(np.bitwise_count(planes[level]).reshape(-1, BLOCK // 8).sum(1), out=ones[level, 1:])
            low = tokens.compress(~bits)
            zeros[level] = len(low)
            tokens = np.concatenate((low, tokens.compress(bits)))
        return cls(n, zeros, planes, ones)

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint16)
        for level in range(BITS - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~bits)] = out[: self.zeros[level]]
            above[np.flatnonzero(bits)] = out[self.zeros[level] :] | np.uint16(1 << (BITS - 1 - level))
            out = above
        return out

    def _ones_before(self, level: int, i: int) -> int:
        block, rest = divmod(i, BLOCK)
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8 : (i + 7) // 8], count=rest)
        return int(self.ones[level, block]) + int(bits.sum())

    def access(self, i: int) -> int:
        """The token at position i."""
        token = 0
        for level in range(BITS):
            bit = int(self.planes[level, i >> 3]) >> (7 - (i & 7)) & 1
            ones = self._ones_before(level, i)
            token = token << 1 | bit
            i = int(self.zeros[level]) + ones if bit else i - ones
        return token

    def _span(self, token: int, end: int) -> tuple[int, int]:
        begin = 0
        for level in range(BITS):
            ones = self._ones_before(level, begin), self._ones_before(level, end)
            if token >> (BITS - 1 - level) & 1:
                begin, end = int(self.zeros[level]) + ones[0], int(self.zeros[level]) + ones[1]
            else:
                begin, end = begin - ones[0], end - ones[1]
        return begin, end

    def rank(self, token: int, end: int) -> int:
        """How often the token occurs before position ``end``."""
        begin, stop = self._span(token, end)
        return stop - begin

    def select(self, token: int, k: int) -> int:
        """Position of the token's k-th occurrence, from 0; IndexError beyond the last."""
        begin, stop = self._span(token, self.n)
        if not 0 <= k < stop - begin:
            raise IndexError(k)
        i = begin + k
        for level in range(BITS - 1, -1, -1):
            bit = token >> (BITS - 1 - level) & 1
            i = self._find(level, i - int(self.zeros[level]) if bit else i, bit)
        return i

    def _find(self, level: int, k: int, bit: int) -> int:
        """Position of the plane's k-th one (or zero)."""
        upto = self.ones[level] if bit else np.arange(self.ones.shape[1]) * BLOCK - self.ones[level]
        block = int(np.searchsorted(upto, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(upto[block])])


def _shard(number: int, tokens: list[np.ndarray], ids: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.concatenate(tokens))
    cells = [TaskContext.get().partitionId(), number, matrix.n, np.concatenate(ids).tobytes(), np.concatenate(lengths).tobytes(),
             matrix.zeros.tobytes(), matrix.planes.tobytes(), matrix.ones.tobytes()]
    kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(cells, kinds)], names=[x.split()[0] for x in SHARD_SCHEMA.split(", ")])


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    tokens, ids, lengths, number, held = [], [], [], 0, 0
    for batch in pieces(batches):
        found, sizes = encode_texts(batch.column("text"), tokenizer)
        tokens.append(np.insert(found, np.cumsum(sizes), end))
        ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64))
        lengths.append(sizes + 1)
        held += len(tokens[-1])
        if held >= SHARD_TOKENS:
            yield _shard(number, tokens, ids, lengths)
            tokens, ids, lengths, number, held = [], [], [], number + 1, 0
    if held:
        yield _shard(number, tokens, ids, lengths)


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end: int) -> None:
    """Encode every text, append the id ``end``, and write the shards as Parquet below ``folder``.

    Documents follow one another by doc_id (equal ids by text hash) through
    the shards in order of (part, number). A NULL text is empty and so gives
    the end id alone; rows without a doc_id are rejected. ``tokenizer`` is the
    file of a byte-level BPE tokenizer with at most 65,536 ids, at a path that
    every executor can open.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.raise_error(F.lit("a document has no doc_id"))).alias("doc_id"), "text")
    tie = F.xxhash64("text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(parts, "doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(partial(_encode, tokenizer=tokenizer, end=end), SHARD_SCHEMA).write.parquet(folder)


def matrix_of(row) -> WaveletMatrix:
    """The matrix that a row of a shard table holds."""
    planes = np.frombuffer(row["planes"], np.uint8).reshape(BITS, -1)
    return WaveletMatrix(row["n_tokens"], np.frombuffer(row["zeros"], np.int64), planes, np.frombuffer(row["ones"], np.int64).reshape(BITS, -1))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            tokens = matrix_of(row).decode().astype("<u4")
            lengths = np.frombuffer(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(tokens[e - n : e]) for n, e in zip(lengths.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["doc_ids"], np.int64)), pa.array(ends - lengths + row["base"]), pa.array(lengths), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def shard_documents(shards: DataFrame) -> DataFrame:
    """Decode every shard: doc_id, start (ids before the document in the whole collection), n_tokens, ids_crc32."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return shards.join(bases, ["part", "number"]).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
