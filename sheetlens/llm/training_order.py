"""Token shards in training order: fixed-length sequences in a keyed permutation.

The texts' tokens, each text followed by an end token, form one long stream that is
cut into sequences of equal length. A keyed Feistel network permutes the sequence
numbers: sequence k goes to slot ``permuted(k)``, and the same key always gives the
same order. Shard files hold consecutive slots, every sequence taking the same
number of bytes, so a training run reads them from front to back and resumes at
slot s by seeking to ``s % per_shard * stride``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.columns import col
from sheetlens.llm.bpe import encoder, load_vocabulary, read_definition
from sheetlens.llm.frames import slices
from sheetlens.llm.pair_merging import ragged
from sheetlens.llm.shingles import mix
from sheetlens.session import materialize
from sheetlens.sources.files import filesystem

SEQUENCE_TOKENS = 2048
SEQUENCES_PER_SHARD = 4096
_ROUNDS = 4
# Texts are encoded and packed in blocks of about this size.
BLOCK_BYTES = 1 << 21
# Compression levels; more effort gains little on a single sequence.
BLOCK_LEVEL, SEQUENCE_LEVEL = 6, 3


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``n`` - 1.

    The network permutes the numbers of an even count of bits; a result of ``n`` or
    more is sent through again until it falls below (cycle-walking).
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)))
    result = np.asarray(numbers, np.uint64).copy()
    walking = np.ones(len(result), bool)
    while walking.any():
        left, right = result[walking] >> half, result[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        result[walking] = left << half | right
        walking = result >= n
    return result.astype(np.int64)


@dataclass(frozen=True)
class TokenShards:
    """Where the shards lie and how to read them.

    ``index`` has a row for every part of a document in a sequence: ``slot``,
    ``position`` (first token in the sequence), ``doc_id``, ``doc_position`` (first
    token in the document), ``n_tokens`` and ``shard``.
    """

    path: str
    sequences: int
    sequence_tokens: int
    sequences_per_shard: int
    token_type: str
    index: DataFrame

    def read(self, first_slot: int, count: int) -> np.ndarray:
        """``count`` sequences from ``first_slot`` on, as a matrix of token ids."""
        files, base = filesystem(self.path)
        kind = np.dtype(self.token_type)
        stride, rows = self.sequence_tokens * kind.itemsize, []
        slot, end = first_slot, min(first_slot + count, self.sequences)
        while slot < end:
            shard, place = divmod(slot, self.sequences_per_shard)
            take = min(end - slot, self.sequences_per_shard - place)
            with files.open_input_file(f"{base}/{shard_name(shard)}") as file:
                file.seek(place * stride)
                rows.append(np.frombuffer(file.read(take * stride), kind).reshape(take, self.sequence_tokens))
            slot += take
        return np.concatenate(rows) if rows else np.empty((0, self.sequence_tokens), kind)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _unpacked(data: bytes, n: int, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * kind.itemsize, codec="zstd"), kind)


def _encoded(definition, end_token: int, kind: np.dtype):
    """Blocks of the stream: the tokens of several texts, packed together, and each text's id and size."""

    def encode(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        to_ids, codec = encoder(definition.value), pa.Codec("zstd", BLOCK_LEVEL)
        for batch in (some for whole in arriving for some in slices(whole, 1, BLOCK_BYTES)):
            tokens, counts = to_ids.encode_all(batch.column(1).to_pylist(), BLOCK_BYTES)
            tokens = np.insert(tokens, np.cumsum(counts), end_token).astype(kind)  # each text is followed by an end token
            ends = pa.array([0, len(counts)], pa.int32())
            columns = [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(tokens)], pa.int64())]
            columns += [pa.ListArray.from_arrays(ends, column) for column in (batch.column(0), pa.array(counts + 1, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([codec.compress(tokens.tobytes(), asbytes=True)], pa.binary())], ["part", "start", "n_tokens", "doc_ids", "sizes", "tokens"])
            start += len(tokens)

    return encode


def _pieces(starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut stretches of the stream where sequences end: each piece's stretch, its start in the stream and its size."""
    first, last = starts // length, (starts + sizes - 1) // length
    counts = last - first + 1
    of = np.repeat(np.arange(len(starts)), counts)
    number = ragged(first, counts)
    begin = np.maximum(starts[of], number * length)
    return of, begin, np.minimum((starts + sizes)[of], (number + 1) * length) - begin


def _cut(length: int, sequences: int, key: int, kind: np.dtype):
    """The parts of each block that lie in one sequence each, with the sequence's slot."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", SEQUENCE_LEVEL)
        for start, n, data in (row for batch in batches for row in zip(*batch.columns, strict=True)):
            start, tokens = start.as_py(), _unpacked(data.as_buffer(), n.as_py(), kind)
            _, begins, sizes = _pieces(np.array([start]), np.array([len(tokens)]), length)
            packed = [codec.compress(tokens[a : a + size].tobytes(), asbytes=True) for a, size in zip((begins - start).tolist(), sizes.tolist(), strict=True)]
            columns = [permuted(begins // length, sequences, key), begins % length, sizes]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(packed, pa.binary())], ["slot", "position", "n_tokens", "tokens"])

    return parts


def _located(length: int, per_shard: int, sequences: int, key: int):
    """Where the parts of each text lie."""

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, ids, sizes in (row for batch in batches for row in zip(*batch.columns, strict=True)):
            sizes = sizes.values.to_numpy()
            starts = start.as_py() + np.cumsum(sizes) - sizes
            of, begins, held = _pieces(starts, sizes, length)
            slots = permuted(begins // length, sequences, key)
            columns = [slots, begins % length, ids.values.take(pa.array(of)), begins - starts[of], held, slots // per_shard]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "position", "doc_id", "doc_position", "n_tokens", "shard"])

    return located


def _write(path: str, length: int, per_shard: int, end_token: int, kind: np.dtype):
    """Write the shards of a partition sorted by slot, one sequence in memory at a time.

    A shard is written under the attempt's own name and then renamed, so a task
    that is run again leaves the same file.
    """

    def written(batches: Iterator) -> Iterator:
        files, base = filesystem(path)
        attempt = TaskContext.get().taskAttemptId()
        shard, slot, out = None, None, None
        sequence = np.full(length, end_token, kind)

        def close_sequence():
            if out is not None:
                out.write(sequence.tobytes())
                sequence[:] = end_token

        def close_shard():
            if out is not None:
                out.close()
                files.move(f"{base}/.{shard_name(shard)}.{attempt}", f"{base}/{shard_name(shard)}")

        for batch in batches:
            rows = (batch.column(n).to_pylist() for n in ("slot", "position", "n_tokens", "tokens"))
            for new_slot, position, n, data in zip(*rows, strict=True):
                if new_slot != slot:
                    close_sequence()
                    slot = new_slot
                    if slot // per_shard != shard:
                        close_shard()
                        shard = slot // per_shard
                        out = files.open_output_stream(f"{base}/.{shard_name(shard)}.{attempt}")
                sequence[position : position + n] = _unpacked(data, n, kind)
            yield batch.select(["slot"])
        close_sequence()
        close_shard()

    return written


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    key: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
) -> TokenShards:
    """Encode ``docs`` and write them as token shards into the new folder ``path``.

    Token ids take two bytes when the vocabulary allows, else four. The last
    sequence is filled up with end tokens. A null or empty text gives its end token
    only, and a row may lack an id. Repeated rows are written as often as they
    occur. An empty table gives an empty folder. Other columns are ignored.
    """
    spark = docs.sparkSession
    raw = read_definition(spark, vocabulary_path)
    vocabulary = load_vocabulary(raw)
    end_token = max(vocabulary.added.values())
    kind = np.dtype("<u2" if max(vocabulary.bytes_of) < 1 << 16 else "<u4")
    files, base = filesystem(path)
    if files.get_file_info(base).type.name != "NotFound":
        raise ValueError(f"output path {path!r} already exists")
    files.create_dir(base, recursive=True)

    encode = _encoded(spark.sparkContext.broadcast(raw), end_token, kind)
    texts = docs.select(col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text"))
    block = "part int, start long, n_tokens long, doc_ids array<long>, sizes array<long>, tokens binary"
    encoded = materialize(texts.mapInArrow(encode, block), "tokens")
    # One row per task of the encoding: the tokens before its first one.
    sizes = sorted(encoded.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    sequences = -(-before[-1] // sequence_tokens)
    offsets = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before, strict=False)], "part int, before long")
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("start"))

    cut = _cut(sequence_tokens, sequences, key, kind)
    parts = placed.select("start", "n_tokens", "tokens").mapInArrow(cut, "slot long, position long, n_tokens long, tokens binary")
    shards = max(1, -(-sequences // sequences_per_shard))
    write = _write(path, sequence_tokens, sequences_per_shard, end_token, kind)
    by_shard = parts.repartitionById(shards, F.floor(F.col("slot") / sequences_per_shard).cast("int"))
    by_shard.sortWithinPartitions("slot", "position").mapInArrow(write, "slot long").count()
    # The index needs the texts' sizes only, so it is read off the blocks without their tokens.
    located = _located(sequence_tokens, sequences_per_shard, sequences, key)
    fields = "slot long, position long, doc_id long, doc_position long, n_tokens long, shard long"
    index = placed.select("start", "doc_ids", "sizes").mapInArrow(located, fields)
    return TokenShards(path, sequences, sequence_tokens, sequences_per_shard, kind.str, index)
