"""Byte-level BPE: encoding texts to token ids and ids back to text.

The vocabulary is a ``tokenizers`` JSON file, whose path is a parameter. Texts are
cut into pieces by the vocabulary's pattern, and each piece is encoded by a
transducer that reads bytes and emits a token as soon as no later byte can change
it. How many bytes must follow a token for that is a constant of the merge list
(:func:`sufficient_lookahead`), so a piece of any length needs a buffer of fixed
size. Decoding feeds the tokens' bytes to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlens.functions.columns import col
from sheetlens.functions.memory import release_memory
from sheetlens.llm.frames import slices
from sheetlens.llm.pair_merging import SEGMENT_CHARACTERS, PairTable, TokenCache, TokenLists, batches, ragged

# Cuts a text into contractions, words, numbers, other signs and white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

def _letters_of_bytes() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(shifted)}


def sufficient_lookahead(merges: list[tuple[int, int]], merged: list[int], lengths: dict[int, int]) -> int:
    """Bytes after a token that settle it, whatever follows them.

    A text and a longer one that starts with it are merged alike up to some
    boundary, at first the end of the shorter one. A merge (a, b) moves that
    boundary left only where ``a`` ends at it and ``b`` starts at it in one of the
    texts, and then by the length of ``a``. The next such merge comes later in the
    list and its right part starts with that ``a``. So the longest chain of such
    merges bounds the distance; it is found from the last merge to the first.
    """
    starts = {}  # a merged token's left part
    for (a, _), token in zip(merges, merged, strict=True):
        starts[token] = a
    farthest: dict[int, int] = {}  # longest chain whose next right part starts with the token
    longest = 0
    for a, b in reversed(merges):
        reach = lengths[a] + farthest.get(a, 0)
        longest = max(longest, reach)
        start: int | None = b
        while start is not None:
            farthest[start] = max(farthest.get(start, 0), reach)
            start = starts.get(start)
    return longest


class Vocabulary:
    """A byte-level BPE vocabulary with its merge list."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = not spec["normalizer"] and split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if model["type"] != "BPE" or not plain or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("only byte-level BPE without a normalizer is supported")
        byte_of = _letters_of_bytes()
        ids = model["vocab"]
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.byte_ids = [0] * 256
        for letter, b in byte_of.items():
            self.byte_ids[b] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = [(ids[a], ids[b]) for a, b in pairs]
        self.merged = [ids[a + b] for a, b in pairs]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        left, right = np.array(merges, np.int64).reshape(-1, 2).T
        self.pairs = PairTable(left, right, np.arange(len(merges)), self.merged, self.byte_ids)
        lengths = {i: len(b) for i, b in self.bytes_of.items()}
        self.lookahead = sufficient_lookahead(merges, self.merged, lengths)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.bytes_of |= {i: content.encode() for content, i in self.added.items()}

    def merge(self, data: bytes) -> list[int]:
        """The tokens of a whole short byte string: lowest-ranked merges first."""
        tokens = [self.byte_ids[b] for b in data]
        rank_of, unmerged = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, unmerged) for pair in zip(tokens, tokens[1:], strict=False)]
        while ranks and (rank := min(ranks)) < unmerged:
            i = ranks.index(rank)
            tokens[i : i + 2] = [self.merged[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), unmerged)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), unmerged)
        return tokens

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Emit the tokens of one piece that arrives in chunks, each once it is settled."""
        held = b""
        for chunk in chunks:
            held += chunk
            if len(held) <= 2 * self.lookahead:
                continue
            settled = 0
            for token in self.merge(held):
                end = settled + len(self.bytes_of[token])
                if end > len(held) - self.lookahead:
                    break
                settled = end
                yield token
            held = held[settled:]
        yield from self.merge(held)


@lru_cache(maxsize=4)
def load_vocabulary(definition: bytes) -> Vocabulary:
    return Vocabulary(definition)


class Encoder:
    """Token ids of texts.

    A space after a sign that is no white space always starts a piece, so a text
    without other spaces is cut there, and the tokens of its words are remembered.
    """

    def __init__(self, vocabulary: Vocabulary):
        import regex

        self.vocabulary = vocabulary
        self.pieces = regex.compile(PIECES)
        self.crowded_space = regex.compile(r"\s ")
        self.cache = TokenCache(self._encoded)
        added = sorted(vocabulary.added, key=len, reverse=True)
        self.added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.added_ids = {content.encode(): i for content, i in vocabulary.added.items()}

    def _pieces(self, text: str) -> list[bytes]:
        text = text.encode(errors="replace").decode()
        return list(map(str.encode, self.pieces.findall(text)))

    def _other_pieces(self, text: str) -> list[bytes]:
        """The pieces of any text, with added tokens as pieces of their own."""
        if not self.added or not self.added.search(text):
            return self._pieces(text)
        parts = self.added.split(text)  # which keeps the separators, at odd places
        return [piece for i, part in enumerate(parts) for piece in ([part.encode()] if i % 2 else self._pieces(part))]

    def _keys(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
        """What to look up, the places there of all parts of the texts in order, and each text's number of parts.

        Words between two spaces are looked up as text, and only once for all texts; other
        pieces as bytes.
        """
        pieces, middles, around = [], [], []
        for text in texts:
            first, last = text.find(" "), text.rfind(" ")
            if first == last or self.crowded_space.search(text) or (self.added and self.added.search(text)):
                head, tail = self._other_pieces(text), []
                middles.append(None)
            else:
                head, tail = self._pieces(text[:first]), self._pieces(text[last:])
                middles.append(text[first + 1 : last].encode(errors="replace"))
            pieces += head + tail
            around.append((len(head), len(tail)))
        split = pa.compute.split_pattern(pa.array(middles, pa.string()), " ")
        words = split.flatten().dictionary_encode()
        inner = pa.compute.list_value_length(split).fill_null(0).to_numpy().astype(np.int64)
        heads, tails = np.array(around, np.int64).reshape(-1, 2).T
        # One long text is cut into Python's much faster than an array.
        distinct = pa.ListArray.from_arrays(pa.array([0, len(words.dictionary)], pa.int32()), words.dictionary)
        keys = pa.compute.binary_join(distinct, " ")[0].as_py().split(" ") if len(words) else []
        keys += pieces
        places = np.concatenate([words.indices.to_numpy(), np.arange(len(keys) - len(pieces), len(keys))])
        start = len(words) + np.cumsum(heads + tails) - heads - tails
        starts = np.stack([start, np.cumsum(inner) - inner, start + heads], axis=1)
        return keys, places[ragged(starts.reshape(-1), np.stack([heads, inner, tails], axis=1).reshape(-1))], heads + inner + tails

    def _encoded(self, keys: list) -> TokenLists:
        """The tokens of every key, all of them merged together."""
        is_piece = np.fromiter(map(isinstance, keys, repeat(bytes)), bool, len(keys))
        words = list(compress(keys, (~is_piece).tolist()))
        # Each word starts with the only space in it, and ends with another sign than white space.
        parts = self._pieces(" " + " ".join(words)) if words else []
        starts = np.flatnonzero(np.fromiter(map(bytes.startswith, parts, repeat(b" ")), bool, len(parts)))
        pieces = list(compress(keys, is_piece.tolist()))
        tokens, sizes = self.vocabulary.pairs.encode(parts + pieces, self.added_ids, self._long)
        counts = np.empty(len(keys), np.int64)
        counts[~is_piece] = np.add.reduceat(sizes[: len(parts)], starts) if words else 0
        counts[is_piece] = sizes[len(parts) :]
        begins = np.empty(len(keys), np.int64)
        begins[~is_piece] = np.cumsum(counts[~is_piece]) - counts[~is_piece]
        begins[is_piece] = len(tokens) - np.cumsum(counts[is_piece][::-1])[::-1]
        return tokens[ragged(begins, counts)], counts

    def _long(self, piece: bytes) -> Iterator[int]:
        step = max(1, self.vocabulary.lookahead)
        return self.vocabulary.stream(piece[i : i + step] for i in range(0, len(piece), step))

    def encode_all(self, texts: list[str | None], together: int = SEGMENT_CHARACTERS) -> TokenLists:
        """The tokens of all texts; a text that is None or empty has none.

        About ``together`` characters are encoded at a time: more take less time and more memory.
        """
        found, counts = [], np.zeros(len(texts), np.int64)
        for numbers, held in batches(texts, together):
            keys, places, parts = self._keys(held)
            tokens, sizes = self.cache.tokens_of(keys)
            starts, sizes = (np.cumsum(sizes) - sizes)[places], sizes[places]
            tokens = tokens[ragged(starts, sizes)]
            ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(parts))]
            np.add.at(counts, numbers, np.diff(ends))
            found.append(tokens)
        return np.concatenate([np.empty(0, np.int32), *found]), counts


@lru_cache(maxsize=2)
def encoder(definition: bytes) -> Encoder:
    """This worker's encoder, shared by the tasks that it runs."""
    return Encoder(load_vocabulary(definition))


def decode_tokens(vocabulary: Vocabulary, ids: Iterable[int], block: int = 4096) -> Iterator[str]:
    """Text as soon as its bytes are complete; bytes that form none become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while part := b"".join(map(vocabulary.bytes_of.__getitem__, islice(ids, block))):
        yield state.decode(part)
    yield state.decode(b"", final=True)


def read_definition(spark: SparkSession, path: str) -> bytes:
    """The vocabulary file, read through Spark from any storage it knows."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def token_ids(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """The ids of each text as ``array<int>``; a null text has none."""
    definition = spark.sparkContext.broadcast(read_definition(spark, vocabulary_path))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _lists(*encoder(definition.value).encode_all(texts.to_pylist()))

    return encoded(text)


def _lists(tokens: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(tokens, pa.int32()))


def _texts(vocabulary: Vocabulary, arrays: pa.Array) -> pa.Array:
    values, offsets = arrays.values.to_numpy(), arrays.offsets.to_numpy().tolist()
    return pa.array(["".join(decode_tokens(vocabulary, values[a:b].tolist())) for a, b in zip(offsets, offsets[1:], strict=False)], pa.string())


def encode_and_decode(df: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``df`` with ``ids``, the tokens of each text, and ``decoded``, the text that they stand for.

    A null or empty text has no ids and decodes to an empty text. Columns that already
    bear one of the two names, in any case, are replaced. Batches are cut into slices and
    the remembered words are dropped at the end of a task, so a worker's memory is bounded.
    """
    definition = df.sparkSession.sparkContext.broadcast(read_definition(df.sparkSession, vocabulary_path))
    added = ("ids", "decoded")
    kept = df.select(col(text_col).alias(text_col), *[col(c).alias(c) for c in df.columns if c.lower() not in added and c != text_col])
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def encode(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(definition.value)
        for batch in (part for whole in arriving for part in slices(whole)):
            ids = _lists(*to_ids.encode_all(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, _texts(to_ids.vocabulary, ids)], [*batch.schema.names, *added])
        del to_ids
        encoder.cache_clear()
        load_vocabulary.cache_clear()
        release_memory()

    encoded = kept.mapInArrow(encode, schema)
    return encoded.select(*[col(c) for c in df.columns if c.lower() not in added], *added)


def decoded_text(spark: SparkSession, ids: Column, vocabulary_path: str) -> Column:
    """The text of each array of ids; null or no ids give an empty text."""
    definition = spark.sparkContext.broadcast(read_definition(spark, vocabulary_path))

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        return _texts(load_vocabulary(definition.value), arrays)

    return decoded(ids)
