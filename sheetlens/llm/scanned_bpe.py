"""Byte-level BPE without regular expressions: pieces found by scanning codepoint classes.

A text becomes an array of codepoint classes, and a small automaton decides between
which of them a piece ends. Each class stands for a function from the automaton's
state to its next state. Composing functions is associative, so numpy composes them
for many stretches of the text side by side, and a short scan over the stretches
links them. The slices found go to a cache of merged pieces. Every token keeps its
offset in the text, so any part of a text can be decoded by itself.

The vocabulary is a file of base64 tokens with their ranks, whose path is a parameter.
The pieces are those of the pattern that such files are used with: contractions,
words, numbers and other signs, each with one space before it, and white space.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlens.functions.columns import col
from sheetlens.functions.memory import release_memory
from sheetlens.llm.bpe import read_definition
from sheetlens.llm.frames import slices
from sheetlens.llm.pair_merging import PairTable, TokenCache, TokenLists, batches, ragged

# Classes of codepoints.
LETTER, NUMBER, SIGN, SPACE, BLANK, END = range(6)
# White space is told from its follower: a last space belongs to the next piece. An
# apostrophe may begin a contraction of one or two letters.
INNER_BLANK, LAST_SPACE, LAST_BLANK, SHORT_CONTRACTION, LONG_CONTRACTION, TEXT_END = range(3, 9)
# States: what the piece so far allows to follow.
FRESH, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_BLANKS, AFTER_SPACE, ONE_LETTER_LEFT, TWO_LETTERS_LEFT = range(8)
STATES, SYMBOLS = 8, 9

# Contractions are these letters after an apostrophe.
ONE_LETTER = "stmd"
TWO_LETTERS = ("re", "ve", "ll")


@lru_cache(maxsize=1)
def codepoint_classes() -> np.ndarray:
    """The class of every codepoint."""
    # Python also counts four separators (U+001C to U+001F) as white space.
    of_category = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((of_category.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    blanks = [c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    classes[blanks] = BLANK
    classes[0x20] = SPACE
    return classes


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the sign goes on with the piece before it."""
    if symbol == LETTER and state in (ONE_LETTER_LEFT, TWO_LETTERS_LEFT):
        return (ONE_LETTER_LEFT if state == TWO_LETTERS_LEFT else FRESH), True
    if symbol in (LETTER, NUMBER):
        kind = IN_LETTERS if symbol == LETTER else IN_NUMBERS
        return kind, state in (kind, AFTER_SPACE)
    if symbol in (SIGN, SHORT_CONTRACTION, LONG_CONTRACTION):
        if symbol == SIGN or state in (IN_SIGNS, AFTER_SPACE):
            return IN_SIGNS, state in (IN_SIGNS, AFTER_SPACE)
        return (ONE_LETTER_LEFT if symbol == SHORT_CONTRACTION else TWO_LETTERS_LEFT), False
    if symbol == INNER_BLANK:
        return IN_BLANKS, state == IN_BLANKS
    return (AFTER_SPACE if symbol == LAST_SPACE else FRESH), False


class _Transitions:
    """All functions that sequences of symbols can stand for, numbered, and their compositions."""

    def __init__(self):
        steps = [[_step(state, symbol) for state in range(STATES)] for symbol in range(SYMBOLS)]
        functions = list(dict.fromkeys(tuple(after for after, _ in row) for row in steps))
        single = list(functions)
        for function in functions:  # grows while new compositions appear
            for then in single:
                composed = tuple(then[state] for state in function)
                if composed not in functions:
                    functions.append(composed)
        number = {function: i for i, function in enumerate(functions)}
        self.count = len(functions)
        self.of_symbol = np.array([number[tuple(after for after, _ in row)] for row in steps])
        self.applied = np.array(functions, np.uint8)
        # Entry [f * count + g]: f and then g, times the count, ready to add the next function.
        self.composed = np.array([number[tuple(g[s] for s in f)] for f in functions for g in functions]) * self.count
        self.joined = np.array([[joined for _, joined in row] for row in steps]).T


@lru_cache(maxsize=1)
def _transitions() -> _Transitions:
    return _Transitions()


def states_before(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol."""
    known = _transitions()
    length = max(1, int(len(symbols) ** 0.5))  # of the stretches, which are columns
    stretches = -(-len(symbols) // length)
    padded = np.full(stretches * length, TEXT_END, np.uint8)
    padded[: len(symbols)] = symbols
    functions = np.ascontiguousarray(known.of_symbol[padded].reshape(stretches, length).T)
    upto = np.empty_like(functions)
    upto[0] = functions[0] * known.count
    for i in range(1, length):
        np.take(known.composed, upto[i - 1] + functions[i], out=upto[i])
    upto //= known.count
    entry, state = np.empty(stretches, np.uint8), FRESH
    for i, whole in enumerate(upto[-1].tolist()):
        entry[i] = state
        state = known.applied[whole, state]
    after = known.applied[upto, entry].T.reshape(-1)[: len(symbols)]
    return np.concatenate((np.array([FRESH], np.uint8), after[:-1]))


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined, each with an end sign, where pieces start and end in that, and the pieces per text."""
    joined = "\0".join([*texts, ""])
    codepoints = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    classes = codepoint_classes()[codepoints]
    classes[ends] = END
    symbols = np.where(classes == END, TEXT_END, classes).astype(np.uint8)
    blank = np.flatnonzero((classes == SPACE) | (classes == BLANK))
    last = classes[blank + 1] < SPACE  # every text has an end sign, so there is a next one
    symbols[blank] = np.where(last, np.where(classes[blank] == SPACE, LAST_SPACE, LAST_BLANK), INNER_BLANK)
    for quote in np.flatnonzero(codepoints == ord("'")).tolist():
        following = joined[quote + 1 : quote + 3]  # an end sign at least
        if following[0] in ONE_LETTER:
            symbols[quote] = SHORT_CONTRACTION
        elif following in TWO_LETTERS:
            symbols[quote] = LONG_CONTRACTION
    symbols[ends] = TEXT_END
    starts = np.flatnonzero(~_transitions().joined[states_before(symbols), symbols])
    return joined, starts, np.diff(np.searchsorted(starts, ends), prepend=-1) - 1


class RankedVocabulary:
    """Tokens with their ranks, which are also their ids."""

    def __init__(self, definition: bytes):
        lines = (line.split() for line in definition.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        find = self.ranks.get
        pairs = [
            (left, right, rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (left := find(token[:i])) is not None and (right := find(token[i:])) is not None
        ]
        left, right, ranks = np.array(pairs, np.int64).reshape(-1, 3).T
        highest = max(self.ranks.values())
        self.pairs = PairTable(left, right, ranks, np.arange(highest + 1), [self.ranks[bytes([b])] for b in range(256)])
        # All tokens side by side, for decoding.
        in_order = sorted(self.ranks.items(), key=lambda item: item[1])
        self.lengths, self.begins = np.zeros(highest + 1, np.int64), np.zeros(highest + 1, np.int64)
        ids = [rank for _, rank in in_order]
        self.lengths[ids] = [len(token) for token, _ in in_order]
        self.begins[ids] = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        self.bytes = np.frombuffer(b"".join(token for token, _ in in_order), np.uint8)
        self.cache = TokenCache(self._encoded)

    def _encoded(self, pieces: list[str]) -> TokenLists:
        return self.pairs.encode([piece.encode(errors="replace") for piece in pieces], self.ranks, self.merge_long)

    def merge_long(self, data: bytes) -> Iterable[int]:
        """The tokens of a long piece: a heap always gives the leftmost pair of the lowest rank."""
        find, n = self.ranks.get, len(data)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the token that starts at a byte
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := find(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:  # one of the two has changed since
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := find(data[i : end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if i and (rank := find(data[before[i] : stop])) is not None:
                heapq.heappush(heap, (rank, before[i], stop))
        return [self.ranks[data[i:stop]] for i, stop in enumerate(end) if stop]

    def encode(self, texts: list[str | None]) -> TokenLists:
        """The tokens of all texts; a text that is None or empty has none."""
        found, counts = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        for numbers, held in batches(texts):
            joined, starts, sizes = piece_starts(held)
            stops = np.append(starts[1:], len(joined))
            real = np.ones(len(starts), bool)
            real[np.cumsum(sizes + 1) - 1] = False  # the end signs
            pieces = list(map(joined.__getitem__, map(slice, starts[real].tolist(), stops[real].tolist())))
            tokens, tokens_of_piece = self.cache.tokens_of(pieces)
            ends = np.cumsum(np.append(0, tokens_of_piece))[np.append(0, np.cumsum(sizes))]
            np.add.at(counts, numbers, np.diff(ends))
            found.append(tokens)
        return np.concatenate(found), counts

    def offsets(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each text, the byte at which each token starts, and last the text's length."""
        places = np.append(0, np.cumsum(self.lengths[tokens]))
        first = np.cumsum(counts) - counts
        return places[ragged(first, counts + 1)] - np.repeat(places[first], counts + 1)

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of consecutive tokens, of which ``offsets`` gives the starts and the end."""
        return self.bytes[ragged(self.begins[tokens], np.diff(offsets.astype(np.int64)))].tobytes()


@lru_cache(maxsize=1)
def load_ranks(definition: bytes) -> RankedVocabulary:
    """This worker's vocabulary, shared by the tasks that it runs."""
    return RankedVocabulary(definition)


def _binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Numbers as packed little-endian 32-bit integers, one binary for each text."""
    offsets = pa.array(4 * np.append(0, np.cumsum(counts)), pa.int64())
    data = pa.py_buffer(values.astype("<u4").tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, offsets.buffers()[1], data]).cast(pa.binary())


def encode_texts(df: DataFrame, vocabulary_path: str, text_col: str = "text", decode: bool = False) -> DataFrame:
    """``df`` with ``token_ids`` and ``token_offsets``, both packed little-endian 32-bit integers.

    ``token_offsets`` holds the byte at which each token starts in the text's UTF-8
    form, and last the length of that form. With ``decode``, ``decoded`` holds the
    bytes that the tokens stand for. A null or empty text has no tokens. Repeated rows
    are encoded each, and texts may be of any length. Columns that already bear one of
    the added names, in any case, are replaced.
    """
    definition = df.sparkSession.sparkContext.broadcast(read_definition(df.sparkSession, vocabulary_path))
    added = ("token_ids", "token_offsets", *(["decoded"] if decode else []))
    kept = df.select(col(text_col).alias(text_col), *[col(c).alias(c) for c in df.columns if c.lower() not in added and c != text_col])
    schema = T.StructType([*kept.schema.fields, *(T.StructField(name, T.BinaryType()) for name in added)])

    def encode(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_ranks(definition.value)
        for batch in (part for whole in arriving for part in slices(whole)):
            tokens, counts = vocabulary.encode(batch.column(0).to_pylist())
            offsets = vocabulary.offsets(tokens, counts)
            columns = [_binaries(tokens, counts), _binaries(offsets, counts + 1)]
            if decode:
                ends = np.cumsum(counts)
                parts = zip(ends - counts, ends, np.arange(len(counts)), strict=True)  # a text has one offset more than tokens
                columns.append(pa.array([vocabulary.decode(tokens[a:b], offsets[a + i : b + i + 1]) for a, b, i in parts], pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])
        vocabulary.cache.clear()
        release_memory()

    encoded = kept.mapInArrow(encode, schema)
    return encoded.select(*[col(c) for c in df.columns if c.lower() not in added], *added)


def decoded_bytes(spark: SparkSession, token_ids: Column, token_offsets: Column, vocabulary_path: str) -> Column:
    """The bytes that packed ids and offsets of :func:`encode_texts` stand for; null gives null."""
    definition = spark.sparkContext.broadcast(read_definition(spark, vocabulary_path))

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        vocabulary = load_ranks(definition.value)
        pairs = zip(ids.to_pylist(), offsets.to_pylist(), strict=True)
        texts = [None if i is None or o is None else vocabulary.decode(np.frombuffer(i, "<u4"), np.frombuffer(o, "<u4")) for i, o in pairs]
        return pa.array(texts, pa.binary())

    return decoded(token_ids, token_offsets)
