"""Merging the tokens of many short byte strings at once, and remembering the results.

Byte-pair encoding joins, again and again, the leftmost pair of neighbouring tokens
with the lowest rank. Here numpy does one such step for thousands of strings
together. All strings that still change lose one token a step, so they always form
a matrix without padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import compress, repeat

import numpy as np

from sheetlens.llm.shingles import mix

# The rank of a pair that is never joined.
UNMERGED = np.int32(2**31 - 1)
# Longer strings would need as many steps as they have bytes; they are merged one by one.
MAX_MERGED_TOGETHER = 64
# Characters that are cut into pieces at a time, so that memory does not follow the text.
SEGMENT_CHARACTERS = 1 << 19
# Odd numbers with well-spread bits: one for each hash table.
_MULTIPLIERS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

TokenLists = tuple[np.ndarray, np.ndarray]  # all tokens in order, and how many each string has


class PairTable:
    """Ranks of token pairs, and the token that each pair becomes.

    Keys lie in hash tables: those that find their place taken go to the next table.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, merged: np.ndarray, byte_tokens: np.ndarray):
        self.merged = np.asarray(merged, np.int32)  # by rank
        self.byte_tokens = np.asarray(byte_tokens, np.int32)
        keys, ranks = self._keys(left, right), np.asarray(ranks, np.int32)
        bits = max(1, 4 * len(keys)).bit_length()
        self.shift, self.tables = np.uint64(64 - bits), []
        while len(keys):
            places = self._places(keys, len(self.tables))
            _, first = np.unique(places, return_index=True)
            held = np.full(1 << bits, np.uint64(2**64 - 1))
            values = np.full(1 << bits, UNMERGED)
            held[places[first]], values[places[first]] = keys[first], ranks[first]
            self.tables.append((held, values))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, ranks = keys[rest], ranks[rest]
        # Every string starts out as bytes, so their pairs have a table of their own.
        self.byte_ranks = self.ranks(np.repeat(self.byte_tokens, 256), np.tile(self.byte_tokens, 256))

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.asarray(left, np.uint64) << np.uint64(32) | np.asarray(right, np.uint64)

    def _places(self, keys: np.ndarray, table: int) -> np.ndarray:
        return (keys * _MULTIPLIERS[table] >> self.shift).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys(left, right)
        found = np.full(keys.shape, UNMERGED)
        for number, (held, values) in enumerate(self.tables):
            places = self._places(keys, number)
            hits = np.flatnonzero(held[places] == keys)
            found[hits] = values[places[hits]]
        return found

    def encode(self, strings: list[bytes], whole: Mapping[bytes, int], long: Callable[[bytes], Iterable[int]]) -> TokenLists:
        """The tokens of every string, of which none is empty.

        Strings in ``whole`` are one token; ``long`` encodes strings too long for a matrix.
        """
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        tokens = np.fromiter(map(whole.get, strings, repeat(-1)), np.int32, len(strings)) if whole else np.full(len(strings), -1, np.int32)
        counts = np.ones(len(strings), np.int64)
        alone = {i: np.fromiter(long(strings[i]), np.int32) for i in np.flatnonzero((tokens < 0) & (lengths > MAX_MERGED_TOGETHER)).tolist()}
        for i, found in alone.items():
            counts[i] = len(found)
        together = np.flatnonzero((tokens < 0) & (lengths <= MAX_MERGED_TOGETHER))
        merged, counts[together] = self.merge([strings[i] for i in together.tolist()], lengths[together])
        # Gather the tokens of all kinds in the order of the strings.
        starts = np.arange(len(strings))
        starts[together] = len(strings) + np.cumsum(counts[together]) - counts[together]
        every = [tokens, merged, *alone.values()]
        at = len(strings) + len(merged)
        for i, found in alone.items():
            starts[i], at = at, at + len(found)
        return np.concatenate(every)[ragged(starts, counts)], counts

    def merge(self, strings: list[bytes], lengths: np.ndarray) -> TokenLists:
        """The tokens of strings of these lengths, joined pair by pair."""
        data = np.frombuffer(b"".join(strings), np.uint8)
        tokens = self.byte_tokens[data]
        starts = np.cumsum(lengths) - lengths
        by_length = np.argsort(lengths, kind="stable")
        widest = int(lengths.max(initial=0))
        bounds = np.searchsorted(lengths[by_length], np.arange(widest + 2))
        pair_ranks = self.byte_ranks[data[:-1].astype(np.intp) << 8 | data[1:]]

        counts, finished = np.empty(len(strings), np.int64), []
        of, rows, ranks = np.empty(0, np.int64), np.empty((0, widest), np.int32), np.empty((0, max(widest - 1, 0)), np.int32)
        for width in range(widest, 0, -1):
            new = by_length[bounds[width] : bounds[width + 1]]
            at = starts[new][:, None] + np.arange(width)
            of = np.concatenate([of, new])
            rows = np.concatenate([rows, tokens[at]])
            ranks = np.concatenate([ranks, pair_ranks[at[:, :-1]]])
            if width == 1:
                changes = np.zeros(len(of), bool)
            else:
                place = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(of)), place]
                changes = lowest != UNMERGED
            counts[of[~changes]] = width
            finished.append((of[~changes], rows[~changes]))
            if width > 1:
                of, rows, ranks = of[changes], rows[changes], ranks[changes]
                rows, ranks = self._joined(rows, ranks, place[changes], lowest[changes])
        ends = np.cumsum(counts)
        merged = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
        for strings_of, their_tokens in finished:
            width = their_tokens.shape[1]
            merged[(ends[strings_of] - width)[:, None] + np.arange(width)] = their_tokens
        return merged, counts

    def _joined(self, rows: np.ndarray, ranks: np.ndarray, place: np.ndarray, lowest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the pair at ``place`` of every row; its neighbours get new ranks."""
        n, width = rows.shape
        every = np.arange(n)
        rows[every, place] = self.merged[lowest]
        rows = rows[np.arange(width) != (place + 1)[:, None]].reshape(n, width - 1)
        ranks = ranks[np.arange(width - 1) != place[:, None]].reshape(n, width - 2)
        before = np.flatnonzero(place > 0)
        ranks[before, place[before] - 1] = self.ranks(rows[before, place[before] - 1], rows[before, place[before]])
        after = np.flatnonzero(place < width - 2)
        ranks[after, place[after]] = self.ranks(rows[after, place[after]], rows[after, place[after] + 1])
        return rows, ranks


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of all ranges, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class TokenCache:
    """Tokens of keys seen before; all new keys of a call are encoded together.

    When its keys and tokens take more than ``max_bytes``, it keeps those that were asked
    for again, or starts anew if they take more than half of that.
    """

    KEY_BYTES = 150  # about what a dictionary entry with a short key takes

    def __init__(self, encode: Callable[[list], TokenLists], max_bytes: int = 32 << 20):
        self.encode, self.max_bytes = encode, max_bytes
        self.clear()

    def clear(self) -> None:
        self.numbers, self.key_length = {}, 0
        self.tokens, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)
        self.again = np.empty(0, bool)

    def _bytes(self) -> int:
        return self.KEY_BYTES * len(self.numbers) + self.key_length + self.tokens.nbytes

    def _forget(self) -> None:
        """Drop the keys that no later call asked for."""
        again = np.flatnonzero(self.again)
        counts = self.counts[again]
        tokens = self.tokens[ragged((np.cumsum(self.counts) - self.counts)[again], counts)]
        keys = list(compress(self.numbers, self.again.tolist()))  # in the order of their numbers
        self.numbers, self.key_length = dict(zip(keys, range(len(keys)), strict=True)), sum(map(len, keys))
        self.tokens, self.counts, self.again = tokens, counts, np.zeros(len(keys), bool)
        if 2 * self._bytes() > self.max_bytes:
            self.clear()

    def tokens_of(self, keys: list) -> TokenLists:
        if self._bytes() > self.max_bytes:
            self._forget()
        known = len(self.numbers)
        if new := list(set(keys).difference(self.numbers)):
            tokens, counts = self.encode(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            self.tokens, self.counts = np.concatenate([self.tokens, tokens]), np.concatenate([self.counts, counts])
            self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
            self.key_length += sum(map(len, new))
        numbers = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))
        self.again[numbers[numbers < known]] = True
        counts = self.counts[numbers]
        return self.tokens[ragged((np.cumsum(self.counts) - self.counts)[numbers], counts)], counts


def segments(text: str, size: int = SEGMENT_CHARACTERS) -> Iterator[str]:
    """Cut a long text before spaces that follow other signs than white space.

    The usual patterns of byte-level vocabularies always begin a piece there.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def batches(texts: list[str | None], size: int = SEGMENT_CHARACTERS) -> Iterator[tuple[list[int], list[str]]]:
    """Segments of all texts in groups of about ``size`` characters, each with its text's number."""
    numbers, held, length = [], [], 0
    for number, text in enumerate(texts):
        for segment in segments(text or "", size):
            numbers.append(number)
            held.append(segment)
            length += len(segment)
            if length >= size:
                yield numbers, held
                numbers, held, length = [], [], 0
    if held:
        yield numbers, held
