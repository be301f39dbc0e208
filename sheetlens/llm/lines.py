"""Repeated lines across documents, removed by looking up short passages.

A block of lines is repeated when an earlier document (one with a smaller id) holds
the same lines one after the other. From every line on, and up to every line, the
shortest passage that is long enough for a block is hashed. These passages cover
every line of every repeated block, so a line goes exactly when an earlier document
holds one of its passages. Each passage is compared with its first holder only; rare
and common ones need no separate treatment, and the first holder always keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.columns import col
from sheetlens.functions.memory import release_memory
from sheetlens.llm.frames import slices
from sheetlens.session import materialize

# Shorter blocks are left alone: headings and short sentences recur by chance.
MIN_BLOCK_WORDS = 10
ADDED = ("n_lines", "n_lines_removed")
NUMBERS = "removed_lines"


def shortest_passages(words: Sequence[int], min_words: int = MIN_BLOCK_WORDS) -> list[tuple[int, int]]:
    """First and last line of the shortest passages with ``min_words`` words.

    ``words`` holds the number of words of each line. There is one passage from
    every line on and one up to every line, as far as the text is long enough.
    """
    found, start, total = set(), 0, 0
    for end, n in enumerate(words):
        total += n
        reached = False
        while start <= end and total >= min_words:  # the first end that is enough for this start
            found.add((start, end))
            total -= words[start]
            start, reached = start + 1, True
        if not reached and start:  # the last start that is enough for this end
            first, have = start, total
            while have < min_words:
                first -= 1
                have += words[first]
            found.add((first, end))
    return sorted(found)


def _passages(min_words: int):
    def hashed(batches: Iterator) -> Iterator:
        for batch in (part for batch in batches for part in slices(batch, batch.schema.get_field_index("text"))):
            docs, keys, passages, starts, ends = [], [], [], [], []
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = [line for line in map(bytes.split, text.split(b"\n")) if line]
                digests = b"".join(hashlib.blake2b(b" ".join(line), digest_size=16).digest() for line in lines)
                for start, end in shortest_passages([len(line) for line in lines], min_words):
                    passage = hashlib.blake2b(digests[16 * start : 16 * end + 16], digest_size=8).digest()
                    docs.append(doc)
                    keys.append(key)
                    passages.append(int.from_bytes(passage, "little", signed=True))
                    starts.append(start)
                    ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(keys, pa.int64()), pa.array(passages, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["doc", "text_key", "passage", "start", "end"],
            )
        release_memory()

    return hashed


def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without their removed lines, worked out for a few MB of them at a time."""
    whole = pa.RecordBatch.from_arrays([texts, removed], ["text", "removed"])
    parts = [_without_lines(*part.columns) for part in slices(whole)]
    release_memory()
    return pa.concat_arrays(parts or [_without_lines(texts, removed)])


def _without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    kept, sizes, counts, numbers = [], [], [], []
    for text, gone in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        lines = text.split("\n") if text is not None else []
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\r\v\f")]
        out = {filled[i] for i in gone or ()}
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in out) if out else text)
        sizes.append(len(filled))
        counts.append(len(out))
        numbers.append([i + 1 for i in sorted(out)])
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(numbers, pa.list_(pa.int32()))],
        names=["text", *ADDED, NUMBERS],
    )


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_block_words: int = MIN_BLOCK_WORDS, numbers: bool = False
) -> DataFrame:
    """Delete line blocks that an earlier document holds too.

    The text column comes back without them, and ``n_lines`` (lines that were not
    blank) and ``n_lines_removed`` are added; other columns stay. With ``numbers``,
    ``removed_lines`` lists the deleted lines by their number in the text, from 1. Lines are
    compared by their words, whatever white space parts them; a block is deleted
    if it holds at least ``min_block_words`` words. Null and blank texts stay as
    they are. Rows of one id are one document: they never lose lines to each
    other. A row without an id keeps its text and takes none from others.
    """
    own = F.xxhash64(col(text_col).cast("binary"))  # tells apart the texts of one id
    rows = docs.select(col(id_col).cast("long").alias("doc"), own.alias("text_key"), col(text_col).cast("binary").alias("text"))
    passages = materialize(
        rows.where("doc is not null and text is not null").mapInArrow(
            _passages(min_block_words), "doc long, text_key long, passage long, start int, end int"
        ),
        "passages",
    )
    first = passages.groupBy("passage").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    repeated = passages.join(first.where("first_doc < last_doc"), "passage").where("doc > first_doc")
    gone = materialize(
        repeated.groupBy("doc", "text_key").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("_gone")), "repeated"
    )
    # The table's own columns stay in a struct, where their names can clash with none of these.
    held = docs.select(F.struct("*").alias("row"), col(id_col).cast("long").alias("doc"), own.alias("text_key"))
    without = F.arrow_udf(_without, "text string, n_lines long, n_lines_removed long, removed_lines array<int>")
    added = (*ADDED, NUMBERS) if numbers else ADDED
    found = held.join(gone, ["doc", "text_key"], "left").select("row", without(F.col("row")[text_col], F.col("_gone")).alias("found"))
    kept = [(F.col("found.text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c.lower() not in added]
    return found.select(*kept, *[F.col("found")[c].alias(c) for c in added])
