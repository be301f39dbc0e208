"""The encoder that scans codepoint classes, against the tiktoken library. All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from sheetlens.llm import jobs, scanned_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    None, "", " ", "\n", "  a", "a  b ", "\n x", "it's 'll're' ''s\t 's", "we'll'd", "x'r e'v", "a'", "'", " '", "don't\x1c x", "\0\0a\0 'r",
    "<|endoftext|>", "letters" * 1000, "\u6f22\u5b57 \u00e9" * 900, "a" + " " * 3000 + "b", "\U0001f642" * 50, "line\r\n\r\n  next", "\u3000 \u00b2x",
]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(ranks_path):
    with open(ranks_path, "rb") as file:
        return scanned_bpe.RankedVocabulary(file.read())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_random_texts_match_the_library(vocabulary, reference):
    rng = random.Random(1)
    signs = [*"'slrev12!-\t\n\0\x1f\x85", " ", " ", "\u00b2", "\u00e9", "\u3000", "\u5b57", "the", "tion"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(rng.choice("abcdeth") for _ in range(n)) for n in (63, 64, 65, 2000)]
    tokens, counts = vocabulary.encode(texts)
    assert [part.tolist() for part in np.split(tokens, np.cumsum(counts)[:-1])] == [reference.encode_ordinary(t) for t in texts]


def test_long_text_is_cut_without_a_trace(vocabulary, reference):
    text = ("some words, 12 of them\n  don't   end " * 40000) + "x" * 70
    tokens, _ = vocabulary.encode([text, None])
    assert tokens.tolist() == reference.encode_ordinary(text)


def test_full_cache_starts_anew(vocabulary, reference, monkeypatch):
    monkeypatch.setattr(vocabulary.cache, "max_bytes", 1000)
    for i in range(20):
        text = " ".join(f"word{i * j}" for j in range(30))
        assert vocabulary.encode([text])[0].tolist() == reference.encode_ordinary(text)


def test_tables_keep_their_columns_and_rows(spark, ranks_path, reference):
    rows = [(i, t, f"own {i}") for i, t in enumerate([*ODD, "twice", "twice"])]
    df = spark.createDataFrame(rows, "Token_IDs long, text string, note string").selectExpr("*", "Token_IDs as id")
    encoded = scanned_bpe.encode_texts(df, ranks_path)
    assert encoded.columns == ["text", "note", "id", "token_ids", "token_offsets"]
    back = scanned_bpe.decoded_bytes(spark, encoded["token_ids"], encoded["token_offsets"], ranks_path)
    got = encoded.withColumn("back", back).collect()
    assert len(got) == len(rows)
    for row in got:
        data, ids = (row["text"] or "").encode(), np.frombuffer(row["token_ids"], "<u4")
        offsets = np.frombuffer(row["token_offsets"], "<u4")
        assert ids.tolist() == reference.encode_ordinary(row["text"] or "") and row["back"] == data
        assert [data[a:b] for a, b in zip(offsets, offsets[1:], strict=False)] == [reference.decode_single_token_bytes(i) for i in ids]
    assert scanned_bpe.encode_texts(df.limit(0), ranks_path).count() == 0
    both = scanned_bpe.encode_texts(df, ranks_path, decode=True)
    assert all(r["decoded"] == (r["text"] or "").encode() for r in both.collect())


def test_job_returns_digests_of_ids_and_texts(spark, reference, workdir):
    rows = list(enumerate(ODD))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    expected = []
    for i, text in rows:
        ids = reference.encode_ordinary(text or "")
        packed = np.array(ids, "<u4").tobytes()
        expected.append((i, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(tuple(r) for r in jobs.document_rank_tokens(spark, workdir).collect()) == expected
