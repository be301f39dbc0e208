"""The corpus operators against brute force, exact round trips and held-out texts.

All texts, vectors and URLs here are made up for the tests.
"""

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pytest

from sheetlens.llm import bpe, contamination, hilbert, host_trust, jobs, language, lines, minhash, pair_merging, quality, training_order, vectors
from sheetlens.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def varied():
    """Texts with near copies, exact copies, repeated ids, nulls, blanks and a long one."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([2, 5, 30, 120]))]
        rows.append((i, " ".join(text)))
        for _ in range(rng.choice([0, 0, 1, 3])):
            text = text.copy()
            text[rng.randrange(len(text))] = "changed"
            rows.append((1000 + len(rows), " ".join(text)))
    rows += [(5, "another text under a used id"), (7, rows[3][1]), (7, rows[3][1]), (900, None), (901, ""), (902, " \n\t "), (None, "w1 w2 w3")]
    return [*rows, (903, "ONE Two three"), (904, "one two\nTHREE"), (905, " ".join(words) * 200)]


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)


def _components(nodes, links):
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 250), (250, 300), (None, 4)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = _components({n for pair in links[:-1] for n in pair}, links[:-1])
    assert {r["node"]: r["component"] for r in got.collect()} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(spark, varied):
    sets = []
    for _, text in varied:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    similar = [(i, j) for i, j in combinations(range(len(sets)), 2) if 100 * len(sets[i] & sets[j]) >= 75 * max(1, len(sets[i] | sets[j]))]
    named = [i for i, (doc, _) in enumerate(varied) if doc is not None]
    group = _components(range(len(sets)), [(i, j) for i, j in similar if i in named and j in named])
    smallest = {}
    for i in named:
        smallest[group[i]] = min(smallest.get(group[i], 1 << 60), varied[i][0])
    expected = sorted((varied[i][0], len(sets[i]), smallest[group[i]], smallest[group[i]] == varied[i][0]) for i in named)
    got = minhash.near_duplicates(_documents(spark, varied)).collect()
    assert sorted(tuple(r) for r in got if r["doc_id"] is not None) == expected
    assert [tuple(r)[2:] for r in got if r["doc_id"] is None] == [(None, True)]
    assert minhash.near_duplicates(_documents(spark, [])).count() == 0


def test_near_duplicates_inside_a_family_of_less_similar_texts(spark):
    # One template makes all texts 72 % alike; texts 2k and 2k + 1 share some more words and are 77 % alike.
    template = " ".join(f"t{i}" for i in range(200))
    rows = [(i, " ".join([template, *(f"p{i // 2}x{j}" for j in range(8)), *(f"u{i}x{j}" for j in range(30))])) for i in range(400)]
    got = minhash.near_duplicates(_documents(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(400)}


def test_benchmark_passages_match_brute_force(spark, varied):
    items = [(1, varied[0][1]), (2, "two Three"), (3, None), (4, ""), (None, "w1"), (5, " ".join(varied[-1][1].split()[20:45]))]
    windows = {}
    for item, text in items:
        words = contamination.words_of((text or "").encode())
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if size and item else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = []
    for doc, text in varied:
        words, hit, found = contamination.words_of((text or "").encode()), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= of
        expected.append((str(doc), len(words), len(hit), sorted(found)))
    # The benchmark is searched in one block and in several, with a clashing column.
    docs = _documents(spark, varied).withColumnRenamed("source", "items")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for per_block in (contamination.WINDOWS_PER_BLOCK, 8):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(contamination, "WINDOWS_PER_BLOCK", per_block)
            got = contamination.find_benchmark_passages(docs, benchmark).collect()
        assert sorted((str(r["doc_id"]), r["n_words"], sum(s["n_words"] for s in r["hit_spans"]), r["items"]) for r in got) == sorted(expected)
    assert contamination.find_benchmark_passages(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


ODD_TEXTS = ["", " ", "a  b   c \n\n d", "it's we'll 'S", "naïve 漢字 😀 ² ٣ \x00\x1c", "<|endoftext|> in a text<|endoftext|>", "ab" * 5000, "=" * 3000, " x" * 2000]


def test_tokens_equal_the_tokenizers_library(spark, vocabulary_path):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(vocabulary_path)
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, None])], "i long, text string")
    encoded = df.withColumn("ids", bpe.token_ids(spark, df["text"], vocabulary_path))
    for row in encoded.withColumn("back", bpe.decoded_text(spark, encoded["ids"], vocabulary_path)).collect():
        assert row["ids"] == reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_texts_are_encoded_and_decoded_in_one_step(spark, vocabulary_path, workdir):
    rows = [(i, t, "note") for i, t in enumerate([*ODD_TEXTS, None, "same", "same"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, Decoded string")
    got = bpe.encode_and_decode(df, vocabulary_path)
    assert got.columns == ["doc_id", "text", "ids", "decoded"] and got.count() == len(rows)
    with_ids = df.withColumn("expected", bpe.token_ids(spark, df["text"], vocabulary_path))
    assert bpe.encode_and_decode(with_ids, vocabulary_path).where("ids != expected or decoded != coalesce(text, '')").isEmpty()
    assert bpe.encode_and_decode(df.limit(0), vocabulary_path).count() == 0
    df.write.parquet(f"{workdir}/documents.parquet")
    for row in jobs.document_tokens(spark, workdir).collect():
        text, ids = rows[row["doc_id"]][1] or "", got.where(f"doc_id = {row['doc_id']}").first()["ids"]
        assert row["n_tokens"] == len(ids) and row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_stream_settles_tokens_for_any_chunks(vocabulary_path):
    with open(vocabulary_path, "rb") as file:
        vocabulary = bpe.load_vocabulary(file.read())
    rng = random.Random(1)
    for letters in ("ab", "etaonhi", "=-"):
        data = "".join(rng.choice(letters) for _ in range(5000)).encode()
        cuts = sorted(rng.sample(range(len(data)), 40))
        chunks = [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)], strict=True)]
        assert list(vocabulary.stream(chunks)) == vocabulary.merge(data)
    assert "".join(bpe.decode_tokens(vocabulary, vocabulary.merge("é".encode()[:1]))) == "�"


def test_repeated_lines(spark):
    block = "one two three four five six\nseven eight nine ten eleven"
    rows = [(3, f"own words\n{block}\nmore"), (1, f"{block}\n\nfirst"), (8, f"first\n{block}\n{block}"), (9, "first\nmore"), (10, None), (11, ""), (None, block)]
    cleaned = lines.remove_repeated_lines(_documents(spark, rows).withColumnRenamed("source", "n_lines"))
    got = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in cleaned.collect()}
    assert got == {3: ("own words\nmore", 2), 1: (rows[1][1], 0), 8: ("first", 4), 9: ("first\nmore", 0), 10: (None, 0), 11: ("", 0), None: (block, 0)}
    assert lines.remove_repeated_lines(_documents(spark, [])).count() == 0


def test_repeated_passage_of_short_lines_known_one_by_one(spark):
    menu = [f"dish {i} with side {i}" for i in range(12)]
    rows = [(i, f"opening {i}\n{line}\nclosing {i}") for i, line in enumerate(menu)]
    rows += [(i, "\n".join([f"guest {i}", *menu, f"bill {i}"])) for i in (50, 51, 52)]
    got = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(_documents(spark, rows)).collect()}
    assert got == dict(rows[:13]) | {i: f"guest {i}\nbill {i}" for i in (51, 52)}


def test_numbers_of_removed_lines(spark):
    block = "one two three four five six\n \t\nseven eight nine ten eleven"
    rows = [(1, block), (2, f"\nown\n{block}\n\nend"), (3, "own"), (4, None)]
    docs = _documents(spark, rows).selectExpr("*", "'x' as removed_lines")
    got = lines.remove_repeated_lines(docs, numbers=True)
    assert {r["doc_id"]: r["removed_lines"] for r in got.collect()} == {1: [], 2: [3, 5], 3: [], 4: []}
    texts = dict(rows)
    for r in got.where("text is not null").collect():  # the numbers lead from each text to its cleaned form
        held = texts[r["doc_id"]].split("\n")
        assert r["text"] == "\n".join(line for i, line in enumerate(held, 1) if i not in r["removed_lines"])


def test_repeated_lines_with_clashing_columns(spark):
    block = "\n".join(f"a line of five words {i}" for i in range(4))
    docs = _documents(spark, [(1, block), (2, f"own\n{block}")]).selectExpr("*", "'x' as doc", "'y' as text_key", "'z' as _gone", "'r' as row", "'f' as found", "0 as N_Lines")
    got = lines.remove_repeated_lines(docs)
    assert got.columns == [*docs.columns[:-1], "n_lines", "n_lines_removed"]
    assert sorted((r["doc_id"], r["text"], r["doc"], r["_gone"], r["row"]) for r in got.collect()) == [(1, block, "x", "z", "r"), (2, "own", "x", "z", "r")]


def test_jobs_take_empty_tables(spark, workdir):
    _documents(spark, []).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    names = {"document_quality": "score", "document_languages": "lang_pred", "document_tokens": "n_tokens", "document_rank_tokens": "n_tokens", "filter_interactions": "shapley"}
    for name, column in names.items():
        result = getattr(jobs, name)(spark, workdir)
        assert column in result.columns and result.count() == 0


def test_shortest_passages_cover_every_long_block():
    rng = random.Random(5)
    for _ in range(300):
        words = [rng.choice([1, 2, 4, 9, 12]) for _ in range(rng.randrange(9))]
        found = lines.shortest_passages(words, 10)
        assert all(sum(words[a : b + 1]) >= 10 for a, b in found)
        for start, end in combinations(range(len(words) + 1), 2):
            if sum(words[start:end]) >= 10:
                inside = [range(a, b + 1) for a, b in found if start <= a and b < end]
                assert {i for r in inside for i in r} == set(range(start, end))


def test_curve_visits_neighbours():
    for columns, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * columns), axis=-1).reshape(-1, columns)
        index = hilbert.curve_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, varied):
    docs = _documents(spark, varied).withColumnRenamed("source", "shard")
    for n in (1, 7, 500):
        rows = hilbert.assign_shards(docs, ["lang", "n_chars", "text"], ["doc_id"], n).collect()
        slots = {}
        for r in rows:
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert len(rows) == len(varied) and all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots.get(i, [])) for i in range(n)]
        assert max(sizes) - min(sizes) <= 1
    assert hilbert.assign_shards(docs.limit(0), ["lang"], ["doc_id"], 4).count() == 0


def test_permutation_is_one_to_one():
    for n in (1, 2, 5, 64, 1000):
        order = training_order.permuted(np.arange(n), n, key=9)
        assert sorted(order) == list(range(n))
    assert (training_order.permuted(np.arange(1000), 1000, 9) != training_order.permuted(np.arange(1000), 1000, 10)).any()


def test_token_shards_round_trip(spark, varied, vocabulary_path, workdir):
    docs = _documents(spark, varied).repartition(3)
    shards = training_order.write_token_shards(docs, f"{workdir}/shards", vocabulary_path, key=4, sequence_tokens=64, sequences_per_shard=10)
    everything = shards.read(0, shards.sequences)
    assert len(everything) == shards.sequences and (shards.read(13, 9) == everything[13:22]).all()
    with open(vocabulary_path, "rb") as file:
        vocabulary = bpe.load_vocabulary(file.read())
    texts, parts = [], {}
    for r in sorted(shards.index.where("doc_id >= 900").collect(), key=lambda r: (r["doc_id"], r["doc_position"])):
        parts.setdefault(r["doc_id"], []).extend(everything[r["slot"]][r["position"] : r["position"] + r["n_tokens"]].tolist())
    for doc, ids in parts.items():
        texts.append((doc, "".join(bpe.decode_tokens(vocabulary, ids)).removesuffix("<|endoftext|>")))
    assert texts == sorted((i, t or "") for i, t in varied if i is not None and i >= 900)
    assert training_order.write_token_shards(docs.limit(0), f"{workdir}/none", vocabulary_path, key=4).sequences == 0


def test_full_cache_keeps_words_that_come_again():
    asked = []

    def encode(keys):
        asked.extend(keys)
        return np.array([len(key) for key in keys], np.int32), np.ones(len(keys), np.int64)

    cache = pair_merging.TokenCache(encode, max_bytes=50 * pair_merging.TokenCache.KEY_BYTES)
    for i in range(100):
        keys = ["often", *("x" * (10 * i + j) for j in range(1, 10)), "often"]
        tokens, counts = cache.tokens_of(keys)
        assert tokens.tolist() == [len(key) for key in keys] and counts.tolist() == [1] * len(keys)
    assert asked.count("often") == 1


def test_sequences_are_cut_from_the_whole_stream():
    sizes = np.array([3, 1, 20, 8, 5])
    starts = np.cumsum(sizes) - sizes + 6
    of, begins, held = training_order._pieces(starts, sizes, 8)
    places = [(i, place) for i, (start, size) in enumerate(zip(starts, sizes, strict=True)) for place in range(start, start + size)]
    assert [(i, place) for i, begin, n in zip(of, begins, held, strict=True) for place in range(begin, begin + n)] == places
    assert (begins // 8 == (begins + held - 1) // 8).all()


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.12).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i + 500, rows[i][1]) for i in range(20)]
    good = len(rows)
    rows += [(600, None), (601, []), (602, [0.0] * 16), (603, [float("nan")] * 16), (604, [None] * 16), (605, [1.0, 2.0]), (606, [float("inf")] * 16)]
    unit = np.array([v for _, v in rows[:good]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    ids = [i for i, _ in rows]
    group = _components(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True)])
    expected = [(i, int(near[k].sum()) - 1 if k < good else 0, group[i], group[i] == i) for k, (i, _) in enumerate(rows)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vectors, "BLOCK_VECTORS", 8)
        got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_urls(spark):
    pages = [
        (1, "https://a.example.net/en/x?q", ""), (2, "http://A.Example.NET/de/", ""), (3, None, None), (4, "no host", ""), (5, "http://net", ""),
        (6, "http://friend.org/", ""), (7, "http://good.org/fr/1#t", "<a href='http://friend.org/x'>"), (8, "http://farm.com/", '<a HREF="//bad.net/">'), (9, "http://bad.net/", ""),
    ]
    judged = host_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), ["example.net/en/", "org/fr/"], ["net/"])
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("a.example.net", "/de/", "net/", "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("net", "", None, "allow"), 6: ("friend.org", "/", None, "allow"), 7: ("good.org", "/fr/1", "org/fr/", "allow"), 8: ("farm.com", "/", None, "block"), 9: ("bad.net", "/", "net/", "block"),
    }


def test_learned_models_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = docs.where("doc_id % 3 = 0")
    known = docs.where("doc_id % 3 != 0")
    found = language.identify_language(held_out, language.learn_languages(known))
    assert found.where("lang = lang_pred").count() >= 0.97 * held_out.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 %",), ("漢字かな交じり文",)], "text string")
    assert [r["lang_pred"] for r in language.identify_language(odd, language.learn_languages(known)).collect()][:3] == ["und"] * 3
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality.learn_quality(known, labels)
    scored = held_out.join(labels, "doc_id").select("quality", quality.quality_score(docs, model, docs["text"]).alias("score")).toPandas()
    assert ((scored["score"] >= 0.5) == (scored["quality"] == 1)).mean() >= 0.9
    assert 0 <= model.score(b"") <= 1


def test_long_texts_of_unlearned_languages_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and length(text) >= 200")
    for unlearned in ("de", "fr"):
        model = language.learn_languages(docs.where(f"lang != '{unlearned}' and doc_id % 2 = 0"))
        found = language.identify_language(docs.where("doc_id % 2 = 1"), model)
        shares = {r[0]: r[1] for r in found.groupBy(found["lang"] == unlearned).agg({"lang_rejected": "count_if"}).collect()}
        sizes = {r[0]: r[1] for r in found.groupBy(found["lang"] == unlearned).count().collect()}
        assert shares[True] >= 0.9 * sizes[True] and shares[False] <= 0.005 * sizes[False], (shares, sizes)


def test_every_language_is_learned_however_few_its_texts(spark):
    rows = [(f"l{i}", f"only text of language {i}") for i in range(20) for _ in range(50)]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"), sample_per_language=5)
    assert sorted(model.languages) == sorted({lang for lang, _ in rows})
