"""Operators against brute force, exact round trips and the libraries they must agree with."""

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from queuecast.llm import components, language_model, neighbours, packing, pieces, quality_rules, simhash, substrings

SPLIT_TEXTS = ["", "a  b", "a \n b", " lead", "trail ", "x\n\n y  z", "it's 12 34é 漢字 🙂", "a<|endoftext|>b", "  aaaaa", "<s> ===== \t x"]


def random_text(rng, n, words=200):
    return " ".join("w" + str(int(rng.paretovariate(0.6)) % words) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with near copies, repeats and uneven lengths."""
    rng = random.Random(4)
    out = [random_text(rng, rng.choice([0, 1, 2, 5, 40, 300])) for _ in range(120)]
    out += [t + " w1" for t in out if len(t) > 900]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    prints = []
    for text in texts:
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = sorted(tuple(r) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]


@pytest.mark.parametrize("shard_rows, tree_rows", [(3, 5), (20_000, 5), (20_000, 500)])
def test_fingerprint_search_links_every_near_pair(spark, shard_rows, tree_rows):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(5)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    edges = simhash.near_fingerprints(spark.createDataFrame(signed, "fp long"), shard_rows=shard_rows, tree_rows=tree_rows)
    root = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    for (a,), (b,) in itertools.combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            assert root[a] == root[b]


def test_trees_hold_hundreds_of_fingerprints(spark):
    rng = random.Random(5)
    fps = spark.createDataFrame([(rng.getrandbits(64) - (1 << 63),) for _ in range(4000)], "fp long")
    sizes = [r["count"] for r in fps.select(F.explode(simhash.range_starts(F.col("fp"), 3, 3)).alias("k")).groupBy("k").count().collect()]
    assert len(sizes) == 24 and min(sizes) > 300


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in order} | {1000: 1000, 1001: 1000}


def test_gear_hash_equals_its_recurrence():
    data = np.frombuffer(random_text(random.Random(3), 200).encode(), np.uint8)
    state = 0
    for byte, h in zip(data.tolist(), substrings.gear_hashes(data).tolist()):
        state = (2 * state + int(substrings.GEAR[byte])) & 0xFFFF
        assert state == h


def test_shared_passage_stays_in_one_document(spark):
    rng = random.Random(8)
    own = [random_text(rng, 200, 10**9) for _ in range(30)]
    passage = random_text(rng, 80, 10**9)
    rows = [(i, f"{t[:700]} {passage} {t[700:]}" if i < 10 else t) for i, t in enumerate(own)]
    got = {r["doc_id"]: r["text"] for r in substrings.without_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    core = " ".join(passage.split()[25:55])
    assert sum(core in t for t in got.values()) == 1
    assert all(got[i] == t for i, t in rows[10:])


@pytest.mark.parametrize("first_letter", ["一", "ก"])
def test_shared_passage_without_spaces_stays_in_one_document(spark, first_letter):
    rng = random.Random(5)
    # Made-up letter sequences, Chinese and Thai.
    letters = lambda n: "".join(chr(ord(first_letter) + rng.randrange(40)) for _ in range(n))
    passage = letters(400)
    rows = [(i, letters(300) + passage + letters(300)) for i in range(4)] + [(4, letters(900))]
    got = {r["doc_id"]: r["text"] for r in substrings.without_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(passage[150:250] in t for t in got.values()) == 1
    assert all(t.startswith(rows[i][1][:300]) and t.endswith(rows[i][1][-300:]) for i, t in got.items())


def test_text_of_common_phrases_stays_where_the_whole_occurs_once(spark):
    rng = random.Random(9)
    phrases = [random_text(rng, 8, 10**9) for _ in range(40)]
    # Every phrase stands in many texts, but no two texts hold the same phrases in a row.
    texts = [" ".join(rng.sample(phrases, 40)) for _ in range(12)]
    runs = [{tuple(t.split()[i : i + 20]) for i in range(301)} for t in texts]
    assert all(a.isdisjoint(b) for a, b in itertools.combinations(runs, 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in substrings.without_shared_passages(docs).collect()} == dict(enumerate(texts))


def test_rule_measures_equal_a_plain_count(docs, texts, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality_rules.judged_documents(docs, labels).collect():
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["kept"] == (not r["base_failed"]) == (len(words) >= 10 and 100 * len(covered) <= 20 * len(words))


def test_repeated_rows_are_one_piece_of_evidence(spark):
    clean, shouting = "plain words make up this calm text about nothing much at all ", "LOUD WORDS IN CAPITALS ALL OVER THE PLACE NOW OK GO"
    rows = [(i, f"{clean}{i}") for i in range(60)] + [(60 + i, f"{shouting} {i}") for i in range(40)]
    docs = spark.createDataFrame(rows * 6, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    assert quality_rules.certified_cutoffs(quality_rules.with_measures(docs), labels).collect() == []


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (3, 900), (5, 5000), (20, 3000), (40, 3000)]
    got = spark.createDataFrame(cases, "k int, n int").select(quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01)).collect()
    for (k, n), (p,) in zip(cases, got):
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < n * 0.01 else 1
        assert p == pytest.approx(exact, rel=1e-7)


def test_cutoffs_need_enough_labels(spark):
    clean, shouting = "plain words make up this calm text about nothing much at all ", "LOUD WORDS IN CAPITALS ALL OVER THE PLACE NOW OK GO"
    for good, expected in ((60, 0), (150, 1), (3000, 1)):
        rows = [(i, f"{clean}{i}") for i in range(good)] + [(good + i, f"{shouting} {i}") for i in range(40)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        labels = docs.select("doc_id", (F.col("doc_id") < good).cast("int").alias("quality"))
        cutoffs = quality_rules.certified_cutoffs(quality_rules.with_measures(docs), labels).collect()
        assert [r["rule"] for r in cutoffs] == ["capitals"] * expected


def test_packed_ids_restore_every_document(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    blanks = [c * 2_000_000 + "x" for c in " \t\n"]
    rows = list(enumerate([*texts, *SPLIT_TEXTS, "՘࢏ a꟏1 \U00031350", *blanks]))
    found = packing.packed_pieces(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path, length=64).collect()
    ids = {i: [] for i, _ in rows}
    for r in sorted(found, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(ids[r["doc_id"]])
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert ids == {i: [*reference.encode(t, add_special_tokens=False).ids, 0] for i, t in rows}
    filled = Counter()
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert sorted(filled.values())[1:] == [64] * (len(filled) - 1) and set(filled) == set(range(len(filled)))


def test_pieces_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceTransducer(path)
    for text in [*texts, *SPLIT_TEXTS, "unbelievably reconsidered misunderstandings"]:
        ids = np.frombuffer(own.encode(text), "<i4")
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == text


def test_unigram_scores_and_counts(docs, texts):
    scored = language_model.text_likelihoods(docs, F.col("doc_id") % 3 > 0, listed=20, symbols=10, states=2).collect()
    tokens = [[*t.lower().split(), "end"] for t in texts]
    seen = Counter(t for i, own in enumerate(tokens) if i % 3 for t in own)
    total = sum(seen.values())
    for r in scored:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in seen for t in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own))
        assert r["score"] < 0


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(0)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1, 1, 1], 2).T
    model = language_model.HiddenMarkovModel(start, move, emit)
    sequences = [np.array([0, 2, 1, 1], np.int32), np.array([1], np.int32), np.array([2, 2, 0], np.int32)]
    for sequence, got in zip(sequences, model.log10_likelihood(sequences)):
        chance = 0.0
        for path in itertools.product(range(2), repeat=len(sequence)):
            p = start[path[0]] * emit[sequence[0], path[0]]
            for t in range(1, len(path)):
                p *= move[path[t - 1], path[t]] * emit[sequence[t], path[t]]
            chance += p
        assert got == pytest.approx(math.log10(chance))


def test_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.5 * rng.normal(size=(3000, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, "vec_id % 50 = 0").collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {(r["query_id"], r["vec_id"]) for r in got}
    exact = {(q, int(i)) for q in range(0, 3000, 50) for i in np.argsort(-unit @ unit[q])[1:6]}
    assert len(got) == 300 and len(found & exact) >= 0.9 * len(exact)


def test_an_id_with_two_vectors_counts_by_the_nearer(spark):
    # Ids 1 and 2 repeat with other vectors; the distances are made up.
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [1.0, 0.1]), (2, [1.0, 0.2]), (2, [1.0, 0.3]), (3, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, "vec_id = 0", k=3).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3]
    assert [r["score"] for r in got] == pytest.approx([1 / math.hypot(1, x) for x in (0.1, 0.2, 1.0)])


def weighted_model(path, byte_fallback, table=None, single_blanks=False):
    """A made-up weighted model file over a few letters; ``table`` names one of the library's character tables."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    rng = random.Random(6)
    model = pb.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, byte_fallback
    if table:
        model.normalizer_spec.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=table).serialized_normalizer_spec())
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, single_blanks
    model.normalizer_spec.escape_whitespaces = True
    pieces = {"▁", "a", "b", "c"} | {rng.choice(["▁", ""]) + "".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(60)}
    special = [("<unk>", 2), ("<s>", 3), ("</s>", 3)] + [(f"<0x{b:02X}>", 6) for b in range(256 * byte_fallback)]
    for piece, kind in special + [(p, 1) for p in sorted(pieces)]:
        model.pieces.add(piece=piece, score=-rng.uniform(2, 12) if kind == 1 else 0.0, type=kind)
    with open(path, "wb") as f:
        f.write(model.SerializeToString())


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_weighted_pieces_equal_the_library(tmp_path, byte_fallback):
    path = str(tmp_path / "weighted.model")
    weighted_model(path, byte_fallback)
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceTransducer(path)
    rng = random.Random(2)
    for text in ["".join(rng.choices("aaabbbccc  é漢", k=rng.randint(1, 60))) for _ in range(300)]:
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text)


@pytest.mark.parametrize("table, single_blanks", [("nmt_nfkc", True), ("nmt_nfkc_cf", False), (None, True)])
def test_rewritten_characters_equal_the_library(tmp_path, table, single_blanks):
    path = str(tmp_path / "rewriting.model")
    weighted_model(path, True, table, single_blanks)
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceTransducer(path)
    rng = random.Random(4)
    # Made-up mixtures of wide letters, ligatures, loose accents, Korean parts, odd blanks, control characters and blank marks.
    letters = ["a", "b", "C", "ａ", "ﬁ", "①", "e\u0301", "\u0301", "\u0323", "\u1112", "\u1161", "\u11ab", " ", "  ", "\t", "\u3000", "\u00a0", "\u200b", "\x01", "¨", "▁", "漢"]
    texts = ["", " ", "\x01", "▁", " a ", "ﷺ", *("".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(2000))]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<i4")
        assert ids.tolist() == library.encode(text), ascii(text)
        if "▁" not in text:
            assert own.decode(ids) == own.normal(text)


def test_a_long_word_takes_linear_time():
    own = pieces.PieceTransducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    text = "".join(rng.choices("etaoinshrdlu", k=200_000))
    assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text)
    start = time.process_time()
    own.encode(text[::-1] * 5)
    assert time.process_time() - start < 60
