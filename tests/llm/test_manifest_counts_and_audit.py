"""The manifest, token counts and the filter audit against plain Python on small made-up tables."""

import hashlib
import itertools
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from queuecast.llm import filter_audit, manifest, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string, tree string, row long, part string, word string"
CLASH = ("x", "y", 1, "z", "w")  # extra columns under names that the operators use themselves


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "dé", "#x", "漢字", "one", "two", "three", "four"]
    text = lambda: " ".join(rng.choice(words) + str(rng.choice(["", rng.randrange(40)])) for _ in range(rng.choice([0, 3, 49, 50, 80])))
    out = [(i, text(), rng.choice(["en", "en", "en", "fr"]), rng.choice(["a", "b"]), i) for i in range(150)]
    out += [(200 + i, out[i % 5][1], "en", "a", None) for i in range(30)]
    out += [(300, None, None, None, None), (301, "", None, "", 0), (302, "Lone", "", "c", 4), (303, "Sole", "de", "c", 4)]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([r + CLASH for r in rows], DOCS).repartition(4)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climbed(leaves):
    """(top hash, for each leaf its neighbours' (left, right) hashes level by level) of hashes in order."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in enumerate(at):
            start = p // 8 * 8
            paths[i].append(("".join(leaves[start:p]), "".join(leaves[p + 1 : start + 8])))
        leaves = [digest(*leaves[i : i + 8]) for i in range(0, len(leaves), 8)]
        at = [p // 8 for p in at]
    return leaves[0], paths


def expected_manifest(rows):
    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(r[2], []).append(r)
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    tops = {t: climbed([leaf_of(*r) for r in trees[t]]) for t in order}
    root, above = climbed([tops[t][0] for t in order])
    for t, path in zip(order, above):
        for r, own in zip(trees[t], tops[t][1]):
            found = (r[0], r[1] and re.sub("[A-Z]", lambda m: m[0].lower(), r[1]), *r[2:]) if zlib.crc32(str(r[0]).encode()) % 3 == 0 else r
            folded = leaf_of(*found)
            for before, after in own + path:
                folded = digest(before, folded, after)
            proof = digest(*itertools.chain(*own, *path))
            yield r[0], leaf_of(*r), tops[t][0], root, proof, folded, folded == root


@pytest.mark.parametrize("kept", [lambda r: True, lambda r: r[0] < 9, lambda r: r[2] == "de", lambda r: r[2] == "en" and r[0] < 80])
def test_manifest_equals_a_plain_tree(spark, rows, kept, tmp_path):
    some = [r for r in rows if kept(r)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([r + CLASH for r in some], DOCS).repartition(3).write.parquet(path)
    got = sorted(tuple(r) for r in manifest.tampered_documents(spark, str(tmp_path)).collect())
    assert got == sorted(expected_manifest(some))


def test_manifest_of_odd_tables(docs):
    assert manifest.verified_rows(docs.limit(0), {}).collect() == []
    twice = docs.where("doc_id < 3").unionAll(docs.where("doc_id < 3")).withColumn("doc_id", F.expr("nullif(doc_id, 1)"))
    got = manifest.verified_rows(twice, {}).collect()
    assert len(got) == 6 and all(r["verified"] for r in got)


ODD_TEXTS = [
    "a<|endoftext|>b", "<|endoftext|>" * 3, " <|endoftext|> it's", "a  b", "x\n\n y \t z ", "it's 12 34é 漢字 🙂", "՘࢏ a꟏1", "\x1c\x1d a\x85b\xa0 c", "A'll'LL",
]


def test_token_counts_equal_the_library(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    long = [" " * 1_500_000 + "x", "\n" * 1_200_000, "ab" * 300_000]
    texts = [r[1] for r in rows] + ODD_TEXTS + long
    docs = spark.createDataFrame([(i if i else None, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {r["doc_id"]: tuple(r)[1:] for r in token_counts.counted_tokens(docs, path).collect()}
    for i, t in enumerate(texts):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert got[i or None] == (len((t or "").encode()), n, n > 512)
    assert token_counts.counted_tokens(docs.limit(0), path).collect() == []


def test_rare_words_are_counted_too(spark, rows, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON_WORDS", 3)
    test_token_counts_equal_the_library(spark, rows[:20])


def failures(rows):
    for doc_id, text, _, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any((r[1] or "") == text and r[0] < doc_id for r in rows),
        }
        yield doc_id, source or "", {k for k, v in found.items() if v}


def test_filter_audit_equals_running_every_order(spark, docs, rows):
    rng = random.Random(1)
    marks = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows if rng.random() < 0.6]
    labels = spark.createDataFrame(marks + marks[:5] + [(None, 1, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = ({m[0] for m in marks if m[k] == 1} for k in (1, 2))
    failed, expected = list(failures(rows)), []
    for part in {p for _, p, _ in failed}:
        own = [(i, f) for i, p, f in failed if p == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, k in enumerate(order, 1):
                gone = [i for i, f in left if k in f]
                left = [(i, f) for i, f in left if k not in f]
                expected.append([part, "".join(order), step, len(left), len(gone), sum(k in f for _, f in own) - len(gone),
                                 sum(f == {k} for _, f in own), len(good & {*gone}), len(toxic & {*gone})])
    total = {}
    for e in expected:
        key = e[0], e[1][e[2] - 1]
        total[key] = total.get(key, 0) + e[4]
    got = sorted(tuple(r) for r in filter_audit.audited_filters(docs, labels).collect())
    assert got == sorted((*e, total[e[0], e[1][e[2] - 1]]) for e in expected)


def test_filter_audit_of_odd_tables(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(None).cast("int").alias("toxic"))
    assert filter_audit.audited_filters(docs.limit(0), labels).collect() == []
    same = docs.where("doc_id = 0").unionAll(docs.where("doc_id = 0")).unionAll(docs.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    report = filter_audit.audited_filters(same, labels.limit(0)).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["kept"], r["removed"]) for r in report] == [(3, 0)]


def test_filter_audit_never_broadcasts_the_removed_rows(spark):
    failing = spark.createDataFrame([("A", 1, "a", 0, 0), ("B", 1, "a", 1, 0)], "filter string, row long, part string, good long, toxic long")
    plan = filter_audit.removal_counts(failing, "ABCDE")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
