"""Every operator on tables with nulls, empty and long texts, repeated rows, no rows and extra columns."""

import os

import pytest

from queuecast.llm import language, language_model, neighbours, packing, pieces, quality_model, quality_rules, simhash, substrings, toxicity
from queuecast.llm.tables import free_name

SCHEMA = "doc_id long, text string, lang string, score double, root long, body string, _id long, n long"
WORDS = "the quick brown fox jumps over a lazy dog and runs far away from here today"
# Made-up documents; the extra columns carry names that the operators use themselves.
ROWS = [
    (1, WORDS, "en", 0.1, 5, "x", 1, 1),
    (1, WORDS, "en", 0.1, 5, "x", 1, 1),
    (2, None, "en", None, None, None, None, None),
    (3, "", None, 0.0, 1, "", 2, 2),
    (None, WORDS + " again", "en", 0.5, 2, "y", 3, 3),
    (4, " \t\n ", "fr", 0.5, 2, "y", 3, 3),
    (5, "mot " * 50_000, "fr", 0.5, 2, "y", 3, 3),
    (6, "漢字かな交じり文🙂" * 700, None, 0.5, 2, "y", 3, 3),
    (7, "1234 !!! ???", None, 0.5, 2, "y", 3, 3),
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "near_duplicates": lambda d, l: simhash.near_duplicate_groups(d),
    "passages": lambda d, l: substrings.without_shared_passages(d),
    "language": lambda d, l: language.identified(d, language.fit_profiles(d)),
    "quality": lambda d, l: quality_model.scored_quality(d, quality_model.fit_quality(d, l)),
    "rules": lambda d, l: quality_rules.judged_documents(d, l),
    "pieces": lambda d, l: pieces.piece_ids(d, tokenizer("piece_bpe_32k.model")),
    "likelihood": lambda d, l: language_model.text_likelihoods(d, d["doc_id"].isNull() | (d["doc_id"] < 6)),
    "toxicity": lambda d, l: toxicity.scored_documents(d, toxicity.fit_toxicity(d, l)),
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(1, 1, 0), (1, 1, 0), (3, 0, 1), (5, None, None), (None, 1, 1), (99, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(docs, labels, name):
    got = OPERATORS[name](docs, labels).collect()
    ids = sorted((r["doc_id"] for r in got), key=str)
    assert ids == sorted((r[0] for r in ROWS), key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_and_no_labels(docs, labels, name):
    assert OPERATORS[name](docs.limit(0), labels.limit(0)).collect() == []


def test_every_row_is_packed(docs):
    pieces_found = packing.packed_pieces(docs, tokenizer("byte_bpe_50k.json")).collect()
    assert {r["doc_id"] for r in pieces_found} == {r[0] for r in ROWS}
    assert sorted(r["doc_id"] for r in pieces_found if r["doc_tokens"] == 1) == [2, 3]
    assert packing.packed_pieces(docs.limit(0), tokenizer("byte_bpe_50k.json")).collect() == []


def test_filters_keep_the_columns(docs, labels):
    for kept in (
        toxicity.clean_documents(docs, labels), quality_rules.passing_documents(docs, labels),
        simhash.one_of_each_group(docs), substrings.without_shared_passages(docs).select(*docs.columns),
    ):
        assert kept.columns == docs.columns
        assert {r["doc_id"] for r in kept.collect()} <= {r[0] for r in ROWS}


def test_near_duplicates_keep_one_of_repeated_rows_and_blank_texts(docs):
    kept = [r["doc_id"] for r in simhash.one_of_each_group(docs).collect()]
    assert kept.count(1) == 1
    assert 2 in kept and 3 not in kept and 4 not in kept


def test_a_near_duplicate_does_not_take_another_text_of_its_id_along(spark):
    rows = [(1, WORDS), (2, WORDS), (2, "an entirely different text that no other document holds in any form")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in kept) == [rows[0], rows[2]]


def test_unusable_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [(50, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]),
            (6, [None, 1.0]), (None, [1.0, 0.0]), (7, [0.0, 3.0]), (100, [1.0]), (8, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, "vec_id % 50 = 0").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(50, 1, 1, 1.0), (50, 2, 2, 1.0), (50, 3, 7, 0.0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), "vec_id % 50 = 0").collect() == []


def test_stages_carry_every_column_unchanged(docs, labels):
    names = {"root": "_key", "body": "_shared", "_id": "_measures", "n": "n_removed_words", "score": "row"}
    named = docs.where("doc_id not in (5, 6)").withColumnsRenamed(names)
    before = {tuple(r[c] for c in names.values()) for r in named.collect()}
    removed = free_name(named, "n_removed_words")
    for stage in (
        lambda d: toxicity.clean_documents(d, labels), lambda d: quality_rules.passing_documents(d, labels), simhash.one_of_each_group,
        lambda d: substrings.without_shared_passages(d, removed_col=removed).select(*d.columns),
    ):
        kept = stage(named)
        assert kept.columns == named.columns
        assert {tuple(r[c] for c in names.values()) for r in kept.collect()} <= before
