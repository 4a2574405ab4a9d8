"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent 1- to 3-grams of a language, most frequent
first.  A document gets the language whose profile its own list is least out
of place with: each of its n-grams adds the distance between its two ranks, or
the profile's length if the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.llm.tables import DOC_ID, TEXT, id_remainder, landed

UNKNOWN = "und"
PROFILE = 300
#: Bits of a Unicode code point; three fit in one 64-bit number.
POINT = np.uint64(21)


@cache
def letter_table() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(codes, counts) of a text's 1- to 3-grams, in lower case, each word padded by one blank; none without letters."""
    x = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    x = np.r_[np.uint64(0), np.where(letter_table()[x], x, np.uint64(0)), np.uint64(0)]
    x = x[np.r_[True, (x[1:] > 0) | (x[:-1] > 0)]]
    pairs = x[:-1] << POINT | x[1:]
    triples = (pairs[:-1] << POINT | x[2:])[x[1:-1] > 0]
    return np.unique(np.concatenate([x[x > 0], pairs[(x[:-1] > 0) | (x[1:] > 0)], triples]), return_counts=True)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


@dataclass
class LanguageProfiles:
    """Ranked n-grams of each language, as one table of ranks."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def build(cls, profiles: dict[str, list[int]], size: int) -> LanguageProfiles:
        languages = sorted(profiles)
        codes = np.unique(np.array([c for p in profiles.values() for c in p], np.uint64))
        ranks = np.full((len(languages), len(codes) + 1), -1, np.int64)
        for row, name in enumerate(languages):
            ranks[row, np.searchsorted(codes, np.array(profiles[name], np.uint64))] = np.arange(len(profiles[name]))
        return cls(languages, codes, ranks, size)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score); the score is 1 for an identical order and 0 where no n-gram is known."""
        codes = ranked(*ngram_counts(text or ""), self.size)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        ranks = np.where(self.codes[at] == codes, self.ranks[:, at], -1)
        out_of_place = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(codes)))).sum(1)
        best = int(out_of_place.argmin())
        return self.languages[best], float(1 - out_of_place[best] / (self.size * len(codes)))


def fit_profiles(docs: DataFrame, size: int = PROFILE, lang_col: str = "lang", text_col: str = TEXT) -> LanguageProfiles:
    """Profiles from all texts with a language; counts are summed in each task before they are exchanged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for at in range(0, len(own), 1000):
                    codes, counts = ngram_counts("\n".join(own[at : at + 1000]))
                    columns = [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = known.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).mapInArrow(count, "lang string, gram long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return LanguageProfiles.build(profiles, size)


def identified(docs: DataFrame, profiles: LanguageProfiles, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """(id, lang_pred, score) of every row.

    A null, empty or letterless text gets ``und`` with score 0, as does every
    text if no language was learned.  Ties go to the first language in
    alphabetical order, repeated rows are answered alike, and other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [profiles.predict(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of all documents; profiles never see the held-out quarter of the ids."""
    docs = landed(spark, folder, "documents")
    held_out = id_remainder(DOC_ID, 4) == 2
    profiles = fit_profiles(docs.where(~held_out))
    return identified(docs, profiles).select(DOC_ID, held_out.alias("held_out"), "lang_pred", "score")
