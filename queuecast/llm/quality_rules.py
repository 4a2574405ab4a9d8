"""Quality rules whose cutoffs are certified on labelled documents.

A document fails a rule when one of its measures exceeds a cutoff.  A cutoff
is used only if labelled good documents show, by an exact binomial test, that
the rules of its stratum reject at most an agreed share of good documents.
Cutoffs are tested in a fixed order, each including those before it, up to the
first failure; that takes one error level however many cutoffs there are.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.tables import DOC_ID, TEXT, landed, written

SPACE = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
MEASURES = "_measures"

#: Measures in which bad documents score high, as shares of the text they describe.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
}
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
#: Order in which the rules are tested together, from the mildest cutoff: prose holds hardly any symbols, so these come first.
STEPS = sorted(((rule, cutoff) for rule in RULES for cutoff in CUTOFFS), key=lambda s: (s[0] != "symbols", -s[1]))
#: Documents of different length repeat and shout at different rates, so each length class has its own cutoffs.
STRATUM = "case when n_words < 100 then 'short' when n_words < 1000 then 'medium' else 'long' end"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the text holds at least twice."""
    last = F.size(words) - (window - 1)
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
        lambda i: F.struct(F.xxhash64(F.slice(words, i, window)).alias("h"), i.alias("i")),
    )

    def starts_of_repeats(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1), s + window) - s)
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    counted = _let(F.sort_array(_let(F.sort_array(windows), starts_of_repeats)), covered)
    return F.when(last > 1, counted).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """Struct of word, symbol, capital, line and repetition counts of a text; null counts as empty."""

    def count(text: Column) -> Column:
        without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
        words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
        return _let(F.struct(words.alias("words"), lines.alias("lines")), lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            (F.length(text) - without(SPACE_CHARS)).cast("long").alias("word_chars"),
            without(SYMBOLS).cast("long").alias("n_symbols"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            _let(x["words"], lambda words: repeated_words(words)).alias("n_repeat_words"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            without(CAPITALS).cast("long").alias("n_capitals"),
        ))

    return _let(F.coalesce(text.cast("string"), F.lit("")), count)


def base_failed(m: str = MEASURES) -> Column:
    """Fewer than 10 words, or more than a fifth of the words in repeated windows."""
    return F.expr(f"{m}.n_words < 10 or 100 * {m}.n_repeat_words > 20 * {m}.n_words")


def _of(expression: str, m: str = MEASURES) -> Column:
    """A rule or stratum expression over the fields of a measures column."""
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"):
        expression = expression.replace(name, f"{m}.{name}")
    return F.expr(expression)


def log_factorial(x: Column) -> Column:
    """ln(x!) by Stirling's series, shifted by eight so that it is exact to double precision."""
    z = x + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum((F.log(x + float(i)) for i in range(1, 9)), F.lit(0.0))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), where k lies below the mean; 1 elsewhere.

    Terms are added downwards from k by their exact ratio.  They fall at least
    as fast as a normal tail, so ten standard deviations hold every digit.
    """
    k, n = k.cast("double"), n.cast("double")
    top = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log1p(-rate)
    steps = F.least(k, F.ceil(10 * F.sqrt(n * rate)) + 60).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, j: Column) -> Column:
        i = k - j + 1
        term = state["term"] * i / (n - i + 1) * ((1 - rate) / rate)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    span = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(span, start, add, lambda s: s["total"])
    return F.when(k < n * rate, F.least(F.exp(top) * total, F.lit(1.0))).otherwise(F.lit(1.0))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = 0.04, error: float = 0.05,
                      id_col: str = DOC_ID) -> DataFrame:
    """(stratum, rule, cutoff): the cutoffs proven to reject few good documents.

    ``labels`` holds (id, quality 0 or 1); other values are ignored.  An id
    counts once, however many rows or labels it has, as bad if any label says
    so.  ``false_rejection`` is
    the largest share of good documents that all rules of a stratum together
    may reject.  It is proven in two ways: jointly, for everything that the
    cutoffs up to a step of ``STEPS`` reject, which about 120 good documents
    can show; and singly, with an even part of the share for each rule, which
    needs more of them but lets no rule stand in another's way.  Each stratum
    uses the way that rejects more bad documents net of good ones.  ``error``
    is the chance that any certified cutoff breaks its bound, split between
    strata and ways.  Of the certified cutoffs, each stratum and rule keeps the
    one that rejects most bad documents net of good ones; on a tie the most
    lenient.  With few or no labels nothing can be certified and the result is
    empty.
    """
    marks = labels.where("quality in (0, 1)").groupBy(F.col(id_col).alias("_id")).agg(F.min("quality").alias("good"))
    passed = measured.where(~base_failed()).select(F.col(id_col).alias("_id"), MEASURES)
    tests = F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"),
                 (_of(RULES[rule]) > cutoff).alias("over"))
        for i, (rule, cutoff) in enumerate(STEPS)
    ])
    first = F.get(F.filter("tests", lambda t: t["over"]), F.lit(0))["step"]
    # Repeated rows of an id are one document, so they are evidence once.
    once = passed.join(marks, "_id").groupBy("_id").agg(F.min(MEASURES).alias(MEASURES), F.min("good").alias("good"))
    tested = once.select(_of(STRATUM).alias("stratum"), "good", tests.alias("tests"))
    counts = tested.select("stratum", "good", first.alias("first"), F.explode("tests").alias("test")).groupBy(
        "stratum", "test.rule", "test.cutoff"
    ).agg(
        F.sum("good").alias("n"),
        F.sum(F.when(F.col("test.over"), F.col("good")).otherwise(0)).alias("k"),
        F.sum(F.when(F.col("first") <= F.col("test.step"), F.col("good")).otherwise(0)).alias("k_so_far"),
        F.sum(F.when(F.col("test.over"), 1 - F.col("good")).otherwise(0)).alias("caught"),
    )
    # Later steps and stricter cutoffs reject no fewer documents, so all that pass stand before the first failure.
    level = error / (3 * 2)
    jointly = binomial_tail(F.col("k_so_far"), F.col("n"), false_rejection) <= level
    singly = binomial_tail(F.col("k"), F.col("n"), false_rejection / len(RULES)) <= level / len(RULES)
    ways = F.explode(F.array(F.when(jointly, "jointly"), F.when(singly, "singly"))).alias("way")
    sound = counts.where("n > 0 and caught > k").select("*", ways).where("way is not null")
    best = F.max(F.struct((F.col("caught") - F.col("k")).alias("net"), F.col("cutoff").alias("cutoff"))).alias("best")
    sets = sound.groupBy("stratum", "way", "rule").agg(best).groupBy("stratum", "way").agg(
        F.sum("best.net").alias("net"), F.collect_list(F.struct("rule", "best.cutoff")).alias("cutoffs")
    )
    chosen = sets.groupBy("stratum").agg(F.max_by("cutoffs", F.struct("net", "way")).alias("cutoffs"))
    return chosen.select("stratum", F.inline("cutoffs"))


def with_measures(docs: DataFrame, text_col: str = TEXT) -> DataFrame:
    return docs.withColumn(MEASURES, measures(F.col(text_col)))


def verdict(cutoffs: DataFrame) -> Column:
    """True where a measured document passes the base rules and every certified cutoff of its stratum.

    The cutoffs are at most one row for each stratum and rule.
    """
    failed = base_failed()
    for row in cutoffs.collect():
        failed = failed | ((_of(STRATUM) == row["stratum"]) & (_of(RULES[row["rule"]]) > row["cutoff"]))
    return ~failed


def judged_documents(docs: DataFrame, labels: DataFrame, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """Measures, base verdict and final verdict of every row.

    A null or empty text has no words and fails the base rules.  Repeated rows
    are judged alike, rows with a null id are judged but never used as labelled
    evidence, an empty table gives an empty result and other columns are
    ignored.
    """
    measured = written(with_measures(docs.select(id_col, text_col), text_col).select(id_col, MEASURES), "measures")
    kept = verdict(certified_cutoffs(measured, labels, id_col=id_col))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(
        id_col, *[F.col(f"{MEASURES}.{c}") for c in counts], base_failed().alias("base_failed"), kept.alias("kept")
    )


def passing_documents(docs: DataFrame, labels: DataFrame, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """The input rows that pass, unchanged; see ``judged_documents`` for how odd rows are judged."""
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    measured = written(docs.select(whole, measures(F.col(text_col)).alias(MEASURES)), "measured")
    evidence = measured.select(F.col("row")[id_col].alias(id_col), MEASURES)
    return measured.where(verdict(certified_cutoffs(evidence, labels, id_col=id_col))).select("row.*")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents, with cutoffs certified on the quality labels."""
    return judged_documents(landed(spark, folder, "documents"), landed(spark, folder, "labels"))
