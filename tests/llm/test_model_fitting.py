"""What the trained models take from the documents, and how they learn from it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuecast.llm import language_model, quality_model


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(2)
    model = quality_model.AttentionModel()
    x, starts, y = rng.normal(size=(9, quality_model.WIDTH)), np.array([0, 1, 5]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(x, starts)["score"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, grad in model.gradients(x, starts, y).items():
        weights = model.w[name]
        for at in {tuple(rng.integers(0, weights.shape)) for _ in range(5)}:
            kept = weights[at]
            weights[at] = kept + 1e-5
            above = loss()
            weights[at] = kept - 1e-5
            below = loss()
            weights[at] = kept
            assert grad[at] == pytest.approx((above - below) / 2e-5, rel=1e-4, abs=1e-8), name


def test_a_huge_text_gives_few_passages_from_all_over_it():
    text = b"".join(b"%07d " % i for i in range(400_000))
    rows, some = quality_model.passages(text), quality_model.spread_passages(text, 32)
    assert len(rows) == 3125 and len(some) == 32
    assert (some[0] == rows[0]).all() and (some[-1] == rows[-1]).all()
    assert (quality_model.spread_passages(text[:5000], 32) == quality_model.passages(text[:5000])).all()


def test_few_but_huge_labelled_texts(spark):
    # Made-up documents: prose against symbols.
    good, bad = "The river was calm that morning, and we walked on. ", "#### $$ || && ** "
    docs = spark.range(12).select(F.col("id").alias("doc_id"), F.expr(f"repeat(if(id % 2 = 0, '{good}', '{bad}'), 40000)").alias("text"))
    model = quality_model.fit_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) quality"))
    scored = quality_model.scored_quality(docs, model).collect()
    assert all(r["predicted"] == 1 - r["doc_id"] % 2 for r in scored)


def test_first_fit_takes_few_stretches_from_all_over_a_text(spark):
    size = language_model.SEGMENT
    lengths = [1, size, size + 1, 16 * size, 16 * size + 1, 1000 * size + 5]
    rows = spark.createDataFrame([(n, bytearray(np.arange(n, dtype=np.int32).tobytes())) for n in lengths], "n int, symbols binary")
    for r in rows.select("n", language_model.spread_stretches("symbols", 16).alias("some")).collect():
        parts, n_parts = [np.frombuffer(s, np.int32) for s in r["some"]], -(-r["n"] // size)
        assert len(parts) == min(16, n_parts) and all(p[0] % size == 0 and len(p) <= size for p in parts)
        if n_parts <= 16:
            assert (np.concatenate(parts) == np.arange(r["n"])).all()
        else:
            assert len({int(p[0]) for p in parts}) == 16 and parts[-1][0] >= r["n"] * 14 / 16 - size
