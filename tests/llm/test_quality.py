import numpy as np

from rosterflow.llm.quality import STATISTICS, Discriminant, fit, of_quality, quality_scores


def test_held_out_accuracy(docs, labels):
    rows = quality_scores(docs, labels).join(labels, "doc_id").filter("held_out").collect()
    good = [r["predicted"] for r in rows if r["quality"] == 1]
    bad = [r["predicted"] for r in rows if r["quality"] == 0]
    assert len(bad) >= 5
    assert np.mean(good) >= 0.97 and np.mean(bad) <= 0.2


def test_scores_do_not_depend_on_other_columns(docs, labels):
    from pyspark.sql import functions as F
    shown = docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("x")})
    assert quality_scores(docs, labels).exceptAll(quality_scores(shown, labels)).count() == 0


def test_odd_documents(docs, labels, odd_docs):
    both = docs.unionByName(odd_docs.select(docs.columns))
    rows = quality_scores(both, labels).collect()
    assert len(rows) == both.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    kept = of_quality(both, labels)
    assert kept.columns == docs.columns
    assert kept.filter("trim(coalesce(text, '')) = ''").count() == 0
    assert of_quality(both, labels).count() > 0.7 * both.count()


def test_discriminant_equals_the_normal_densities(spark):
    rng = np.random.default_rng(2)
    size = len(STATISTICS)
    rows = [(k, (rng.normal(size=size) * (1 + k) + k).tolist()) for k in (0, 1) for _ in range(400)]
    model = fit(spark.createDataFrame(rows, "label int, statistics array<double>"))
    assert isinstance(model, Discriminant)
    x = np.array([r[1] for r in rows[::97]])
    covariances = np.linalg.inv(np.einsum("cij,cik->cjk", model.factors, model.factors))
    logs = [-0.5 * np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m) - 0.5 * np.linalg.slogdet(c)[1] + np.log(0.5)
            for m, c in zip(model.means, covariances)]
    assert np.allclose(model.scores(x), 1 / (1 + np.exp(logs[0] - logs[1])))


def test_no_documents_or_no_labels(docs, labels, odd_docs):
    assert quality_scores(docs.limit(0), labels).collect() == [] and of_quality(docs.limit(0), labels).collect() == []
    scores = {r["score"] for r in quality_scores(odd_docs, labels.filter("quality = 1")).collect()}
    assert scores == {0.0, 0.5}
    assert of_quality(odd_docs, labels.limit(0)).count() == odd_docs.filter(odd_docs["text"].rlike(r"\S")).count()
