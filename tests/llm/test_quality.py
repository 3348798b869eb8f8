import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelake.llm.quality import QualityModel, describe, is_held_out, learn_quality, quality_score
from tests.llm.rows import documents, odd_documents, sentence


def junk(seed):
    return " ".join(w for word in sentence(seed, 12).split() for w in [word] * 12) if seed % 2 else \
        " | ".join(sentence(seed, 60).split())


def test_held_out_rows_are_told_apart(spark):
    docs = documents(spark, [junk(i) if i % 4 == 0 or i % 4 == 1 else sentence(i, 90) for i in range(400)])
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 < 2, 0).otherwise(1).alias("quality"))
    model = learn_quality(docs, labels)
    rows = docs.where(is_held_out("doc_id")).select("doc_id", quality_score(model).alias("score")).collect()
    assert len(rows) > 40
    assert all((r.score >= 0.5) == (r.doc_id % 4 >= 2) for r in rows)


def test_scores_equal_a_plain_vote_of_the_nearest():
    texts = [junk(i) if i % 3 else sentence(i, 60) for i in range(150)]
    model = QualityModel.fit(describe(texts), np.array([int(i % 3 == 0 or i % 7 == 0) for i in range(150)]))
    asked = [junk(i) if i % 2 else sentence(i, 30) for i in range(900, 960)]
    for text, score in zip(asked, model.score(asked), strict=True):
        own = (model.weigh(describe([text]))[0] @ model.axes).tolist()
        length = math.sqrt(sum(x * x for x in own))
        cosines = [sum(a * b for a, b in zip(own, example, strict=True)) / length for example in model.vectors.tolist()]
        nearest = sorted(range(150), key=lambda i: -cosines[i])[: model.neighbours]
        weights = [max(cosines[i], 0) ** model.sharpness for i in nearest]
        vote = sum(w * model.labels[i] for w, i in zip(weights, nearest, strict=True)) / sum(weights)
        assert score == pytest.approx(vote, abs=1e-3)


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (None, 1), (6, None)], "doc_id bigint, quality int")
    for some in (labels, labels.limit(0)):
        scores = [r.s for r in docs.select(quality_score(learn_quality(docs, some)).alias("s")).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(quality_score(learn_quality(docs.limit(0), labels))).count() == 0
