"""The category classifier on held-out days, its saved model, and the topic clusters."""

import tempfile
from qa_analytics.plans import warehouse_reports as W


def test_topic_clusters_cover_every_question_and_repeat_with_the_seed(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = sorted(tuple(r) for r in W.question_topic_clusters(spark, root).collect())
    b = sorted((r.topic, r.n_questions, tuple(r.top_terms)) for r in W.question_topic_clusters(spark, root).collect())
    assert len(a) == 8 and all(r[2] for r in a)
    assert sum(r[1] for r in a) == W.warehouse_dedup_job(spark, root).count()
    assert [(r[0], r[1], tuple(r[2])) for r in a] == b
