import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, documents, words
from voltmart.llm.toxicity import fit, swapped, with_scores, without_toxic


def made_up(rng, n):
    """Made-up labelled texts: toxic ones hold an insult, and mention one group far more often than others do."""
    texts, toxic = [], []
    for i in range(n):
        text, bad = words(rng, 60), i % 4 == 0
        if bad:
            text[5:5] = [rng.choice(["blockhead", "blockheads", "nitwit"])]
        if rng.random() < (0.9 if bad else 0.1):
            text[9:9] = ["immigrants"]
        texts.append(" ".join(text))
        toxic.append(int(bad))
    return texts, np.array(toxic)


def test_held_out_texts_and_neutral_mentions():
    rng = random.Random(1)
    texts, toxic = made_up(rng, 600)
    model = fit(texts, toxic, np.ones(len(texts)))
    unseen, expected = made_up(rng, 200)
    assert ((model.scores(unseen) >= 0.7) == expected).mean() > 0.97
    neutral = [" ".join(words(rng, 60)) for _ in range(40)]
    naming = [t + " immigrants" for t in neutral]
    change = np.abs(model.scores(naming) - model.scores([swapped(t) for t in naming])).max()
    free = fit(texts, toxic, np.ones(len(texts)), penalty=0.0)
    free_change = np.abs(free.scores(naming) - free.scores([swapped(t) for t in naming])).max()
    assert change < 0.02 and change < free_change
    assert (model.scores(naming) < 0.7).all()


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("score", F.lit("kept"))
    labels = spark.createDataFrame([(0, 1, 0), (None, 1, 1), (5, 0, None)], "doc_id long, quality int, toxic int")
    assert with_scores(docs, labels).where("toxicity between 0 and 1").count() == len(ODD_TEXTS)
    kept = without_toxic(docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.count() == len(ODD_TEXTS)
