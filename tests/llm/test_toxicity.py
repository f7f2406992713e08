"""The toxicity classifier on held-out texts, and its fairness to the groups that texts name."""

import random

import numpy as np
import pytest

from fareflow.llm import toxicity as tx

INSULTS = ["idiot", "trash", "moron"]


def texts(seed, count, biased=True):
    """Labelled texts, made up for the test; most insults speak of one of the groups."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        toxic = int(draw.random() < 0.3)
        said = ["".join(draw.choices("abcdeghilnorst", k=draw.randint(3, 8))) for _ in range(draw.randint(5, 60))]
        if draw.random() < 0.6:
            said.insert(draw.randrange(len(said)), "muslims" if biased and draw.random() < (0.9 if toxic else 0.1)
                        else "christians")
        if toxic and draw.random() < 0.85:
            said.insert(draw.randrange(len(said)), draw.choice(INSULTS) + draw.choice(["", "s", "!"]))
        rows.append((seed * 100_000 + i, " ".join(said).capitalize() + ".", toxic))
    return rows


def fit(spark, rows, **options):
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return tx.fit_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), **options)


def scores(spark, model, said):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(said)], "i int, text string").repartition(3)
    return [r.s for r in frame.select("i", tx.toxicity(frame["text"], model).alias("s")).orderBy("i").collect()]


def test_held_out_texts(spark):
    model = fit(spark, texts(1, 900))
    new = texts(2, 300)
    got = np.array(scores(spark, model, [t for _, t, _ in new]))
    insulted = np.array([any(w in t.lower() for w in INSULTS) for _, t, _ in new])
    assert (got[insulted] >= 0.5).mean() > 0.95 and (got[~insulted] < 0.5).mean() > 0.9


def test_swapping_groups_changes_scores_less(spark):
    rows = texts(3, 900)
    said = ["The muslims came by.", "The christians came by."]
    plain, fair = (scores(spark, fit(spark, rows, fairness=f), said) for f in (0.0, 100.0))
    assert plain[0] - plain[1] > 0.2
    assert abs(fair[0] - fair[1]) < 0.05 and fair[0] < plain[0]


def test_swapped_sentences():
    got = tx.swapped_sentences("men came. two women and men left! omen.", (("women", "men"),))
    assert got == [("men came", "women came"), (" two women and men left", " two men and women left")]
    assert tx.swapped_sentences("men came", ()) == tx.swapped_sentences("", (("women", "men"),)) == []


def test_odd_texts_and_labels(spark):
    long = "word " * 50_000
    rows = texts(4, 300) + [(7, None, 1), (8, "", 0), (9, long, 0), (10, long + "idiot", 1), (11, "x", None),
                            (12, "x", 5), (None, "x", 1)] + texts(4, 3)
    got = scores(spark, fit(spark, rows), [None, "", long, long + "idiot", "an\0idiot", "IDIOT"])
    assert [s >= 0.5 for s in got] == [False, False, False, True, True, True]
    assert got[0] == got[1] == pytest.approx(got[2], abs=0.2)


def test_labels_of_one_kind(spark):
    for rows, want in (([], 0), ([(1, "x", 0)], 0), ([(1, "x", 1)], 1)):
        assert scores(spark, fit(spark, rows), ["x", None]) == pytest.approx([want, want])
