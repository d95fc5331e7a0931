from collections import Counter

import numpy as np

from tallyhouse.llm import quality_model


def test_accuracies_and_share_are_recovered_from_votes_alone():
    # Made-up labellers with known chances of a vote: silent, bad, good; on bad and on good documents.
    rng = np.random.default_rng(8)
    how = np.array([[[.3, .6, .1], [.2, .02, .78]], [[.1, .5, .4], [.1, .05, .85]], [[.5, .4, .1], [.4, .05, .55]],
                    [[0, .7, .3], [0, .2, .8]], [[.2, .5, .3], [.6, .1, .3]]])
    good = rng.random(60_000) < 0.7
    votes = np.stack([np.where(good, rng.choice(3, len(good), p=own[1]), rng.choice(3, len(good), p=own[0])) for own in how], 1)
    codes = votes @ 3 ** np.arange(5)[::-1]
    found = quality_model.weigh_labellers(Counter(codes.tolist()), 5)
    assert abs(found.good_share - good.mean()) < 0.03
    truth = np.where(good, 2, 1)[:, None]
    accuracy = (votes == truth).sum(0) / (votes > 0).sum(0)
    assert np.abs(found.accuracy - accuracy).max() < 0.03
    guessed = np.array([found.chances[c] for c in codes.tolist()]) > 0.5
    assert (guessed == good).mean() > 0.9


def test_labellers_disagree_on_real_text():
    # Plain prose with too many symbols: one labeller objects, others approve.
    data = np.frombuffer(b"one ### two ### three ### four ### five. ", np.uint8)
    digits = int(quality_model._votes(data, np.array([0, len(data)]))[0]) // 3 ** np.arange(len(quality_model.LABELLERS)) % 3
    assert {1, 2} <= set(digits.tolist())


def test_empty_table_gives_an_empty_one(spark):
    assert quality_model.score_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
