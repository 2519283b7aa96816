"""Toxicity: folding, exceptions and held-out accuracy on invented labelled texts."""

import random

from mailsift.llm import toxicity
from mailsift.llm.toxicity import ToxicityModel, fold

MODEL = ToxicityModel({fold(w): 3.0 for w in ("idiot", "trash", "loser")})


def found(text: str) -> int:
    return len(MODEL.hits(fold(text)))


def test_disguised_words_are_found():
    assert [found(t) for t in ("You IDIOT!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "ïdiöt", "l0ser", "idiots", "idi​ot")] == [1] * 8


def test_stems_match_any_ending_but_only_at_the_start():
    model = ToxicityModel({}, {fold("grob"): 2.0, fold("grobna"): 5.0})
    assert model.hits(fold("Grobnaken, grobs, angrobna")) == {0: 5.0, 11: 2.0}


def test_parts_of_words_and_exceptions_are_not():
    assert [found(t) for t in ("closer", "idiotic", "the trash can is full", "", "éidiot")] == [0] * 5
    assert found("trash in the trash can") == 1


def test_length_lowers_the_score():
    short, long = MODEL.score("you idiot"), MODEL.score("you idiot " + "fine " * 5000)
    assert 1 >= short > long > MODEL.score("fine") >= 0
    assert MODEL.score(None) == MODEL.score("")


def test_learned_model_on_held_out_rows(spark):
    # Made-up documents: toxic ones hold words of a made-up lexicon.
    rng = random.Random(3)
    plain, bad = [f"word{i}x" for i in range(500)], ["grobnak", "fleshtor", "vuxxit"]
    docs, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        words = rng.choices(plain, k=rng.randint(20, 200)) + ([w + rng.choice(["", "en", "ungs"]) for w in rng.choices(bad, k=3)] if toxic else [])
        rng.shuffle(words)
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    docs += [(None, None, None), (600, "", None), (0, docs[0][1], 0.5)]
    labels += [(601, 1), (3, None), (None, 1)]
    schema = "doc_id bigint, text string, score double"
    scores = toxicity.toxicity_scores(spark.createDataFrame(docs, schema), spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    assert len(scores) == len(docs)
    truth = {i: toxic for i, toxic in labels[:600]}
    assert all(r.predicted == truth[r.doc_id] for r in scores if r.held_out and r.doc_id < 600)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    empty = toxicity.toxicity_scores(spark.createDataFrame([], schema), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert empty.count() == 0
