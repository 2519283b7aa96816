"""Subword lattices and token counts against an enumeration of all segmentations."""

import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from mailsift.llm import lm_scores, token_counts
from mailsift.llm.subwords import WORD_START, load_subwords

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PIECES = {"▁a": -1.0, "▁": -2.0, "a": -1.5, "ab": -2.0, "b": -1.0, "▁ab": -3.0, "bab": -1.2}
BYTE = -9.0


def segmentations(text: str) -> list[list[float]]:
    if not text:
        return [[]]
    found = [[PIECES[text[:k]], *rest] for k in range(1, len(text) + 1) if text[:k] in PIECES for rest in segmentations(text[k:])]
    return found or [[BYTE] * len(text[0].encode()) + rest for rest in segmentations(text[1:])]


def test_word_probability_sums_all_segmentations():
    words = ["", "a", "b", "ab", "abab", "aab", "babab", "aéb", "abb"]
    found = lm_scores.Lattice(PIECES, BYTE).log_probabilities(words)
    for word in words:
        assert math.isclose(found[word], math.log(sum(math.exp(sum(s)) for s in segmentations(WORD_START + word))))


def test_token_count_is_that_of_the_best_segmentation():
    words = ["a", "b", "ab", "abab", "aab", "babab", "aéb", "abb"]
    found = token_counts.TokenCounter(PIECES, BYTE).count(words)
    for word in words:
        ways = segmentations(WORD_START + word)
        best = max(map(sum, ways))
        assert found[word] in {len(s) for s in ways if math.isclose(sum(s), best)}


def test_token_counts_match_a_unigram_tokenizer(spark):
    scores, byte_score = load_subwords(PATH)
    assert math.isclose(sum(map(math.exp, scores.values())) + 256 * math.exp(byte_score), 1)
    tokenizer = Tokenizer(models.Unigram([*scores.items(), ("<unk>", -50.0)], len(scores), False))
    rng = random.Random(3)
    pieces = [p.strip(WORD_START) for p in scores if p.strip(WORD_START).isalpha()]
    texts = [" ".join("".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(30)) for _ in range(40)]
    rows = [*enumerate(texts), (100, None), (101, " \n "), (None, texts[0]), (0, texts[0])]
    got = token_counts.token_counts(spark.createDataFrame(rows, "doc_id bigint, text string"), PATH).collect()
    count = lambda t: sum(len(tokenizer.encode(WORD_START + w).ids) for w in (t or "").split())
    assert sorted(map(tuple, got), key=str) == sorted(((i, len((t or "").split()), count(t)) for i, t in rows), key=str)
    assert token_counts.token_counts(spark.createDataFrame([], "doc_id bigint, text string"), PATH).count() == 0


def test_scores_and_unigram_baseline(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "COMMON_WORDS", 3)  # the other words go through the join
    rows = [(1, "The cat sat on the mat"), (2, "the dog\tsat"), (3, "a zebra sat, the"), (4, None), (5, "the " * 500), (None, "cat"), (1, "The cat sat on the mat")]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id bigint, text string, score double")
    got = lm_scores.lm_scores(docs, F.col("doc_id") != 3, PATH).collect()
    split = lambda t: (t or "").encode().lower().split() + [b""]
    counts = Counter(w for i, t in rows if i not in (3, None) for w in split(t))
    n, v = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in split(t))
    want = sorted(((i, len(split(t)), sum(w in counts for w in split(t)), n, round(base(t), 6)) for i, t in rows), key=str)
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got), key=str) == want
    assert all(r.score < 0 for r in got)
    assert lm_scores.lm_scores(docs.limit(0), F.lit(True), PATH).count() == 0


def test_every_repeated_word_has_its_learned_probability(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("bcdfghjklmnpqrstvwxz", k=12)) for _ in range(60_000)})
    training = [(-1 - i, " ".join(words[i : i + 1000] * 2)) for i in range(0, len(words), 1000)]
    docs = spark.createDataFrame([*training, *enumerate(words[::10])], "doc_id bigint, text string")
    scores = [r.score for r in lm_scores.lm_scores(docs, F.col("doc_id") < 0, PATH).collect() if r.doc_id >= 0]
    assert len(scores) == len(words[::10]) and max(scores) - min(scores) < 0.1
    # Each of over 50,000 words may also begin others: longer words are likelier than without them.
    longer = [(i, f"{w}ing") for i, w in enumerate(words[::500])] + [(1000 + i, f"{w[::-1]}ing") for i, w in enumerate(words[::500])]
    docs = spark.createDataFrame([*training, *longer], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in lm_scores.lm_scores(docs, F.col("doc_id") < 0, PATH).collect()}
    assert all(score[i] > score[1000 + i] + 3 for i in range(len(words[::500])))


def test_scores_equal_a_sum_over_all_segmentations(spark, monkeypatch):
    """From end to end: pieces learned and words scored by enumeration, with words that begin others."""
    public, byte_score = load_subwords(PATH)
    rng = random.Random(8)
    stems = ["qu", "quz", "quzx", "vlo", "vlok", "w"]
    words = ["".join(rng.choices(stems, k=rng.randint(1, 3))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=12)) for _ in range(25)]
    training, held_out = texts[:18], texts[18:]
    counts = Counter(w for t in training for w in t.split())
    begins = {WORD_START + w: math.log(n / (counts.total() + len(training))) for w, n in counts.items() if n > 1 and WORD_START + w not in public}

    def ways(text, scores, start=0):
        """Score and pieces of each segmentation; ``begins`` only stand at the start."""
        if start == len(text):
            return [(0.0, [])]
        found = []
        for end in range(start + 1, len(text) + 1):
            piece = text[start:end]
            score = scores.get(piece) if piece in public or start == 0 else None
            if score is not None:
                found += [(score + s, [piece, *p]) for s, p in ways(text, scores, end)]
        return found

    used = Counter(p for w in counts for p in max(ways(WORD_START + w, public | begins))[1])
    total = math.log(sum(n - 1 for n in counts.values()) + used.total() + len(training) + 0.5 * (len(public) + len(begins) + 257))
    learned = {p: math.log(used[p] + 0.5) - total for p in public | begins}

    def word_score(w):
        p = sum(math.exp(s) for s, _ in ways(WORD_START + w, learned))
        return math.log10(p + max(0, counts[w] - 1) / math.exp(total))

    end = (math.log(len(training) + 0.5) - total) / math.log(10)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    for _ in range(2):
        got = {r.doc_id: r.score for r in lm_scores.lm_scores(docs, F.col("doc_id") < 18, PATH).collect()}
        assert all(math.isclose(got[18 + i], end + sum(map(word_score, t.split())), rel_tol=1e-9) for i, t in enumerate(held_out))
        monkeypatch.setattr(lm_scores, "RANGE_WORDS", 4)  # many ranges, whose first words begin with words before them
        monkeypatch.setattr(lm_scores, "SAMPLED_WORDS", 2)


def test_held_out_text_is_likelier_than_its_letters_shuffled(spark):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("tele", "micro", "auto", "photo") for b in ("graph", "scope", "phone", "mat")]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(30)]
    shuffled = [" ".join("".join(rng.sample(w, len(w))) for w in t.split()) for t in texts[20:]]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(shuffled, 100)], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in lm_scores.lm_scores(docs, F.col("doc_id") < 20, PATH).collect()}
    assert all(score[20 + i] > score[100 + i] for i in range(10))
