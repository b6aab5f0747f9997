"""The language model against plain counters. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import interpolated_lm


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, training boolean")


def test_counts_of_odd_rows(spark):
    docs = table(spark, [(1, "A b a", True), (2, "a c", False), (3, None, True), (None, "", False)])
    found = {r["doc_id"]: r for r in interpolated_lm.score(docs).collect()}
    assert {k: (r["n_tokens"], r["n_known"], r["train_tokens"]) for k, r in found.items()} == {
        1: (4, 4, 5), 2: (3, 2, 5), 3: (1, 1, 5), None: (1, 1, 5)}
    assert all(r["score"] < 0 for r in found.values())
    untrained = interpolated_lm.score(table(spark, [(1, "a b", False)])).first()
    assert (untrained["score"], untrained["base_score"], untrained["train_tokens"]) == (0, 0, 0)
    assert interpolated_lm.score(docs.limit(0)).count() == 0


def corpus():
    """Texts in which words prefer some successors, with copies, unknown words and empty texts."""
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(80)]
    texts = []
    for _ in range(500):
        words = [draw.choice(vocabulary)]
        while len(words) < draw.randint(1, 120):
            near = (int(words[-1][1:]) * 7 + draw.randint(0, 2)) % 80
            words.append(vocabulary[near] if draw.random() < 0.6 else vocabulary[int(80 * draw.random() ** 3)])
        texts.append(" ".join(words))
    texts += [texts[3]] * 5 + ["new " * 3, "x" * 900, None, ""]
    return [(k, text, k % 7 != 0) for k, text in enumerate(texts)]


def ngrams(text, order):
    """Each token's n-grams by length; the end token stands before the first word as well."""
    words = ["", *(text or "").lower().split(), ""]
    padded = [""] * order + words[1:]
    return [[tuple(padded[at - k:at + 1]) for k in range(order)] for at in range(order, len(padded))]


@pytest.mark.parametrize("orders", [2, 3])
def test_scores_equal_plain_deleted_interpolation(spark, orders):
    """Weights come from the same deleted texts, by expectation-maximisation token by token."""
    rows = corpus()
    docs = table(spark, rows)
    found = {r["doc_id"]: r for r in interpolated_lm.score(docs, orders).collect()}
    deleted = {r["doc_id"] for r in docs.where("training").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(interpolated_lm.DELETED)) == 0).collect()}
    assert len(deleted) > 30

    tokens = {doc_id: ngrams(text, orders) for doc_id, text, _ in rows}
    seen = Counter(gram for doc_id, _, training in rows if training for grams in tokens[doc_id] for gram in grams)
    total = sum(n for gram, n in seen.items() if len(gram) == 1)
    distinct = sum(len(gram) == 1 for gram in seen)
    texts = sum(training for *_, training in rows)

    def likelihood(grams, before, k, counts, total, texts):
        """An n-gram's count by that of its context; at a text's start that is the number of texts."""
        context = total if k == 0 else texts if before is None else counts[before[k - 1]]
        return counts[grams[k]] / context if context else 0, context.bit_length()

    def chances(doc_id, weights, counts, total, texts):
        for at, grams in enumerate(tokens[doc_id]):
            before, chance = tokens[doc_id][at - 1] if at else None, 1 / (distinct + 1)
            for k, weight in enumerate(weights):
                estimate, group = likelihood(grams, before, k, counts, total, texts)
                chance = weight[group] * estimate + (1 - weight[group]) * chance
            yield grams, before, chance

    weights = []
    for k in range(orders):
        held = []
        for doc_id in deleted:
            rest = seen.copy()
            rest.subtract(gram for grams in tokens[doc_id] for gram in grams)
            left = total - len(tokens[doc_id])
            for grams, before, chance in chances(doc_id, weights, rest, left, texts - 1):
                estimate, group = likelihood(grams, before, k, rest, left, texts - 1)
                held.append((group, estimate, chance))
        weight = np.full(64, 0.5)
        for _ in range(200):
            share, size = np.zeros(64), np.ones(64)
            for group, estimate, chance in held:
                own = weight[group] * estimate
                share[group] += own / (own + (1 - weight[group]) * chance)
                size[group] += 1
            weight = share / size
        known = [g for g in range(1, 64) if size[g] > 1]
        weight = np.interp(range(64), known, weight[known])
        weight[0] = 0
        weights.append(weight)

    for doc_id, *_ in rows:
        score = sum(np.log10(chance) for *_, chance in chances(doc_id, weights, seen, total, texts))
        base = sum(np.log10((seen[grams[0]] + 0.1) / (total + 0.1 * (distinct + 1))) for grams in tokens[doc_id])
        assert found[doc_id]["score"] == pytest.approx(score, rel=2e-3)
        assert found[doc_id]["base_score"] == pytest.approx(base, rel=1e-9)
    unseen = [doc_id for doc_id, _, training in rows if not training]
    assert sum(found[k]["score"] for k in unseen) > sum(found[k]["base_score"] for k in unseen) * 0.95


def test_chances_sum_to_one():
    """Over all known words and the unknown one, after a context that occurs 4 times."""
    followers, words = np.array([3, 1, 0, 0, 0]), np.array([5, 4, 2, 1, 0])
    weights = np.vstack((np.full(64, 0.9), np.full(64, 0.3)))
    chance = 0
    for follower, word in zip(followers, words, strict=True):
        counts = [np.array([4, word]), np.array([0, follower])]
        chance += interpolated_lm.mix(counts, np.array([0, 1]), 12, 4, 2, weights)[1]
    assert chance == pytest.approx(1)
