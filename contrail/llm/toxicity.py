"""Score texts for toxicity with a classifier trained on combined weak votes.

From a bounded sample of labelled texts, words and word beginnings that stand
out in toxic ones are gathered and dealt into small lexicons; each votes on the
texts that use one of its terms. A few patterns (shouting, marks in a row) and the
given labels vote too. A generative model estimates how accurate each voter is
and how much voters repeat one another, and combines them into the probability
that a text is toxic. A logistic model over the terms is trained on these
probabilities and scores every text.

Near copies in the sample count once, so that one much copied text doesn't make
its words look toxic, and so do several rows of one document. Null, empty and wordless texts get the model's score for a
text without any term. Without labels of both kinds every score is 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import text_arrays as ta
from contrail.llm.near_duplicates import SIMILARITY, overlap, text_bands
from contrail.llm.tables import load, texts_of

#: Labelled texts to learn from, chosen by a hash of the document id, and their bytes in all.
LEARNING_ROWS, LEARNING_BYTES = 12_000, 64 << 20
LEXICONS = 12
#: Toxic texts that must use a term before it counts.
LEAST_TEXTS = 4
#: Bytes of a word that make its beginning.
BEGINNING = 5
THRESHOLD = 0.3
#: Pairs of texts compared at once.
PAIRS = 200


class Model(NamedTuple):
    """Hashes of the terms in ascending order, their weights, and the base score."""

    terms: np.ndarray
    weights: np.ndarray
    base: float


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word and, as odd numbers, of each longer word's beginning."""
    data = ta.plain(texts)
    words = ta.words(data)
    long = words.end - words.start > BEGINNING
    start = words.start[long]
    begins = ta.mix(ta.word_hashes(data.data, start, start + BEGINNING), BEGINNING)
    return np.concatenate((words.text, words.text[long])), np.concatenate((words.hash & ~np.uint64(1), begins | np.uint64(1)))


def _distinct(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, first = np.unique(code ^ ta.mix(text.astype(np.uint64)), return_index=True)
    return text[first], code[first]


def _copies(texts: pa.Array) -> np.ndarray:
    """Flags texts that are near copies of an earlier text.

    Texts that share a band are compared in full: first with the earliest text of
    the band, then, if not found to be copies, with the second, and so on.
    """
    found = ta.over_slices(texts, text_bands).field("bands")
    text = np.repeat(np.arange(len(texts)), found.value_lengths().to_numpy())
    band = found.flatten().to_numpy()
    order = np.lexsort((text, band))
    text, band = text[order], band[order]
    begin = np.searchsorted(band, band)
    place = np.arange(len(band)) - begin
    copy, k = np.zeros(len(texts), bool), 0
    while len(later := np.flatnonzero((place > k) & ~copy[text])):
        pairs = np.unique(text[later] * len(texts) + text[begin[later] + k])
        for few in np.array_split(pairs, len(pairs) // PAIRS + 1):
            a, b = np.divmod(few, len(texts))
            left, right = texts.take(pa.array(a)), texts.take(pa.array(b))
            for row, part in ta.slices(left):
                alike = overlap(part, right.slice(row, len(part))) >= SIMILARITY
                copy[a[row:row + len(part)][alike]] = True
        k += 1
    return copy


def _found_terms(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct terms of each text, at most those in ``among``."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for row, part in ta.slices(texts):
        text, code = _distinct(*text_terms(part))
        wanted = slice(None) if among is None else np.isin(code, among)
        parts.append((text[wanted] + row, code[wanted]))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def toxic_terms(text: np.ndarray, code: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Terms found in at least ``LEAST_TEXTS`` toxic texts and clearly more often there."""
    terms, group = np.unique(code, return_inverse=True)
    bad = np.bincount(group, toxic[text], minlength=len(terms))
    good = np.bincount(group, ~toxic[text], minlength=len(terms))
    share = (bad - np.sqrt(bad)) / np.maximum(bad + good, 1)
    chosen = np.flatnonzero((bad >= LEAST_TEXTS) & (share > max(0.5, 2 * toxic.mean())))
    return terms[chosen[np.argsort(-bad[chosen], kind="stable")]]


def combine_votes(votes: np.ndarray, start: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Probability that each row is positive, from votes (columns) of unknown accuracy.

    A voter that agrees with others beyond what the truth explains has its say
    reduced by the sum of those correlations.
    """
    belief = start
    for _ in range(rounds):
        rates = [(votes * side[:, None]).sum(0) + 0.1 for side in (belief, 1 - belief)]
        yes, no = rates[0] / (belief.sum() + 0.2), rates[1] / ((1 - belief).sum() + 0.2)
        rest = votes - np.outer(belief, yes) - np.outer(1 - belief, no)
        scale = np.sqrt((rest ** 2).sum(0)) + 1e-9
        shared = np.clip(rest.T @ rest / np.outer(scale, scale), 0, 1)
        say = 1 / shared.sum(0).clip(1)
        odds = votes @ (say * np.log(yes / no)) + (1 - votes) @ (say * np.log((1 - yes) / (1 - no)))
        prior = belief.mean().clip(1e-6, 1 - 1e-6)
        belief = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def _fit(found: np.ndarray, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge penalty, by accelerated gradient steps."""
    x = np.column_stack((found, np.ones(len(found))))
    weights = ahead = np.zeros(x.shape[1])
    rate = 4 / max((x ** 2).sum(1).mean(), 1)
    for k in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - target
        new = ahead - rate * (x.T @ error / len(x) + 1e-5 * ahead)
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights[:-1], float(weights[-1])


def learn(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Train on labelled texts."""
    kept = ~_copies(texts)
    texts, toxic = texts.filter(pa.array(kept)), toxic[kept]
    if not toxic.any() or toxic.all():
        return Model(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    often, uses = np.unique(_found_terms(texts.filter(pa.array(toxic)))[1], return_counts=True)
    text, code = _found_terms(texts, often[uses >= LEAST_TEXTS])
    terms = toxic_terms(text, code, toxic)
    order = np.sort(terms)
    hit = np.flatnonzero(np.isin(code, terms))
    found = np.zeros((len(toxic), len(terms)))
    found[text[hit], np.searchsorted(order, code[hit])] = 1
    # A word says nothing beyond a beginning that covers it; without it, the
    # beginning gets the full weight and holds for other forms of the word.
    begins = order % np.uint64(2) == 1
    covered = ~begins & ((found.T @ found[:, begins]) == found.sum(0)[:, None]).any(1)
    terms, order, found = terms[~np.isin(terms, order[covered])], order[~covered], found[:, ~covered]

    dealt = np.empty(len(terms), int)
    dealt[np.searchsorted(order, terms)] = np.arange(len(terms)) % LEXICONS
    votes = [found[:, dealt == k].any(1) for k in range(min(LEXICONS, len(terms)))]
    data = [ta.raw(part) for _, part in ta.slices(texts)]
    votes += [np.concatenate([d.count((d.data >= 65) & (d.data <= 90)) > 0.3 * np.diff(d.offsets) for d in data]),
              np.concatenate([d.count(d.data == 33) > 2 for d in data]), toxic]
    belief = combine_votes(np.column_stack(votes).astype(float), np.where(toxic, 0.95, 0.05))
    weights, base = _fit(found, belief)
    return Model(order, weights, base)


def score_texts(texts: pa.Array, model: Model) -> pa.Array:
    text, code = text_terms(texts)
    at = np.searchsorted(model.terms, code)
    known = np.zeros(len(code), bool)
    if len(model.terms):
        known = model.terms[np.minimum(at, len(model.terms) - 1)] == code
    text, code = _distinct(text[known], code[known])
    total = np.bincount(text, model.weights[np.searchsorted(model.terms, code)], minlength=len(texts))
    return pa.array(1 / (1 + np.exp(-np.clip(total + model.base, -30, 30))))


def toxicity(text: Column, model: Model) -> Column:
    """The probability that each whole text is toxic."""
    def score(texts: pa.Array) -> pa.Array:
        return ta.over_slices(texts, lambda part: score_texts(part, model))

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def learn_from(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> Model:
    """Train on at most ``rows`` documents with a label (1 toxic, 0 not)."""
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = known.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(rows)
    found = texts_of(docs, chosen, LEARNING_BYTES).toArrow().sort_by("doc_id")
    return learn(found["text"].cast(pa.large_string()).combine_chunks(),
                 found["toxic"].to_numpy().astype(float) > 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out of training."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_from(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
