"""Label the language of every word with a linear-chain conditional random field.

A word's score for each language sums learned weights of the word itself, its
first and last bytes, and its letter triples. Learned transition weights connect
neighbouring words, and the forward-backward algorithm gives each word's language
probabilities in view of the whole text, so passages in another language are
labelled as such. A text gets the language with the greatest mean probability, and
its passages are the runs of words with the same likeliest language.

The field is trained on a bounded sample of texts of known language. Null texts
and texts without any letter are ``und`` with score 0, as is every text if no
language is known.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm import text_arrays as ta
from contrail.llm.tables import load, texts_of

#: Texts to learn from, chosen by a hash of the document id.
LEARNING_ROWS, LEARNING_BYTES = 500, 16 << 20
_BITS, _BLOCK = 16, 64
UNKNOWN = "und"
PASSAGES = pa.list_(pa.struct([("language", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("probability", pa.float64())]))


class Field(NamedTuple):
    """Weights of hashed features (rows) for each language (columns), and transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


class Features(NamedTuple):
    """Hashed features of words; ``word`` says which word each belongs to."""

    slot: np.ndarray
    word: np.ndarray
    first: np.ndarray


def features(texts: pa.Array) -> Features:
    """Word, affix and letter-triple features of all words, ordered by word."""
    data = ta.plain(texts)
    words = ta.words(data)
    count = len(words.hash)
    spaced = np.concatenate(([32], data.data, [32, 32])).astype(np.uint32)
    start, end = words.start, words.end
    affixes = [ta.word_hashes(data.data, start, np.minimum(end, start + 4)) ^ np.uint64(1),
               ta.word_hashes(data.data, np.maximum(start, end - 4), end) ^ np.uint64(2)]
    length = end - start
    ends = np.cumsum(length)
    at = np.arange(ends[-1] if count else 0) + np.repeat(start - ends + length, length)
    before = np.where(np.isin(at, start), 32, spaced[at])
    after = np.where(np.isin(at + 1, end), 32, spaced[at + 2])
    triple = (before << 16 | spaced[at + 1] << 8 | after).astype(np.uint64)
    code = np.concatenate((ta.mix(np.stack((words.hash, *affixes), axis=1).reshape(-1)), ta.mix(triple, 3)))
    word = np.concatenate((np.repeat(np.arange(count), 3), np.repeat(np.arange(count), length)))
    return Features((code >> np.uint64(64 - _BITS)).astype(np.int64), word, words.first)


def word_scores(found: Features, weights: np.ndarray) -> np.ndarray:
    count = int(found.first[-1])
    return np.stack([np.bincount(found.word, weights[:, k][found.slot], minlength=count)
                     for k in range(weights.shape[1])], axis=1)


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and expected transitions over all texts.

    A text's first word is entered from some language before it, all being as likely.

    Texts are cut into blocks of words. Messages first pass from block to block,
    by the products of each block's matrices, and then inside all blocks at once.
    """
    k, step = scores.shape[1], np.exp(transitions)
    lengths = np.diff(first)
    blocks = -(-lengths // _BLOCK)
    text = np.repeat(np.arange(len(lengths)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = first[text] + number * _BLOCK
    size = np.minimum(first[text + 1] - begin, _BLOCK)
    chance = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    grid = np.ones((_BLOCK, len(text), k))
    inside = np.arange(_BLOCK)[:, None] < size
    grid[inside] = chance[(begin + np.arange(_BLOCK)[:, None])[inside]]

    through = np.broadcast_to(np.eye(k), (len(text), k, k)).copy()
    for t in range(_BLOCK):
        moved = (through @ step) * grid[t][:, None, :]
        through = np.where(inside[t][:, None, None], moved / moved.sum((1, 2), keepdims=True), through)
    left, right = np.full((len(text), k), 1 / k), np.ones((len(text), k))
    by_number = np.argsort(number, kind="stable")
    cuts = np.searchsorted(number[by_number], np.arange(int(blocks.max(initial=0)) + 1))
    for a, b in zip(cuts[1:-1], cuts[2:], strict=True):
        now = by_number[a:b]
        left[now] = np.einsum("ni,nij->nj", left[now - 1], through[now - 1])
        left[now] /= left[now].sum(1, keepdims=True)
    for a, b in zip(cuts[-2:0:-1], cuts[:1:-1], strict=True):
        now = by_number[a:b]
        right[now - 1] = np.einsum("nij,nj->ni", through[now], right[now])
        right[now - 1] /= right[now - 1].sum(1, keepdims=True)

    forward = np.empty_like(grid)
    message = left
    for t in range(_BLOCK):
        message = np.where(inside[t][:, None], (message @ step) * grid[t], message)
        message = message / message.sum(1, keepdims=True)
        forward[t] = message
    result, expected, message = np.empty_like(scores), np.zeros((k, k)), right
    for t in range(_BLOCK - 1, -1, -1):
        rows = np.flatnonzero(inside[t])
        both = forward[t, rows] * message[rows]
        result[begin[rows] + t] = both / both.sum(1, keepdims=True)
        before = forward[t - 1, rows] if t else left[rows]
        pairs = before[:, :, None] * step * (grid[t, rows] * message[rows])[:, None, :]
        pairs /= pairs.sum((1, 2), keepdims=True)
        expected += pairs.sum(0)
        back = (grid[t, rows] * message[rows]) @ step.T
        message = message.copy()
        message[rows] = back / back.sum(1, keepdims=True)
    return result, expected


def train(texts: pa.Array, language: np.ndarray, rounds: int = 3, batch: int = 128 << 10) -> Field:
    """Fit the field to texts whose words are taken to be in the text's language."""
    languages, label = np.unique(language, return_inverse=True)
    k = len(languages)
    weights, seen = np.zeros((1 << _BITS, k)), np.full((1 << _BITS, k), 1e-6)
    transitions, moved = np.zeros((k, k)), np.full((k, k), 1e-6)
    parts = [(row, features(part)) for row, part in ta.slices(texts, batch)]
    for _ in range(rounds):
        for row, found in parts:
            count = np.diff(found.first)
            truth = np.repeat(label[row:row + len(count)], count)
            chances, expected = marginals(word_scores(found, weights), found.first, transitions)
            error = np.eye(k)[truth] - chances
            slope = np.stack([np.bincount(found.slot, error[found.word, j], minlength=1 << _BITS)
                              for j in range(k)], axis=1) / max(len(truth), 1)
            seen += slope ** 2
            weights += 0.1 * slope / np.sqrt(seen)
            own = label[row:row + len(count)]
            entered = np.exp(transitions) / np.exp(transitions).sum(0) * np.bincount(own, count > 0, minlength=k)
            slope = (np.diag(np.bincount(own, np.maximum(count - 1, 0), minlength=k)) + entered
                     - expected) / max(len(truth), 1)
            moved += slope ** 2
            transitions += 0.1 * slope / np.sqrt(moved)
    return Field(list(languages), weights.astype(np.float32), transitions)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def passages(texts: pa.Array, lettered: np.ndarray, chances: np.ndarray, languages: list[str]) -> pa.Array:
    """Runs of words with the same likeliest language, in texts flagged as ``lettered``.

    ``chances`` has a row per word that holds a letter or digit. Positions count
    characters (code points), ends exclusive.
    """
    data = ta.raw(texts)
    words = ta.words(data)
    signs = np.concatenate(([0], np.cumsum(ta.LETTER[data.data])))
    known = signs[words.end] > signs[words.start]
    text, start, end = words.text[known], words.start[known], words.end[known]
    label = chances.argmax(1)
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (label[1:] != label[:-1])
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(text))
    total = np.concatenate(([0], np.cumsum(chances.max(1))))
    mean = ((total[last] - total[begin]) / (last - begin)).clip(0, 1)
    keep = lettered[text[begin]]
    begin, last, mean = begin[keep], last[keep], mean[keep]
    characters = np.concatenate(([0], np.cumsum(data.data & 0xC0 != 0x80)))
    offset = characters[data.offsets[text[begin]]]
    rows = pa.StructArray.from_arrays(
        [pa.array(np.array(languages, object)[label[begin]], pa.string()), pa.array(characters[start[begin]] - offset),
         pa.array(characters[end[last - 1]] - offset), pa.array(mean)], ["language", "start", "end", "probability"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[begin], np.arange(len(texts) + 1)), pa.int32()), rows)


def identify(texts: pa.Array, field: Field) -> pa.Array:
    """Language, mean probability and passages of each text."""
    found = features(texts)
    parts = pa.array([[]] * len(texts), PASSAGES)
    names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if field.languages and found.first[-1]:
        chances, _ = marginals(word_scores(found, field.weights), found.first, field.transitions)
        total = np.concatenate((np.zeros((1, chances.shape[1])), np.cumsum(chances, axis=0)))
        mean = (total[found.first[1:]] - total[found.first[:-1]]) / np.maximum(np.diff(found.first), 1)[:, None]
        lettered = np.array([_has_letter(t.as_py()) for t in texts], bool)
        names[lettered] = np.array(field.languages, object)[mean.argmax(1)][lettered]
        best[lettered] = mean.max(1).clip(0, 1)[lettered]
        parts = passages(texts, lettered, chances, field.languages)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best), parts], ["language", "score", "passages"])


def language(text: Column, field: Field) -> Column:
    """A struct of ``language``, ``score`` and ``passages`` for each whole text.

    Each passage has its ``language``, ``start``, ``end`` and mean ``probability``.
    """
    def work(texts: pa.Array) -> pa.Array:
        return ta.over_slices(texts, lambda part: identify(part, field))

    return F.arrow_udf(work, "struct<language:string,score:double,passages:array<"
                       "struct<language:string,start:bigint,end:bigint,probability:double>>>").asNondeterministic()(text)


def learn_from(docs: DataFrame, rows: int = LEARNING_ROWS) -> Field:
    """Train on at most ``rows`` documents of each language.

    Languages take turns until the bytes are used up, so rare ones are learned too. A
    document with several rows counts once, under the first of its languages.
    """
    known = (docs.where("text IS NOT NULL AND lang IS NOT NULL").groupBy("doc_id").agg(F.min("lang").alias("lang"))
             .withColumn("draw", F.xxhash64("doc_id")))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    chosen = known.withColumn("place", turn).where(F.col("place") <= rows).drop("draw")
    found = texts_of(docs.where("lang IS NOT NULL"), chosen, LEARNING_BYTES).toArrow().sort_by("doc_id")
    if not len(found):
        return Field([], np.zeros((1 << _BITS, 0)), np.zeros((0, 0)))
    return train(found["text"].cast(pa.large_string()).combine_chunks(), np.array(found["lang"].to_pylist()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and passages of every document; a fifth of the documents is held out of training."""
    docs = load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = learn_from(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), field).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score",
                    "found.passages"))
