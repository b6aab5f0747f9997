"""Score texts with an n-gram model of the corpus's words by deleted interpolation.

The model predicts a text word by word (bytes between white space, A-Z in lower case),
then its end. Maximum-likelihood estimates of each order are mixed with the next lower
order's: how much each weighs depends on how often its context occurs, in buckets of
doubling frequency. Below single words all known words and one for all unknown ones are
equally likely, so chances sum to 1. The weights are those that predict best what has
been deleted: one training text in ``DELETED`` is scored with counts that leave out the
text itself, and expectation-maximisation runs on what Spark adds up from these texts.

N-grams of all training texts are counted in full, by 62-bit hashes, so the model
grows with the corpus and no part of it has to fit in one place: groups of texts ask
for their distinct n-grams, each range of hashes adds up what all groups hold, and
answers. N-grams travel packed, by group and range, in at most as many rows as there
are n-grams. As a baseline, each text also gets its additive-smoothed unigram score.

A null text counts as empty: its only token is the end. Repeated rows count as often
as they appear. With no training text, all texts have probability 1, as the one unknown
word is all there is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import text_arrays as ta
from contrail.llm.tables import load, stage

ORDERS, DELETED = 2, 8
#: Bytes of text whose n-grams are looked up together, and that one hash range answers for.
GROUP_BYTES, RANGE_BYTES = 5 << 20, 10 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: The token that closes a text, and stands before its first word as well.
END_TOKEN = ta.mix(np.array([10], np.uint64))[0]
#: Buckets of context frequency, and steps in which ratios of two estimates are told apart.
_BUCKETS, _STEPS, _WIDEST = 64, 16, 1200


def bucket(contexts: np.ndarray) -> np.ndarray:
    """0 for contexts that don't occur, then 1, 2-3, 4-7 and so on occurrences."""
    return np.frexp(contexts)[1]


def mix(counts: list[np.ndarray], position: np.ndarray, total: int, distinct: int, texts: int,
        weights: np.ndarray) -> np.ndarray:
    """Probability of each token from the counts of the n-grams that end there, by order.

    ``weights`` has a row per order and a column per bucket; with fewer rows than orders
    only the lower ones are used.
    """
    chance = np.full(len(position), 1 / (distinct + 1))
    for k, weight in enumerate(weights):
        estimate, context = likelihood(counts, position, total, texts, k)
        weight = weight[bucket(context)]
        chance = weight * estimate + (1 - weight) * chance
    return chance


def likelihood(counts: list[np.ndarray], position: np.ndarray, total: int | np.ndarray, texts: int | np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood estimate of order ``k`` (from 0) for each token, and its context's count."""
    if k == 0:
        context = np.broadcast_to(np.asarray(total, float), position.shape)
    else:
        context = np.where(position == 0, texts, np.roll(counts[k - 1], 1)).astype(float)
    return counts[k] / np.maximum(context, 1), context


def learn_weights(ratio: np.ndarray, group: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Weights by bucket that make deleted tokens likeliest, by expectation-maximisation.

    ``often`` deleted tokens with a context of bucket ``group`` are ``ratio`` times as
    likely by the estimate to be weighed as by the lower order. A token that only the
    lower order predicts is added to each bucket, so no weight reaches 1. Buckets without
    deleted tokens take the weight between their neighbours'.
    """
    size = np.bincount(group, often, minlength=_BUCKETS) + 1
    weight = np.full(_BUCKETS, 0.5)
    for _ in range(200):
        own = weight[group] * ratio
        weight = np.bincount(group, often * own / (own + 1 - weight[group]), minlength=_BUCKETS) / size
    known = np.flatnonzero((size > 1) & (np.arange(_BUCKETS) > 0))
    weight = np.interp(np.arange(_BUCKETS), known, weight[known]) if len(known) else np.full(_BUCKETS, 0.5)
    weight[0] = 0
    return weight


def _positions(lengths: np.ndarray) -> np.ndarray:
    return np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").reshape(-1)


def _groups(docs: DataFrame) -> DataFrame:
    """Groups of texts: their words by number, and the hash of each distinct word."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in ta.slices(batch.column("text"), GROUP_BYTES):
                own, hashes, lengths = [np.array([END_TOKEN])], [], []
                for _, few in ta.slices(part):
                    texts = ta.raw(few)
                    words = ta.words(ta.Texts(_LOWER[texts.data], texts.offsets))
                    own.append(np.unique(words.hash))
                    hashes.append(np.insert(words.hash, words.first[1:], END_TOKEN))
                    lengths.append(np.diff(words.first) + 1)
                own = np.unique(np.concatenate(own))
                number = np.searchsorted(own, np.concatenate(hashes))
                # Frequent words get small numbers, which compress well.
                order = np.argsort(-np.bincount(number, minlength=len(own)), kind="stable")
                rank = np.empty(len(own), np.int64)
                rank[order] = np.arange(len(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int.from_bytes(np.random.bytes(7))]),
                     *(pa.array([batch.column(c).slice(row, len(part)).to_pylist()], pa.list_(t))
                       for c, t in (("doc_id", pa.int64()), ("training", pa.bool_()), ("deleted", pa.bool_()))),
                     pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                     pa.array([_pack(rank[number])], pa.binary()), pa.array([own[order].tobytes()], pa.binary())],
                    ["id", "docs", "training", "deleted", "lengths", "tokens", "words"])

    return stage(docs.mapInArrow(gather, "id bigint, docs array<bigint>, training array<boolean>, "
                                 "deleted array<boolean>, lengths array<bigint>, tokens binary, words binary"), "groups")


def _keys(tokens: bytes, words: bytes, lengths: np.ndarray, orders: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of a group's distinct n-grams, and each token's places there (a row per order).

    The last two bits of a key are its order.
    """
    hashes = np.frombuffer(words, np.uint64)[_unpack(tokens)]
    position, found = _positions(lengths), [hashes]
    for k in range(1, orders):
        before = np.where(position < k, END_TOKEN, np.roll(hashes, k))
        found.append(ta.mix(found[-1] ^ ta.mix(before, k), k))
    codes = np.concatenate(found) & ~np.uint64(3)
    codes |= np.repeat(np.arange(orders, dtype=np.uint64), len(hashes))
    keys, place = np.unique(codes, return_inverse=True)
    return keys, place.reshape(orders, -1)


def _answers(groups: DataFrame, ranges: int, orders: int) -> DataFrame:
    """For each group and range of keys, how often its n-grams occur in all training texts.

    One row of each range also has the number of tokens and of distinct words it holds.
    """
    limits = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, training, lengths, tokens, words in zip(*batch.columns, strict=True):
                lengths = np.array(lengths.as_py())
                keys, place = _keys(tokens.as_py(), words.as_py(), lengths, orders)
                training = np.repeat(np.array(training.as_py(), bool), lengths)
                used = np.bincount(place[:, training].ravel(), minlength=len(keys))
                cuts = [0, *np.searchsorted(keys, limits), len(keys)]
                parts = [(part, a, b) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one.as_py()] * len(parts), pa.int64()), pa.array([part for part, _, _ in parts], pa.int32()),
                     pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                     pa.array([_pack(used[a:b]) for _, a, b in parts], pa.binary())], ["id", "part", "keys", "used"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(k.as_py()), dtype=np.uint64) for k in table["keys"]]
        own, number = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(number, np.concatenate([_unpack(u.as_py()) for u in table["used"]]), minlength=len(own))
        counts = np.split(total[number], np.cumsum([len(k) for k in keys])[:-1])
        words = total[own & np.uint64(3) == 0]
        others = [0] * (len(keys) - 1)
        return pa.table({"id": table["id"], "part": table["part"],
                         "counts": pa.array([_pack(c) for c in counts], pa.binary()),
                         "total": pa.array([int(words.sum()), *others], pa.int64()),
                         "distinct": pa.array([int((words > 0).sum()), *others], pa.int64())})

    return stage(groups.select("id", "training", "lengths", "tokens", "words")
                 .mapInArrow(ask, "id bigint, part int, keys binary, used binary").groupBy("part")
                 .applyInArrow(answer, "id bigint, part int, counts binary, total bigint, distinct bigint"), "answers")


def _counted(groups: DataFrame, answers: DataFrame, orders: int) -> DataFrame:
    """The groups with the count of the n-grams that end at each token, in place of the words.

    For deleted texts, ``held`` has the same without the text's own n-grams.
    """
    def finish(group: pa.Table, answer: pa.Table) -> pa.Table:
        lengths = np.array(group["lengths"][0].as_py())
        place = _keys(group["tokens"][0].as_py(), group["words"][0].as_py(), lengths, orders)[1]
        counts = np.concatenate([_unpack(c.as_py()) for c in answer.sort_by("part")["counts"]])
        deleted = np.array(group["deleted"][0].as_py(), bool)
        text = np.repeat(np.arange(len(lengths)), lengths)[np.repeat(deleted, lengths)]
        held = []
        for row in place[:, np.repeat(deleted, lengths)]:
            _, first, number, own = np.unique(text * np.int64(len(counts)) + row, return_index=True, return_inverse=True,
                                              return_counts=True)
            held.append((counts[row[first]] - own.astype(np.uint64))[number])
        return pa.table({"docs": group["docs"], "lengths": group["lengths"],
                         "counts": pa.array([[_pack(counts[row]) for row in place]], pa.list_(pa.binary())),
                         "held_lengths": pa.array([lengths[deleted]], pa.list_(pa.int64())),
                         "held": pa.array([[_pack(row) for row in held]], pa.list_(pa.binary()))})

    return stage(groups.drop("training").groupBy("id").cogroup(answers.select("id", "part", "counts").groupBy("id"))
                 .applyInArrow(finish, "docs array<bigint>, lengths array<bigint>, counts array<binary>, "
                                       "held_lengths array<bigint>, held array<binary>"), "counted")


def fit_weights(counted: DataFrame, total: int, distinct: int, texts: int, orders: int) -> np.ndarray:
    """The weights of each order by context bucket, lower orders first."""
    weights = np.zeros((0, _BUCKETS))
    for k in range(orders):
        def compare(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights, k: int = k) -> Iterator[pa.RecordBatch]:
            found = np.zeros(_BUCKETS * (2 * _WIDEST + 1), np.int64)
            for batch in batches:
                for lengths, packed in zip(*batch.columns, strict=True):
                    lengths = np.array(lengths.as_py(), np.int64)
                    counts, position = [_unpack(p) for p in packed.as_py()], _positions(lengths)
                    # The text itself is neither among the texts nor among the tokens.
                    rest = total - np.repeat(lengths, lengths)
                    lower = mix(counts, position, rest, distinct, texts - 1, weights)
                    estimate, context = likelihood(counts, position, rest, texts - 1, k)
                    seen = estimate > 0
                    step = np.full(len(position), -_WIDEST)
                    step[seen] = np.clip(np.rint(np.log2(estimate[seen] / lower[seen]) * _STEPS), 1 - _WIDEST, _WIDEST)
                    found += np.bincount(bucket(context) * (2 * _WIDEST + 1) + step + _WIDEST, minlength=len(found))
            cells = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(found[cells])], ["cell", "n"])

        cells = (counted.select("held_lengths", "held").mapInArrow(compare, "cell bigint, n bigint")
                 .groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow())
        cell, often = cells["cell"].to_numpy(), cells["n"].to_numpy()
        group, step = cell // (2 * _WIDEST + 1), cell % (2 * _WIDEST + 1) - _WIDEST
        ratio = np.where(step == -_WIDEST, 0, 2.0 ** (step / _STEPS))
        weights = np.vstack((weights, learn_weights(ratio, group, often)))
    return weights


def score(docs: DataFrame, orders: int = ORDERS) -> DataFrame:
    """Token counts, unigram baseline and model score of every text.

    ``docs`` has ``doc_id``, ``text`` and ``training``, which says whose words count.
    The model has n-grams of up to ``orders`` words, 4 at most. Scores are log10
    probabilities.
    """
    sizes = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if("training").alias("texts")).first()
    deleted = F.col("training") & (F.pmod(F.xxhash64("doc_id", "text"), F.lit(DELETED)) == 0)
    groups = _groups(docs.select("doc_id", "text", "training", deleted.alias("deleted")))
    answers = _answers(groups, (sizes["bytes"] or 0) // RANGE_BYTES + 1, orders)
    facts = answers.agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct, texts = facts[0] or 0, facts[1] or 0, sizes["texts"]
    counted = _counted(groups, answers, orders)
    weights = fit_weights(counted, total, distinct, texts, orders)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, lengths, packed in zip(*batch.columns, strict=True):
                lengths = np.array(lengths.as_py(), np.int64)
                counts = [_unpack(p) for p in packed.as_py()]
                text = np.repeat(np.arange(len(lengths)), lengths)
                chance = np.log10(mix(counts, _positions(lengths), total, distinct, texts, weights))
                base = np.log10((counts[0] + 0.1) / (total + 0.1 * (distinct + 1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.as_py(), pa.int64()), pa.array(lengths),
                     pa.array(np.bincount(text, counts[0] > 0).astype(np.int64)), pa.array(np.full(len(lengths), total)),
                     pa.array(np.bincount(text, base)), pa.array(np.bincount(text, chance))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.select("docs", "lengths", "counts").mapInArrow(
        finish, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; a tenth is held out of training."""
    docs = load(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    found = score(docs.select(F.col("doc_id").cast("bigint"), "text", (~held_out).alias("training")))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
