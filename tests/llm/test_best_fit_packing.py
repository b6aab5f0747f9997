import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm.best_fit_packing import OpenSequences, pack_online


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_places_equal_a_plain_search():
    """The same choices as looking through all open sequences, closing the fullest of too many."""
    rng = random.Random(4)
    for most in (1, 3, 50):
        sequences, room, open_now, begun = OpenSequences(100, most), {}, set(), 0
        for _ in range(3000):
            size = rng.choice([rng.randint(1, 100), rng.randint(1, 30)])
            fits = [room[n] for n in open_now if room[n] >= size]
            number, offset = sequences.place(size)
            if fits:
                assert number in open_now and room[number] == min(fits)
            else:
                assert number == begun
                room[number], begun = 100, begun + 1
            assert offset == 100 - room[number]
            room[number] -= size
            open_now.discard(number)
            if room[number]:
                if len(open_now) == most:
                    least = min(room[n] for n in open_now)
                    # Of several equally full ones any may close: take the one that is gone.
                    still = {n for numbers in sequences.by_room for n in numbers}
                    closed = [n for n in open_now if room[n] == least and n not in still]
                    assert len(closed) == 1
                    open_now.remove(closed[0])
                open_now.add(number)
            assert sequences.open == len(open_now) <= most


def packed(spark, rows, tokenizer_file, **options):
    table = spark.createDataFrame(rows, "doc_id long, text string, piece string, sequence_id string")
    return pack_online(table, tokenizer_file, **options).collect()


def test_documents_come_back_whole_in_few_sequences(spark, tokenizer_file):
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice(["delay", "Gate", "é", "<|endoftext|>", "runway,"]) for _ in range(rng.randrange(90)))
             for i in range(600)}
    texts |= {601: None, 602: "", 603: " \n", 604: "a " * 63, 605: "a " * 64, 606: "a " * 1000}
    rows = packed(spark, [(i, text, "x", "y") for i, text in texts.items()], tokenizer_file, length=64)
    tokenizer = Tokenizer.from_file(tokenizer_file)

    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.length == len(row.ids) and row.start == row.piece * 64
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append(row)
    for doc_id, text in texts.items():
        pieces = sorted(documents[doc_id], key=lambda row: row.piece)
        ids = [i for row in pieces for i in row.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row.length for row in pieces[:-1]] == [64] * (len(pieces) - 1)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(row.length for row in rows) / 64 + 1


def test_repeated_rows_and_none(spark, tokenizer_file):
    rows = packed(spark, [(1, "one two three", "", "")] * 500 + [(None, "four", "", "")], tokenizer_file, with_ids=False)
    assert len(rows) == 501 and len({row.sequence_id for row in rows}) == 1
    assert len({(row.sequence_id, row.offset) for row in rows}) == 501
    assert packed(spark, [], tokenizer_file) == []
