"""Decontamination, secret scan and page archive on odd rows. All texts and credentials are made up."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail.llm import decontamination, secret_scan, warc_archive


def test_short_and_equal_items_are_found(spark):
    long = "how many flights left the old airport before noon on friday"
    items = [(1, long), (2, "What is lift?"), (3, long.upper() + "!"), (4, "Runway"), (5, None), (6, ""), (2, "name the four forces")]
    docs = [(10, f"So {long}, and what is lift"), (11, "name the  four forces: runway"), (12, "what is a lift"), (13, None), (14, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits, r.word, r.short) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(10, 1, 0, 1, False), (10, 3, 0, 1, False), (10, 2, 0, 13, True), (11, 2, 0, 0, True), (11, 4, 0, 4, True)}
    # A single common word doesn't condemn a document, a whole short question does.
    more = docs.union(spark.createDataFrame([(15, "the runway")], docs.schema))
    assert {r.doc_id for r in decontamination.drop_contaminated(more, benchmark).collect()} == {12, 13, 14, 15}


def base_spans(text):
    """The pattern spans, restated as a plain scan from left to right."""
    found = []
    for name in ("assign", "access", "hex"):
        at = 0
        while at < len(text):
            if name == "assign":
                m = re.match("(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                             text[at:], re.IGNORECASE | re.ASCII)
                good = m and len(m[2]) >= 6
            else:
                m = re.match("AKIA[A-Z0-9]+" if name == "access" else "[0-9a-f]+", text[at:])
                good = m and len(m[0]) >= (20 if name == "access" else 24)
            if good:
                found.append((at, name, at + m.end()))
            at += m.end() if m else 1
    return sorted(found, key=lambda s: (s[0], secret_scan.KINDS.index(s[1])))


def test_pattern_spans_equal_a_plain_scan():
    draw = random.Random(3)
    parts = ["password", "Token", "api_key", "secret", "'", '"', " ", "=", ":", "abc123", "é", "\n", "AKIA", "0123456789ABCDEF",
             "0123456789abcdef", "x", "deadbeef", "."]
    for _ in range(1500):
        text = "".join(draw.choices(parts, k=draw.randint(0, 25)))
        assert [s for s in secret_scan.scan(text) if s[1] != "novel"] == base_spans(text)


@pytest.mark.parametrize("text", ["token " * 170_000, "token" * 200_000, "secret1b" * 125_000])
def test_time_is_in_proportion_to_the_length(text):
    """Far below what a search to the end of the text for each sensitive word takes, which is hours."""
    start = time.perf_counter()
    secret_scan.scan(text)
    assert time.perf_counter() - start < 20


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    shared, other, third = ("<p>" + c * 1200 for c in "abc")
    rows = [(1, "u", shared), (2, "u", shared), (1, "u", other), (1, "u", third), (3, "u", third), (None, "u", shared), (4, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    warc_archive.write_archive(pages, f"file://{tmp_path}/w")
    index = warc_archive.read_archive(spark, f"file://{tmp_path}/w")

    def sha1(text):
        return hashlib.sha1((text or "").encode()).hexdigest()

    found = Counter((r.record_id, r.payload_digest, r.record_type, r.refers_to) for r in index.collect())
    assert found == Counter({(1, sha1(shared), "revisit", 2): 1, (2, sha1(shared), "response", None): 1,
                             (1, sha1(other), "response", None): 1, (1, sha1(third), "revisit", 3): 1,
                             (3, sha1(third), "response", None): 1, (None, sha1(shared), "response", None): 1,
                             (4, sha1(None), "response", None): 1})
    fetched = warc_archive.fetch_records(index.where("record_id = 3")).collect()
    assert [r.record_id for r in fetched] == [3] and fetched[0].block.endswith(third.encode())
    assert fetched[0].header["WARC-Type"] == "response"
    assert warc_archive.fetch_records(index.where("record_id = 99")).count() == 0
