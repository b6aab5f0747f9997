import datetime as dt

from contrail.llm.url_filter import listed_captures


def day(text):
    return dt.datetime.fromisoformat(text)


def test_lists_in_force_at_each_capture(spark):
    """Compared with going through all entries up to the capture, one by one."""
    changes = [("bad", "Example.com", True, day("2020-05-01")), ("bad", "example.com", False, day("2022-01-01")),
               ("bad", "example.com", True, day("2024-01-01")), ("ads", "example.com/forum/", True, day("2021-01-01")),
               ("ads", "example.com/forum", False, day("2021-01-01")), ("ads", "b.example.com", True, day("2023-03-01")),
               ("bad", None, True, day("2020-01-01")), (None, "example.com", True, day("2020-01-01")), ("x", "example.com", True, None)]
    urls = {"http://example.com/": ["example.com"], "https://u@A.b.example.com:8/q?x": ["example.com", "b.example.com"],
            "http://example.com/Forum/1#a": ["example.com", "example.com/forum"], "http://notexample.com/": [], "junk": [], None: []}
    times = [day("2019-01-01"), day("2020-05-01"), day("2021-06-01"), day("2022-01-01"), day("2023-12-31"), day("2031-07-01"), None]
    captures = [(url, time, ["old"]) for url in urls for time in times] * 2
    entries = spark.createDataFrame(changes + changes[:3], "list string, pattern string, listed boolean, changed_at timestamp_ntz")
    found = listed_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp_ntz, Lists array<string>"), entries)
    assert found.columns == ["url", "fetched_at", "lists"]

    def expected(url, time):
        state = {}
        for name, pattern, listed, at in sorted((c for c in changes if None not in c), key=lambda c: (c[3], not c[2])):
            if time and at <= time and pattern.lower().rstrip("/") in urls[url]:
                state[name, pattern.lower().rstrip("/")] = listed
        return sorted({name for (name, _), listed in state.items() if listed})

    rows = found.collect()
    assert len(rows) == len(captures)
    for row in rows:
        assert row.lists == expected(row.url, row.fetched_at), row
    assert listed_captures(spark.createDataFrame(captures[:1], "url string, fetched_at timestamp_ntz, x array<string>").limit(0),
                           entries).count() == 0
