"""The command line runs named queries and jobs."""

import os
import tempfile

from contrail.__main__ import main
from contrail.plans import history


def test_query_command_writes_the_query(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="contrail-cli-"), "routes")
    assert main(["query", "route_delay_stats", "--tables", odd, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == history.route_delay_stats(spark, odd).count()


def test_job_and_ingest_commands(spark, odd):
    work = tempfile.mkdtemp(prefix="contrail-cli-")
    assert main(["clean-history", "--source", os.path.join(odd, "flight_log.parquet"),
                 "--output", f"{work}/clean"]) == 0
    assert spark.read.parquet(f"{work}/clean/cleaned").count() == \
        spark.read.parquet(os.path.join(odd, "flight_log.parquet")).count()
    assert main(["ingest-status", "--tables", odd, "--table", f"{work}/flights",
                 "--checkpoint", f"{work}/ck", "--rejects", f"{work}/rejects"]) == 0
    assert spark.read.parquet(f"{work}/flights").count() > 0


def test_publish_and_tail_commands(spark, odd, capsys):
    work = tempfile.mkdtemp(prefix="contrail-cli-")
    assert main(["publish-status", "--tables", odd, "--topic", f"{work}/topic", "--ledger", f"{work}/published",
                 "--checkpoint", f"{work}/publish"]) == 0
    updates = spark.read.parquet(os.path.join(odd, "status_updates.parquet")).select("update_id").distinct().count()
    assert spark.read.parquet(f"{work}/topic").count() == updates
    assert main(["tail-status", "--tables", odd, "--checkpoint", f"{work}/tail"]) == 0
    records = spark.read.parquet(os.path.join(odd, "status_feed.parquet")).count()
    assert len([line for line in capsys.readouterr().out.splitlines() if line[:1].isdigit()]) >= records
