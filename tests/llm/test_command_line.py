"""Tests for running corpus jobs from the command line."""

from callfloor.llm.__main__ import main
from tests.support import values, write_tables


def test_jobs_write_output_and_shard_job_partitions_by_shard(spark, tmp_path):
    tables_dir = write_tables(spark, tmp_path, {"documents": [(1, "a"), (2, "b")]})
    for job in ("fingerprint", "shard"):
        main([job, "--tables", tables_dir, "--output", f"{tmp_path}/{job}"])
        assert values(
            spark.read.parquet(f"{tmp_path}/{job}").dropna(), "doc_id", "text"
        ) == [(1, "a"), (2, "b")]
    assert len(list(tmp_path.glob("shard/shard=*"))) == 2
