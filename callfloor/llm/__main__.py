"""Run one corpus operator on a directory of Parquet tables and save the result."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from callfloor.llm import queries
from callfloor.llm.fill_in_middle import FillInMiddle
from callfloor.llm.fingerprints import fingerprint_documents
from callfloor.llm.frames import read_corpus_table
from callfloor.llm.packing import assemble_sequences
from callfloor.llm.sharding import write_shards
from callfloor.session import session_builder


def _make_documents_job(
    operator: Callable[[DataFrame], DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, data_dir: operator(
        read_corpus_table(spark, data_dir, "documents")
    )


JOBS = {
    "pack": queries.packed_documents,
    "near-duplicates": queries.near_duplicate_groups,
    "fingerprint": _make_documents_job(fingerprint_documents),
    "shard": queries.sharded_documents,
    "languages": queries.document_languages,
    "extract": queries.page_texts,
    "mix": queries.mixed_documents,
    "neighbors": queries.embedding_neighbors,
    "secrets": queries.document_secrets,
    "quality": queries.document_quality,
    "pack-mixture": _make_documents_job(
        lambda docs: assemble_sequences(queries.mixture_pieces(docs))
    ),
    "fill-in-middle": _make_documents_job(FillInMiddle().apply),
    "prefixes": queries.conversation_prefixes,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m callfloor.llm", description=__doc__
    )
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument("--tables", required=True, help="folder of the source tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](session_builder().getOrCreate(), args.tables)
    if args.job == "shard":
        write_shards(result, args.output)
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
