"""Starts a batch program from the command line, also through ``spark-submit``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkgraph.plans import batch_jobs


def main(arguments: list[str] | None = None) -> str:
    """Runs the program and returns the folder with its result."""
    parser = argparse.ArgumentParser(prog="linkgraph", description=__doc__)
    parser.add_argument("program", choices=["rank", "search", "influence"])
    parser.add_argument("edges", help="text files of edges")
    parser.add_argument("output", help="folder for the stages")
    parser.add_argument("--ranks", help="rank lines, for search")
    parser.add_argument("--rounds", type=int, default=batch_jobs.RANK_ROUNDS)
    parser.add_argument("--hops", type=int, default=batch_jobs.SEARCH_HOPS)
    given = parser.parse_args(arguments)
    if given.program == "search" and not given.ranks:
        parser.error("search needs --ranks")
    spark = SparkSession.builder.appName(f"linkgraph {given.program}").getOrCreate()
    if given.program == "rank":
        return batch_jobs.rank_job(spark, given.edges, given.output, given.rounds)
    if given.program == "search":
        return batch_jobs.neighborhood_job(spark, given.edges, given.ranks, given.output, given.hops)
    return batch_jobs.influence_job(spark, given.edges, given.output, given.rounds, given.hops)


if __name__ == "__main__":
    print(main())
