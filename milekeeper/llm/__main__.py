"""Run one corpus operator on a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from milekeeper.llm import queries
from milekeeper.session import session_builder

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_sample,
        queries.near_duplicates,
        queries.language_model_scores,
        queries.domain_mixture,
        queries.benchmark_contamination,
        queries.personal_data_spans,
        queries.repeated_passages,
        queries.embedding_neighbours,
        queries.archived_pages,
        queries.toxicity_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="milekeeper.llm",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    result_df = JOBS[options.job](session_builder().getOrCreate(), options.data_dir)
    result_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
