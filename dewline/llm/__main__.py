"""Run a corpus job on a data folder and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from dewline.llm import jobs
from dewline.session import build_session

_JOBS = (
    jobs.suffix_dedup,
    jobs.simhash_dedup,
    jobs.line_dedup,
    jobs.toxicity_scores,
    jobs.embedding_dedup,
    jobs.sentencepiece_ids,
    jobs.contamination_report,
    jobs.lm_scores,
    jobs.secret_report,
    jobs.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(prog="dewline.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(argv)
    result = jobs_by_name[options.job](build_session(options.master), options.data_dir)
    result.write.parquet(options.save)


if __name__ == "__main__":
    main()
