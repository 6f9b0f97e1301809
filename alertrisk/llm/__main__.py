"""Command-line interface: ``python -m alertrisk.llm JOB CORPUS_FOLDER OUTPUT_FOLDER`` applies one operator."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from alertrisk.llm import queries
from alertrisk.session import build_session

JOBS = {
    "secrets": queries.secret_spans,
    "exact-copies": queries.exact_copies,
    "tokens": queries.token_round_trip,
    "lines": queries.deduplicated_lines,
    "fingerprints": queries.document_fingerprints,
    "toxicity": queries.toxicity_scores,
    "urls": queries.url_verdicts,
    "pack": queries.packed_pieces,
    "substrings": queries.repeated_substrings,
    "near-duplicates": queries.near_duplicate_groups,
    "near-classes": queries.near_duplicate_classes,
    "near-pairs": queries.near_duplicate_pairs,
    "fill-in-middle": queries.infilling_texts,
    "spellings": queries.spelling_groups,
    "quality": queries.quality_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="alertrisk.llm", description="Apply one operator to a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "corpus_dir",
            help="folder with documents.parquet, labels.parquet or pages.parquet",
        )
        subparser.add_argument(
            "output_dir", help="folder for the result; it must not exist yet"
        )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"corpus {args.job}"), args.corpus_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
