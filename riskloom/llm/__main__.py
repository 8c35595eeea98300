"""Entry point for ``python -m riskloom.llm`` and for ``spark-submit``."""

import sys

from riskloom.cli import main
from riskloom.llm import jobs

JOBS = (
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.repeated_line_report,
    jobs.repeated_passage_report,
    jobs.document_fingerprints,
    jobs.personal_data_report,
    jobs.toxicity_scores,
    jobs.source_mix,
    jobs.piece_segmentations,
    jobs.shard_manifest,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
