"""CLI for corpus jobs: ``python -m skyloom.llm JOB INPUT_DIR OUTPUT_DIR [options]``."""

import sys
from collections.abc import Sequence

from skyloom import cli
from skyloom.llm import exports, jobs

JOBS = (
    jobs.toxicity_scores,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_classes,
    jobs.benchmark_overlap,
    jobs.personal_data_report,
    jobs.language_model_scores,
    jobs.document_shards,
    jobs.packed_documents,
    exports.export_harmless,
    exports.export_deduplicated,
    exports.export_decontaminated,
    exports.export_redacted,
    exports.export_turns,
    exports.export_revisits,
    exports.export_shards,
    exports.export_sequences,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the ``JOBS``."""
    return cli.main(
        argv, cli.build_parser({job.__name__: job for job in JOBS}, "skyloom.llm")
    )


if __name__ == "__main__":
    sys.exit(main())
