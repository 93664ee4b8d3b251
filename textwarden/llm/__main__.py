"""Run a corpus job from the command line: ``python -m textwarden.llm JOB DATA_DIR [options]``."""

from textwarden.cli import main
from textwarden.llm import jobs

JOBS = (
    jobs.embedding_neighbours,
    jobs.document_token_counts,
    jobs.documents_without_recurring_lines,
    jobs.formatted_conversations,
    jobs.near_duplicate_documents,
    jobs.document_languages,
    jobs.benchmark_contamination,
    jobs.capture_verdicts,
    jobs.document_encodings,
    jobs.archived_pages,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
