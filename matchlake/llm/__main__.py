"""CLI for the text jobs: ``python -m matchlake.llm JOB --input DIR [--result DIR]``."""

from matchlake.cli import main
from matchlake.llm import queries

_JOBS = [
    queries.document_languages,
    queries.exact_duplicate_documents,
    queries.near_duplicate_documents,
    queries.contaminated_documents,
    queries.document_quality,
    queries.document_probabilities,
    queries.source_mix,
    queries.conversation_windows,
    queries.document_token_counts,
    queries.document_token_files,
]

TOPICS = {"Training data": {job.__name__: job for job in _JOBS}}

if __name__ == "__main__":
    main(topics=TOPICS)
