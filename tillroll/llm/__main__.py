"""Command-line entry point for the corpus jobs: `python -m tillroll.llm JOB DATA_DIR`."""

from tillroll.cli import main
from tillroll.llm import queries

JOBS = (
    queries.page_texts,
    queries.line_quality,
    queries.quality_scores,
    queries.language_scores,
    queries.near_duplicates,
    queries.repeated_paragraphs,
    queries.repeated_bytes,
    queries.benchmark_overlap,
    queries.packed_pieces,
    queries.document_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
