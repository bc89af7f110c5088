"""Command-line entry point for the corpus jobs: ``python -m tallycart.llm``."""

from tallycart.cli import main
from tallycart.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.simhash_components,
    queries.repeated_passages,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.shard_assignment,
    queries.embedding_neighbours,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
