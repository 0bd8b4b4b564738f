"""Run a corpus report from the command line."""

from clipkeep.cli import main
from clipkeep.llm import queries

REPORTS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.simhash_groups,
    queries.repeat_removal,
    queries.shared_line_removal,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.personal_data_findings,
    queries.source_mix,
    queries.embedding_neighbours,
    queries.whitened_embeddings,
    queries.top_collocations,
    queries.warc_round_trip,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
