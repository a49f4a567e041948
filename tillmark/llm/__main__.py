"""Run a corpus job from the command line: ``python -m tillmark.llm JOB --data FOLDER``."""

from tillmark.cli import main
from tillmark.llm import jobs

JOBS = (
    jobs.rate_quality,
    jobs.identify_languages,
    jobs.count_word_pieces,
    jobs.group_similar_texts,
    jobs.report_contamination,
    jobs.rate_toxicity,
    jobs.group_similar_vectors,
    jobs.report_personal_data,
    jobs.plan_shards,
    jobs.plan_source_mix,
)

if __name__ == "__main__":
    main(
        jobs={job.__name__: job for job in JOBS},
        purpose="Prepare a text corpus, on Spark.",
    )
