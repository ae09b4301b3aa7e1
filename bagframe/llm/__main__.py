from bagframe.cli import collect_jobs, main
from bagframe.llm import jobs

main(jobs=collect_jobs([jobs]))
