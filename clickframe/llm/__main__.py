from clickframe.cli import main
from clickframe.llm.jobs import JOBS

main(jobs=JOBS)
