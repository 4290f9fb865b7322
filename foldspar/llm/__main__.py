"""Run a corpus job: ``python -m foldspar.llm <job> <data folder>``."""

from foldspar.__main__ import main
from foldspar.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
