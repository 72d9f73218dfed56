"""Run a corpus job from the command line: ``python -m doordrop.llm <job> <data folder> [options]``."""

import sys

from doordrop import cli
from doordrop.llm import jobs

sys.exit(cli.main(offered=cli.jobs(jobs)))
