"""Run a job from the command line: ``python -m cytospark <job> <input> <output>``."""

from cytospark.cli import main

main()
