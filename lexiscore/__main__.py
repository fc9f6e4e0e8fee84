"""``python -m lexiscore``: the batch jobs' command line."""

from lexiscore.cli import main

main()
