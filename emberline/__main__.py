import sys

from emberline.cli import run

sys.exit(run())
