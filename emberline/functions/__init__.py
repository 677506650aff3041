"""Scalar and generator column functions."""

from emberline.functions.columns import *
