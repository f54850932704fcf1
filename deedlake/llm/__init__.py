"""Operators that turn a web crawl into training data for language models."""

import sys

from pyspark import cloudpickle

# Serialize this package by value with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
