"""emberline: batch and streaming analytics jobs written on Spark's DataFrame API.

Subpackages:

- ``sources``: typed table loaders, delimited and plain text scans, and writers.
- ``functions``: column expressions (tokenising, lenient parsing, unit conversion,
  rounding).
- ``operators``: relational building blocks, graph search, item similarity and
  approximate counts.
- ``plans``: end-to-end jobs over the input tables.
- ``streaming``: the same analyses as Structured Streaming queries with durable
  state and exactly-once sinks.
"""

__version__ = "0.1.0"
