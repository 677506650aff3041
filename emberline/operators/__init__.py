"""Relational, graph, similarity and sketch operators over DataFrames."""
