"""Relational building blocks the reports are made of.

Each operator is a composition of DataFrame operations chosen so that it
partitions by its keys, pre-aggregates before shuffling, and never gathers
an unbounded group into one task.
"""
