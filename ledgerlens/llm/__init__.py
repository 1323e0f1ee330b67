"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface and, at its end, the job that
applies it to a stored table with production parameters. ``ledgerlens`` itself never
imports this subpackage.
"""
