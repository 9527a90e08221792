"""Shared utilities for corpus operators: input tables, executor-side Python and vectorised tokenisation."""
