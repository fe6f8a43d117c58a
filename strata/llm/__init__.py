"""Operators for preparing language-model training text.

Nothing outside this package imports it.  ``strata.llm.jobs`` applies each
operator to the tables of a data folder; the other modules hold the operators.
"""
