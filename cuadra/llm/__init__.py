"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. :mod:`cuadra.llm.queries` applies each operator
to the tables in a data directory.
"""
