"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator preserves all input rows and columns and adds its output columns, overwriting
any input columns of the same name. Null text is treated as empty, and an empty input produces an empty result.
"""
