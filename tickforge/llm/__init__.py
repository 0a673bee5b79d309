"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to
whole tables.
"""
