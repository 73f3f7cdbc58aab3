"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a folder of tables.
"""
