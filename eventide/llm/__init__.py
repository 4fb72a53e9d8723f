"""Operators that prepare documents for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with
its own parameters.  ``queries`` applies them to a folder of tables.
"""
