"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface over DataFrames;
``tillroll.llm.queries`` binds them to a folder of tables.
"""
