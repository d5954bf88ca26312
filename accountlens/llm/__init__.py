"""Operators that turn raw web text into training data for language models.

Each module holds one operator over plain DataFrames; :mod:`accountlens.llm.jobs`
applies them to a folder of tables. Text is handled inside tasks as Arrow
buffers (see :mod:`accountlens.llm.texts`), in blocks of bounded size.
"""
