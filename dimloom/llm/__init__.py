"""Operators that prepare text, chats and embeddings for training language models.

Each module holds one operator: functions from DataFrames to DataFrames. The
ready-made jobs over a folder of tables are in :mod:`dimloom.llm.jobs`.
"""
