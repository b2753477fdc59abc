"""Operators for preparing large language-model training corpora on Spark.

Each module holds one operator on DataFrames of documents, pages or vectors;
``words`` has the text scanning they share and ``queries`` applies them to the
tables of a folder.
"""
