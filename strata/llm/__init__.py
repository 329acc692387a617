"""Operators that prepare text corpora for language-model training, on Spark DataFrames.

Each module holds one operator: repeated-passage removal, URL filtering, benchmark
decontamination, secret scanning, chat formatting, sharding, language identification,
mixing of sources, the n-gram Jaccard join, embedding near-duplicates, filter interactions,
conversation repair and quality rules.
``queries`` applies them to the tables of a folder.
"""
