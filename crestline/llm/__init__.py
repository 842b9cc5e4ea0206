"""Training-data operators for text corpora: chat formatting, deduplication, language
identification, packing, secret scans, fingerprints, tokenization and quality rules.

Operators take DataFrames and return DataFrames. `crestline.llm.jobs` applies each one to the
tables of a folder. Nothing else in the library imports this package.
"""
