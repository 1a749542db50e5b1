"""Operators that prepare a corpus for training language models.

Per-document operators return a column: ``language``, ``toxicity``, ``extraction`` and ``bpe``.
Operators that compare or arrange rows take a DataFrame: ``minhash``, ``substrings``, ``knn``,
``cosine_dedup``, ``packing`` and ``warc``. ``queries`` applies each one to a directory of tables.

Nothing else in the library depends on this package.
"""
