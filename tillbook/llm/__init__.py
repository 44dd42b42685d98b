"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrame to DataFrame over a
``documents`` table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) or
an ``embeddings`` table.  :mod:`tillbook.llm.queries` has one ``(spark, base)``
entry point per operator.  Executors must be able to import this package.
"""
