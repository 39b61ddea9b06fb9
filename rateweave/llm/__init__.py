"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: near-duplicate documents (``simhash``),
repeated lines (``line_dedup``), repeated passages (``passages``), URL
filtering (``url_filter``), source mixing (``mixing``), personal data
(``pii``), quality rules (``quality``), language identification
(``language``), license notices (``licenses``) and benchmark leaks
(``decontamination``).  ``queries`` applies each to a folder of tables.
"""
