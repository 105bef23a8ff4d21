"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and, at its end, the job
that applies it to the stored tables ``documents``, ``benchmark``, ``labels`` or
``conversations`` under a root folder.  Nothing else in the library imports this package.
"""
