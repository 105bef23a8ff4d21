"""custodia: Spark jobs that clean, de-duplicate, link and validate enforcement-record releases.

Each release arrives as workbook rows with file, sheet and row provenance.  The package turns
them into published tables: blank and redacted columns dropped, duplicate events and records
flagged, detention stints rolled up into stays, arrests matched to stays by nearest book-in
time, and every table graded by data-quality rules before it is written.

Modules:
    functions  column expressions (text tests, keys, time arithmetic, title parsing)
    operators  DataFrame -> DataFrame building blocks (cleaning, episodes, spells, matching,
               quality rules, numbering, lookups)
    sources    reading tables, decoding workbook cells, parsing saved listing pages, writers
    plans      the dataset jobs and reports composed from the operators
    streaming  incremental versions of the per-person flags for arriving records
"""

__version__ = "0.1.0"
