"""marquee: movie-catalog analytics written as Spark DataFrame jobs.

The package loads delimited movie records (typed tables, positional text
records, or raw CSV lines), cleans and filters them, aggregates them by key
and ranks keys by a composite score.  Every job is a DataFrame plan that
Spark optimises and runs in parallel; only small bookkeeping (a count, a
commit row, a file listing) ever reaches the driver.

Subpackages:

* ``functions``  Column -> Column helpers (number parsing, key trimming,
  score arithmetic, text formatting).
* ``sources``    readers and writers: Parquet tables, CSV, raw text lines,
  report text folders.
* ``operators``  DataFrame -> DataFrame building blocks (filters, grouped
  aggregates, scalar attachment, unions, top-k and full rankings).
* ``plans``      the movie jobs assembled from the building blocks.
* ``streaming``  incremental versions of the movie jobs over arriving files,
  and an idempotent merge into a stored director table.
"""

__version__ = "0.1.0"
