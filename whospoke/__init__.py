"""whospoke: speaker identification over large recording corpora, as Spark jobs.

The library turns speaker annotations, diarizer turns and classifier scores
into chunk manifests, held-out dataset splits, trained speaker models,
evaluation metrics and who-spoke-when timelines.  Everything relational is
expressed with built-in Spark SQL expressions so Catalyst can prune, push down
and code-generate it; Python runs on executors only in the training-data
operators (``llm``).

Layout:

* ``sources``   - readers with explicit schemas (tables, annotation documents,
  file listings, catalogue validation).
* ``functions`` - column-expression helpers (intervals, labels, paths, scores,
  seeded ordering, number formatting).
* ``operators`` - DataFrame -> DataFrame building blocks (chunking, scoring,
  timelines, splits, metrics, upserts, exact ranking, ordered runs).
* ``plans``     - end-to-end jobs that read a data directory and return a
  DataFrame, writing their tables under the session's shared folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
