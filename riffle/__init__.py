"""riffle: Spark jobs for an implicit-feedback music recommender and a terrain cover classifier.

Subpackages:

* ``sources``   -- read and parse the raw exports (text lines, terrain tables, CSV)
* ``functions`` -- column expressions (parsing rules, seeded hashing, one-hot decoding)
* ``operators`` -- reusable DataFrame operators (alias resolution, skew-safe running sums,
  per-user AUC, negative sampling, top-k, class metrics, keyed upserts)
* ``plans``     -- the jobs, each a function of ``(spark, data_dir, ...)``
* ``streaming`` -- Structured Streaming versions of the ingestion and scoring jobs
"""
