"""featureworks: text features, vector scaling and supervised learning as Spark jobs.

Every operator takes and returns DataFrames.  Work runs on the executors as
built-in column expressions, shuffles and aggregates; only model parameters
and small aggregates ever reach the Spark driver.

Layout:

* ``sources``   -- readers and parsers for text lines, LIBSVM and dense labeled text.
* ``functions`` -- column expressions (line splitting, tokenizing, term hashing,
  keyed sampling, sparse vector arithmetic).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (TF-IDF, scaling,
  sampling, linear models, Naive Bayes, trees, word vectors, metrics).
* ``plans``     -- end-to-end jobs over named tables, one function per job.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
