"""skein: text clustering on Spark.

Reads raw tweet, web-page and user-post lines, turns them into hashed TF-IDF
vectors, pooled word vectors or per-user hashtag profiles, and groups them
with k-means.  Every step is a DataFrame transformation, so the work is
partitioned and shuffled by Spark and scales with the cluster.

Layout:
  functions/   column expressions (tokenising, hashtags, time parsing, vectors)
  sources/     reading raw line tables and writing result files
  operators/   DataFrame -> DataFrame building blocks (TF-IDF, k-means, ...)
  plans/       end-to-end jobs taking (spark, tables_dir)
  streaming/   Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
