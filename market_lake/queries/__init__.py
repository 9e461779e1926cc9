"""Named queries over a snapshot directory, each a function of ``(spark, data_dir)``.

Job-backed queries run their job on a new lake in the shared scratch directory and return the
stored output. The others compute their result directly from the snapshot.
"""
