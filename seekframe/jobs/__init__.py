"""Prebuilt jobs for a store of text passages with embeddings.

Each job takes a Spark session and the input table directory, and returns its result as a DataFrame.
Jobs that persist data also take ``database_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job module has a companion ``*_sql`` module with reference queries in
DuckDB SQL, and the tests compare their results.
"""
