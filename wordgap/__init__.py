"""wordgap: Spark jobs for corpus statistics, keyword counts in JSON posts,
translation mining from a line-aligned corpus, and pay-gap reporting.

Each job is ``job(spark, tables_dir) -> DataFrame`` (see :mod:`wordgap.jobs`);
the building blocks take and return DataFrames.
"""
