"""The jobs, one module per data set, with DuckDB SQL stating their results in ``*_sql``."""
