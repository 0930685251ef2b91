"""Run one batch job over a folder of tables: ``python -m wordgap JOB TABLES_DIR``.

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder.  Under ``spark-submit`` the cluster's session is
used; ``--master`` starts a session of its own.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wordgap.jobs import JOBS
from wordgap.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wordgap", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="start a session with this master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", help="folder that all executors share, for results "
                        "and checkpoints; the default is the session's spark.checkpoint.dir")
    args = parser.parse_args(argv)
    if args.master:
        spark = local_session(args.master, checkpoint_dir=args.checkpoint_dir)
    else:
        spark = SparkSession.builder.getOrCreate()
        if args.checkpoint_dir:
            spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
