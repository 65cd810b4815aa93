"""Command line: ``python -m revlens JOB DATA_DIR [--needle TEXT] [--k N] [--lookup DIR] [--out DIR] [--show N] [--write DIR] [--explain]``.

Runs one job against the tables in DATA_DIR (a folder holding
``<table>.parquet``; jobs over the dump also take a folder of ``::`` text files).
``--needle``, ``--k`` and ``--lookup`` set the search text, the number of rows and
the dump that addresses are looked up in, for jobs that have them.
``run_text_jobs`` reads a whole dump as text from DATA_DIR and also needs ``--reviews``,
``--businesses``, ``--users`` and ``--out``; ``--place`` is its second search text.
``--write`` saves the result as Parquet; ``--show``
prints the first rows; ``--explain`` prints the formatted physical plan of the
result instead of computing it (jobs that must write first still do).  On a
cluster, ship the package with ``spark-submit --py-files revlens.zip
revlens/__main__.py JOB DATA_DIR ...``; ``python -m revlens`` starts a local
session.
"""

from __future__ import annotations

import argparse
import inspect

from revlens.jobs import dump_jobs, maintenance_jobs, table_jobs, text_jobs
from revlens.session import build_session


def available_jobs() -> dict:
    """Every job that takes (spark, data_dir), and the run over text files, by name."""
    jobs = {}
    for module in (dump_jobs, table_jobs, maintenance_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs | {"run_text_jobs": text_jobs.run_text_jobs}


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and show, save or explain its result."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="folder for the job's own outputs (default: under spark.checkpoint.dir)")
    parser.add_argument("--needle", help="text to search for")
    parser.add_argument("--place", help="second text to search for, in the addresses of reviewed businesses")
    for kind in ("reviews", "businesses", "users"):
        parser.add_argument(f"--{kind}", help=f"text file or folder with the lines of {kind}")
    parser.add_argument("--k", type=int, help="number of best rows")
    parser.add_argument("--lookup", help="dump that holds the businesses, if not DATA_DIR")
    parser.add_argument("--write", help="save the result as Parquet in this new folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--explain", action="store_true", help="print the physical plan and stop")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    given = {"out_dir": args.out, "needle": args.needle, "k": args.k, "lookup_dir": args.lookup, "place": args.place}
    given |= {"reviews": args.reviews, "businesses": args.businesses, "users": args.users}
    kwargs = {name: value for name, value in given.items() if value is not None}
    unknown = kwargs.keys() - inspect.signature(fn).parameters.keys() - {"out_dir"}
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if "out_dir" not in inspect.signature(fn).parameters:
        kwargs.pop("out_dir", None)
    needed = [name for name, p in list(inspect.signature(fn).parameters.items())[2:] if p.default is p.empty and name not in kwargs]
    if needed:
        parser.error(f"{args.job} needs {', '.join(needed)}")
    spark = build_session()
    result = fn(spark, args.data_dir, **kwargs)
    if args.explain:
        result.explain("formatted")
        return
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
