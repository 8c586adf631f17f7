"""Command line: run one job over a folder of tracker tables.

    python -m auditlake JOB LOCATION [--out PATH] [--show N] [--param KEY=VALUE ...]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  ``--param`` values are passed to the job as keyword arguments
(dates as YYYY-MM-DD, numbers as numbers, ``none`` as None).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from auditlake import jobs
from auditlake.session import build_session


def _value(text: str):
    if text.lower() == "none":
        return None
    for parse in (int, float, dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    return text


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv=None) -> None:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="auditlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(names))
    parser.add_argument("location", help="folder holding issues.parquet, journals.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = names[args.job](spark, args.location, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
