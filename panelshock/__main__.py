"""Run one job from the command line.

    python -m panelshock <job> <data_dir> [--layers ROOT [--replace]] [--output PATH] [--show N] [--master URL]

``data_dir`` holds ``price_cells.parquet``, ``trend_rows.parquet`` and
``landed_files.parquet``. With ``--layers`` a job starts from the layers stored under
ROOT; with ``--replace`` too, a layer's job computes that layer from the stored tables
before it and replaces its table there. With ``--output`` the result is written as Parquet
(replacing PATH); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from panelshock import jobs
from panelshock.plans import refresh
from panelshock.session import build_session
from panelshock.sources import layers, tables


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelshock", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir")
    parser.add_argument("--layers")
    parser.add_argument("--replace", action="store_true")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    job = getattr(jobs, args.job)
    if args.replace:
        if not args.layers or args.job not in refresh.LAYER_ORDER:
            parser.error("--replace needs --layers and the job of a layer")
        cells, rows = tables.price_cells(spark, args.data_dir), tables.trend_rows(spark, args.data_dir)
        refresh.run_stage(spark, args.layers, args.job, cells, rows)
        df = layers.read_table(spark, args.layers, args.job)
    elif args.layers:
        if "root" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} reads raw tables only")
        df = job(spark, args.data_dir, root=args.layers)
    else:
        df = job(spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
