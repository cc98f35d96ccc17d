"""Command line: run the curation pipeline or a report against a data folder.

    python -m squall publish --root DATA --snapshots OUT [--run-ts 20240101_010000] [--target N]
    python -m squall serve   --root DATA --snapshots OUT --serving SERVE [--run-ts ...]
    python -m squall report  NAME --root DATA --out PATH

On a cluster, ship the package (``--py-files squall.zip``) and submit
``squall/__main__.py`` with the same arguments.

``report`` writes any job of ``squall.plans`` (landing, reports, responses) as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from squall.plans import landing, publish, reports, responses
from squall.plans.workspace import utc_run_stamp
from squall.session import build_session
from squall.sources import tables
from squall.sources.files import read_landing_folder


def _job(name: str):
    for module in (reports, landing, responses):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="squall")
    sub = parser.add_subparsers(dest="command", required=True)
    for cmd in ("publish", "serve"):
        p = sub.add_parser(cmd)
        p.add_argument("--root", required=True)
        p.add_argument("--landing-folder", help="raw JSON files to read in place of the landed_objects table")
        p.add_argument("--snapshots", required=True)
        p.add_argument("--run-ts", default=None)
        p.add_argument("--target", type=int, default=publish.DEFAULT_TARGET)
        p.add_argument("--seed", type=int, default=publish.DEFAULT_SEED)
        if cmd == "serve":
            p.add_argument("--serving", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--root", required=True)
    rep.add_argument("--out", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "report":
        _job(args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)
        return 0
    landed = (read_landing_folder(spark, args.landing_folder) if args.landing_folder
              else tables.landed_objects(spark, args.root))
    stations = tables.stations(spark, args.root)
    run_ts = args.run_ts or utc_run_stamp()
    if args.command == "publish":
        _, counts = publish.curate_and_publish(spark, landed, stations, args.snapshots, run_ts,
                                               args.target, args.seed)
    else:
        _, counts = publish.raw_to_serving(spark, landed, stations, args.snapshots, args.serving, run_ts,
                                           args.target, args.seed)
    print(f"run {run_ts}: real={counts.real_rows} final={counts.final_rows} loaded={counts.loaded_rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
