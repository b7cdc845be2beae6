"""Command line: run the analytics stages on a purchase export.

    python -m farelane [--master local[*]] [--csv] run --purchases PATH --output DIR
    python -m farelane stage {prepare,repurchase,next_purchase,profile} --output DIR [--purchases PATH]

``run`` resumes at the first stage whose output is missing.  Set
``spark.checkpoint.dir`` to a shared folder on a cluster (``--checkpoint-dir``
is used only when the session has none).
"""

from __future__ import annotations

import argparse
import sys

from farelane.plans import stages
from farelane.session import build_session, ensure_checkpoint_dir


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farelane", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--checkpoint-dir", default=None, help="checkpoint folder when the session has none")
    parser.add_argument("--csv", action="store_true", help="legs, customers, repurchase and predictions as CSV under the exporter's names")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run all four stages, resuming after a stop")
    run.add_argument("--purchases", required=True)
    run.add_argument("--output", required=True)
    one = sub.add_parser("stage", help="run one stage")
    one.add_argument("name", choices=stages.STAGES)
    one.add_argument("--output", required=True)
    one.add_argument("--purchases")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    if args.command == "run":
        stages.run_all(spark, args.purchases, args.output, csv=args.csv)
        return 0
    if args.name == "prepare" and not args.purchases:
        parser.error("the prepare stage needs --purchases")
    layout = stages.RunLayout(args.output, args.csv)
    steps = {
        "prepare": lambda: stages.prepare_stage(spark, args.purchases, layout),
        "repurchase": lambda: stages.repurchase_stage(spark, layout),
        "next_purchase": lambda: stages.next_purchase_stage(spark, layout),
        "profile": lambda: stages.profile_stage(spark, layout),
    }
    # Without the export's path a following ``run`` cannot tell what this stage came from, and repeats it.
    source = stages.source_version(spark, args.purchases, layout) if args.purchases else ""
    stages.run_stage(spark, layout, args.name, steps[args.name], source)
    return 0


if __name__ == "__main__":
    sys.exit(main())
