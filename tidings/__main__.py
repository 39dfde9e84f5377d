"""Command line: run one job over a data folder.

    python -m tidings JOB FOLDER [--out PATH] [--show N]

``--out`` writes the result as Parquet (the path must not exist yet);
``--show`` prints the first N rows.  ``python -m tidings --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from tidings.plans import archive, corpus, evaluation, features, feeds, messages, model, model_choice
from tidings.session import build_session
from tidings.streaming import ingest, live, polling, recent, titles

MODULES = (corpus, features, evaluation, archive, feeds, messages, model, model_choice, ingest, polling, recent, titles, live)
HELPERS = {"corpus", "reviewed", "headlines", "responses", "messages", "archive_rows", "saved_model",
           "train_and_save", "tag_source_files", "complete_rows", "split_corpus", "model_store", "deliver_latest"}


def jobs() -> dict:
    """Every public ``job(spark, folder)`` of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and not name.startswith("_") and name not in HELPERS \
                    and fn.__module__ == module.__name__ \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tidings")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = build_session()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
