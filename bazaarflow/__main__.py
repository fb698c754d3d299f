"""Run one job over a table folder and write its result as Parquet.

    python -m bazaarflow <job> <tables_dir> <output_dir> [key=value ...]

Jobs are the functions of ``bazaarflow.plans``; ``key=value`` pairs are
passed as keyword parameters (integers and floats are converted). The
output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import sys

from bazaarflow.plans import catalog, messages, metrics, orders, search, streams
from bazaarflow.session import build_session

MODULES = (messages, catalog, orders, search, metrics, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str]) -> None:
    if len(argv) < 3:
        raise SystemExit(__doc__)
    job, tables_dir, output = argv[:3]
    params = dict(a.split("=", 1) for a in argv[3:])
    spark = build_session(app=f"bazaarflow-{job}")
    result = find_job(job)(spark, tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])
