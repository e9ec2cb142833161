"""Command line.

    python -m starforge job <name> <tables-folder> <output-folder>
        run one job of ``starforge.jobs`` and write its result as Parquet
    python -m starforge refresh <feeds-folder> <warehouse-folder>
        load CSV feeds through bronze, silver and gold and publish the run
    python -m starforge load-bronze <feeds-folder> <warehouse-folder>
    python -m starforge load-silver <warehouse-folder>
    python -m starforge publish-gold <warehouse-folder>
        run one layer from what the layer before it has published

Loads are stamped with the current time in UTC, or with the one given by a last
argument such as ``--at=2026-01-01T06:00:00``.
"""

from __future__ import annotations

import datetime as dt
import sys

from starforge import jobs
from starforge.plans.layers import Warehouse, new_run_id
from starforge.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) == 4 and argv[0] == "job":
        name, root, output = argv[1:]
        job = getattr(jobs, name, None)
        if job is None or name.startswith("_") or not callable(job):
            print(f"unknown job {name}", file=sys.stderr)
            return 2
        job(build_session(), root).write.mode("errorifexists").parquet(output)
        return 0
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if argv and argv[-1].startswith("--at="):
        at = dt.datetime.fromisoformat(argv.pop().removeprefix("--at="))
    loads = {
        ("refresh", 3): lambda house: house.refresh(argv[1], run_ts=at),
        ("load-bronze", 3): lambda house: house.load_bronze(argv[1], new_run_id()),
        ("load-silver", 2): lambda house: house.load_silver(new_run_id(), at),
        ("publish-gold", 2): lambda house: house.publish_gold(new_run_id()),
    }
    load = loads.get((argv[0], len(argv))) if argv else None
    if load:
        for table, rows in load(Warehouse(build_session(), argv[-1])).items():
            print(*([table] if isinstance(table, str) else table), rows, sep="\t")
        return 0
    print(__doc__, file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
