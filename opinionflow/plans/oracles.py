"""Reference SQL of the jobs, for DuckDB over the landed tables as views.

Each SQL text sits beside its job as a ``<JOB>_SQL`` constant; this module
only gathers them by job name. They state the results independently of the
Spark plans and serve as checks of them.
"""

from __future__ import annotations

from opinionflow.plans import corpus, feed, reports, topics


def oracle_queries() -> dict[str, str]:
    from opinionflow.streaming import feed as stream_feed

    found: dict[str, str] = {}
    for module in (corpus, feed, topics, reports, stream_feed,):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                found[name[: -len("_SQL")].lower()] = value
    return found
