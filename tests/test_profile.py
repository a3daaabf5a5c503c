"""The long profile table agrees, section by section, with the statement of each section."""

from __future__ import annotations

import datetime as dt
import math

from retailkit.operators import profiling
from retailkit.plans import profile
from retailkit.plans import sql as Q
from retailkit.schema import LINE_SCHEMA


def _records(con, name):
    cur = con.execute(Q.load(name))
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def test_repeated_lines_are_sought_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(profiling, "LINES_PER_TASK", 50)
    when = dt.datetime(2011, 1, 1)
    rows = [(str(i), "A", None, 1, when, 1.5, None, "UK") for i in range(300)] + [("7", "A", None, 1, when, 1.5, None, "UK")] * 3
    rows += [("8", "A", None, 1, when, 1.5, None, "FR")]
    report = profiling.repeated_line_report(spark.createDataFrame(rows, LINE_SCHEMA))
    assert [tuple(r) for r in report.collect()] == [("UK", 3, 1)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    # Dealt once, before anything is combined.
    assert "REPARTITION_BY_NUM" in plan and plan.count("hashpartitioning(_hash") == plan.count("REPARTITION_BY_NUM")
