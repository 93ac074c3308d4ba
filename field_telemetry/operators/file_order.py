"""All-or-nothing acceptance of files in name order when files share ids.

A file that passes its own checks is still rejected when an id of it
already sits in an earlier *accepted* file. Acceptance therefore depends on
the files before it, but only through ids that several candidate files
share. What counts is which files share something: ids that lie in the same
files are one case, however many they are. Files that are linked by such
cases, directly or through others, are settled together in one pass over
their names, so a long chain of files takes no more jobs than a pair.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from field_telemetry.operators.components import connected_components
from field_telemetry.sources.layers import stage

# Cases, counted by their files, that one task settles without looking for separate components.
ONE_TASK = 1_000_000


def settle(cases: pd.DataFrame) -> pd.DataFrame:
    """Accepts files in name order unless an accepted one shares a case with them. ``files`` of each case are sorted."""
    shared: dict[str, list[int]] = {}
    for case, files in enumerate(cases["files"]):
        for name in files:
            shared.setdefault(name, []).append(case)
    taken, verdicts = set(), []
    for name in sorted(shared, key=str.encode):
        accepted = taken.isdisjoint(shared[name])
        if accepted:
            taken.update(shared[name])
        verdicts.append((name, accepted))
    return pd.DataFrame(verdicts, columns=["file_name", "accepted"])


def accept_in_order(candidates: DataFrame, ids: DataFrame, work_path: str, one_task: int = ONE_TASK) -> DataFrame:
    """Resolve shared ids between candidate files.

    ``candidates`` holds ``file_name`` of files without local violations,
    ``ids`` the distinct (file_name, uuid) pairs. Returns one row per
    candidate file: ``file_name`` and ``accepted``.
    """
    names = candidates.select("file_name")
    holders = (ids.join(names, "file_name", "left_semi").groupBy("uuid")
               .agg(F.count(F.lit(1)).alias("n"), F.collect_set("file_name").alias("files")).filter("n > 1"))
    cases = stage(holders.select(F.array_sort("files").alias("files")).distinct(), f"{work_path}/cases")
    size = cases.agg(F.sum(F.size("files"))).first()[0]
    if size is None:
        return names.withColumn("accepted", F.lit(True))
    first = F.element_at("files", 1)
    if size <= one_task:
        grouped = cases.withColumn("component", F.lit(""))
    else:
        roots = connected_components(cases.select(first.alias("a"), F.explode("files").alias("b")))
        grouped = (cases.withColumn("node", first).join(roots, "node", "left")
                   .select("files", F.coalesce("root", "node").alias("component")))
    settled = grouped.groupBy("component").applyInPandas(settle, "file_name string, accepted boolean")
    settled = stage(settled, f"{work_path}/settled")
    return names.join(settled, "file_name", "left").select("file_name", F.coalesce("accepted", F.lit(True)).alias("accepted"))
