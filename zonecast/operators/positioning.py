"""Moving free cabs from zones that have too many to zones that have too few."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Paths whose minutes differ by less than this are equally long.
SAME = 1e-9
MOVES = "timestamp timestamp_ntz, from_zone int, to_zone int, cabs bigint, minutes double"


def plan_moves(minutes: np.ndarray, spare: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Cabs to send from each row to each column: as many as possible, in the fewest minutes in total.

    ``minutes`` is infinite where no move is possible. Each step sends cabs along the
    cheapest path to a zone that still wants some; a path may redirect cabs sent earlier,
    which keeps the plan the cheapest one for the number of cabs moved so far.
    """
    moved = np.zeros(minutes.shape, np.int64)
    spare, wanted = spare.copy(), wanted.copy()
    while True:
        leave, arrive = np.where(spare > 0, 0.0, np.inf), np.full(len(wanted), np.inf)
        redirected, origin = np.full(len(spare), -1), np.full(len(wanted), -1)
        while True:
            ways = leave[:, None] + minutes
            shorter = ways.min(0) < arrive - SAME
            if not shorter.any():
                break
            origin[shorter], arrive[shorter] = ways.argmin(0)[shorter], ways.min(0)[shorter]
            undone = np.where(moved > 0, arrive - np.where(moved > 0, minutes, 0), np.inf)
            shorter = undone.min(1) < leave - SAME
            redirected[shorter], leave[shorter] = undone.argmin(1)[shorter], undone.min(1)[shorter]
        ends = np.where(wanted > 0, arrive, np.inf)
        end = to = int(ends.argmin())
        if ends[end] == np.inf:
            return moved
        path, cabs = [], wanted[end]
        while True:
            start = origin[to]
            path.append((start, to, 1))
            if redirected[start] < 0:
                break
            to = redirected[start]
            path.append((start, to, -1))
            cabs = min(cabs, moved[start, to])
        cabs = min(cabs, spare[start])
        for i, j, sign in path:
            moved[i, j] += sign * cabs
        spare[start] -= cabs
        wanted[end] -= cabs


def best_moves(balance: DataFrame, drives: DataFrame) -> DataFrame:
    """A best plan for each hour.

    ``balance`` has ``timestamp, zone_id, surplus``, which is negative for a shortage;
    ``drives`` has the ``minutes`` between ``from_zone`` and ``to_zone``. An hour's plan sees at
    most one row for each pair of zones, whatever the number of trips.
    """
    spare = balance.where("surplus > 0").select("timestamp", F.col("zone_id").alias("from_zone"), F.col("surplus").alias("spare"))
    wanted = balance.where("surplus < 0").select("timestamp", F.col("zone_id").alias("to_zone"), (-F.col("surplus")).alias("wanted"))
    links = spare.join(drives, "from_zone").join(wanted, ["timestamp", "to_zone"])

    def plan(links: pd.DataFrame) -> pd.DataFrame:
        starts, i = np.unique(links["from_zone"], return_inverse=True)
        ends, j = np.unique(links["to_zone"], return_inverse=True)
        minutes, spare, wanted = np.full((len(starts), len(ends)), np.inf), np.zeros(len(starts), np.int64), np.zeros(len(ends), np.int64)
        minutes[i, j], spare[i], wanted[j] = links["minutes"], links["spare"], links["wanted"]
        moved = plan_moves(minutes, spare, wanted)[i, j]
        return links.assign(cabs=moved)[moved > 0][["timestamp", "from_zone", "to_zone", "cabs", "minutes"]]

    # Tasks get the solver itself, so that executors can do without the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # A plan takes much more time than its few rows suggest, so the hours are spread over all cores.
    cores = links.sparkSession.sparkContext.defaultParallelism
    return links.repartition(cores, "timestamp").groupBy("timestamp").applyInPandas(plan, MOVES)
