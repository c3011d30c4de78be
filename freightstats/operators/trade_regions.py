"""Groups of survey areas that ship more among themselves than their size suggests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightstats.functions.measures import POUNDS_PER_TON
from freightstats.functions.text import withheld_area

#: The search holds the table of area pairs in memory; a survey has a few hundred areas.
MOST_PAIRS = 4_000_000
#: Smaller gains of modularity are rounding.
LEAST_GAIN = 1e-12


def pair_tons(current: DataFrame) -> DataFrame:
    """Tons from area to area, withheld areas left out.

    Sums of decimals do not depend on the order of their terms, so repeated runs
    search the same table.
    """
    known = current.where(~withheld_area("orig_cfs_area") & ~withheld_area("dest_cfs_area"))
    pounds = (F.col("wgt_factor") * F.col("shipmt_wght")).cast("decimal(28,12)")
    return known.groupBy("orig_cfs_area", "dest_cfs_area").agg((F.sum(pounds).cast("double") / POUNDS_PER_TON).alias("tons"))


def modularity(flows: np.ndarray, region: np.ndarray) -> float:
    """How much more the regions ship within themselves than areas of their size would by chance."""
    total, sizes = flows.sum(), flows.sum(axis=1)
    within = sum(flows[np.ix_(region == r, region == r)].sum() for r in np.unique(region))
    return float(within / total - sum((sizes[region == r].sum() / total) ** 2 for r in np.unique(region)))


def find_regions(flows: np.ndarray) -> np.ndarray:
    """A region number per area, for a symmetric table of flows in which every area has some.

    Areas move one at a time to the region that gains most, and regions merge
    when no move is left, until neither helps.
    """
    share = flows / flows.sum()
    size, count = share.sum(axis=1), len(share)
    region = np.arange(count)
    while True:
        belongs = np.eye(count)[region]
        links, sizes, moved = share @ belongs, size @ belongs, False
        for area in range(count):
            own = region[area]
            links_now, sizes_now = links[area].copy(), sizes.copy()
            links_now[own] -= share[area, area]
            sizes_now[own] -= size[area]
            # An unused number stands for a new region and gains 0.
            gains = 2 * (links_now - size[area] * sizes_now)
            best = int(gains.argmax())
            if gains[best] > gains[own] + LEAST_GAIN:
                links[:, own] -= share[:, area]
                links[:, best] += share[:, area]
                sizes[own] -= size[area]
                sizes[best] += size[area]
                region[area], moved = best, True
        if moved:
            continue
        gains = 2 * (belongs.T @ share @ belongs - np.outer(sizes, sizes))
        np.fill_diagonal(gains, -1.0)
        first, second = np.unravel_index(gains.argmax(), gains.shape)
        if gains[first, second] <= LEAST_GAIN:
            return region
        region[region == second] = first


def trade_regions(current: DataFrame) -> DataFrame:
    """Every area that ships or receives anything, with its region (named by its first area) and the grouping's modularity."""
    spark = current.sparkSession
    pairs = pair_tons(current).where("tons > 0").limit(MOST_PAIRS + 1).collect()
    if len(pairs) > MOST_PAIRS:
        raise ValueError(f"more than {MOST_PAIRS} pairs of areas")
    areas = sorted({area for a, b, _ in pairs for area in (a, b)})
    place = {area: k for k, area in enumerate(areas)}
    flows = np.zeros((len(areas), len(areas)))
    for a, b, tons in pairs:
        flows[place[a], place[b]] += tons
        flows[place[b], place[a]] += tons
    rows = []
    if areas:
        region = find_regions(flows)
        names = {r: areas[int(np.argmax(region == r))] for r in np.unique(region)}
        score = modularity(flows, region)
        rows = [(area, names[region[k]], float(flows[k].sum()), score) for k, area in enumerate(areas)]
    return spark.createDataFrame(rows, "cfs_area string, region string, tons double, modularity double")
