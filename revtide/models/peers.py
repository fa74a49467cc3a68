"""Finding, for each company, the others whose recent growth moved most like its own.

Centred and scaled to unit length, two growth profiles have their Pearson correlation as dot product, so this is a
nearest-neighbour search. The profiles are divided into cells of a fixed mean size, and a company looks only in the
cells nearest to it. Their number, and so the comparisons per company, grows with the square of the logarithm of the
companies. A good peer in a farther cell can be missed, but every correlation returned is exact.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from revtide.functions.months import month_to_period
from revtide.functions.timeline import latest_month
from revtide.models.cells import CellTree, fit_cells
from revtide.operators.skew import broadcast_if_small
from revtide.sources.tables import empty_table
from revtide.sources.workspace import materialize

PROFILE_MONTHS = 24

COMPANIES_PER_CELL = 16

# A task compares at most this many seekers with this many candidates at once. Larger cells take several tiles.
TILE_SIZE = 2000


def find_growth_peers(
    facts: DataFrame, peers: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """The best ``peers`` found for every company with positive revenue throughout the table's last three years."""
    companies = materialize(build_growth_profiles(facts))
    n_cells = math.ceil(companies.count() / COMPANIES_PER_CELL)
    if not n_cells:
        return empty_table(
            facts.sparkSession,
            "code string, rank int, peer_code string, correlation double",
        )
    tree = fit_cells(companies, n_cells, PROFILE_MONTHS)
    probes = get_probe_count(n_cells, peers)
    housed = materialize(
        companies.withColumn("home", _nearest_cells("profile", tree, probes)[0])
    )

    # Only cells with companies are probed, so looking in more of them than peers are wanted always finds enough.
    occupied = tree.holding(
        housed.select("home").distinct().toArrow()["home"].to_numpy()
    )
    located = materialize(
        housed.withColumn("cells", _nearest_cells("profile", occupied, probes))
    )
    found = _top_candidates_per_tile(_assign_tiles(located, peers, tile_size), peers)
    rank = row_number().over(
        Window.partitionBy("code").orderBy(desc("correlation"), "peer_code")
    )
    return found.select("code", rank.alias("rank"), "peer_code", "correlation").filter(
        col("rank") <= peers
    )


def get_probe_count(n_cells: int, peers: int) -> int:
    return max(2 * peers, math.ceil(math.log2(n_cells) ** 2 / 3))


def build_growth_profiles(facts: DataFrame) -> DataFrame:
    """Each eligible company's log growth over a year earlier in the last 24 months.

    The ``profile`` is that growth less its ``mean``, divided by the ``length`` of what remains.
    """
    span = PROFILE_MONTHS + 12
    recent = facts.filter(
        (month_to_period("date") > month_to_period(latest_month(facts)) - span)
        & (col("revenue") > 0)
    )
    revenues = sort_array(collect_list(struct("date", "revenue")))["revenue"]
    now = F.slice("revenues", 13, PROFILE_MONTHS)
    then = F.slice("revenues", 1, PROFILE_MONTHS)
    return (
        recent.groupBy("code")
        .agg(revenues.alias("revenues"))
        .filter(size("revenues") == span)
        .withColumn("growth", zip_with(now, then, _log_ratio))
        .filter(array_max("growth") > array_min("growth"))
        .withColumn(
            "mean",
            aggregate("growth", lit(0.0), lambda total, x: total + x) / PROFILE_MONTHS,
        )
        .withColumn("centred", transform("growth", lambda x: x - col("mean")))
        .withColumn(
            "length",
            sqrt(aggregate("centred", lit(0.0), lambda total, x: total + x * x)),
        )
        .select(
            "code",
            transform("centred", lambda x: x / col("length")).alias("profile"),
            "mean",
            "length",
        )
    )


def _log_ratio(a: Column, b: Column) -> Column:
    """Dividing first keeps steady growth exactly constant; it is avoided only where the ratio would overflow."""
    return when((a / b).between(1e-300, 1e300), ln(a / b)).otherwise(ln(a) - ln(b))


def _nearest_cells(profile: str, tree: CellTree, count: int) -> Column:
    """The numbers of the ``count`` nearest cells, nearest first."""

    def nearest(batch: pa.Array) -> pa.Array:
        cells = tree.nearest(batch.flatten().to_numpy().reshape(len(batch), -1), count)
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
            pa.list_(pa.int32())
        )

    return arrow_udf(nearest, "array<int>")(profile)


def _assign_tiles(located: DataFrame, peers: int, tile_size: int) -> DataFrame:
    """Deal each cell's seekers and candidates into tiles so that every seeker meets every candidate exactly once.

    Companies with the same profile tie as peers, and ties go to the lowest codes. Only those can ever be chosen,
    so the rest of a crowd of copies need not be candidates.
    """
    seekers = located.select(
        "code", "profile", explode("cells").alias("cell"), lit(True).alias("seeks")
    )
    candidates = (
        located.withColumn(
            "copy", row_number().over(Window.partitionBy("profile").orderBy("code"))
        )
        .filter(col("copy") <= peers + 1)
        .select("code", "profile", col("home").alias("cell"), lit(False).alias("seeks"))
    )
    entries = seekers.unionByName(candidates)
    seeks = col("seeks")
    grid = entries.groupBy("cell").agg(
        ceil(count_if(seeks) / tile_size).alias("n_rows"),
        ceil(count_if(~seeks) / tile_size).alias("n_columns"),
    )

    def lanes(count: str, takes_one: Column) -> Column:
        own = array(pmod(xxhash64("code"), count))
        return explode(when(takes_one, own).otherwise(sequence(lit(0), col(count) - 1)))

    return (
        entries.join(broadcast_if_small(grid.filter(col("n_columns") > 0)), "cell")
        .withColumn("tile_row", lanes("n_rows", seeks))
        .withColumn("tile_column", lanes("n_columns", ~seeks))
        .select("cell", "tile_row", "tile_column", "seeks", "code", "profile")
    )


def _top_candidates_per_tile(tiles: DataFrame, peers: int) -> DataFrame:
    """Each seeker's best candidates in each of its tiles. Only these leave the task, not the pairs compared."""

    def best(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("code")
        codes = tile["code"]
        seeks = tile["seeks"].to_numpy()
        profiles = (
            tile["profile"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        seekers = np.flatnonzero(seeks)
        candidates = np.flatnonzero(~seeks)
        scores = profiles[seekers] @ profiles[candidates].T
        chosen = np.empty((min(peers + 1, len(candidates)), len(seekers)), dtype=int)
        for place in chosen:
            place[:] = scores.argmax(axis=1)
            scores[np.arange(len(seekers)), place] = -np.inf
        own = np.tile(seekers, len(chosen))
        other = candidates[chosen.ravel()]
        correlation = np.clip((profiles[own] * profiles[other]).sum(axis=1), -1, 1)
        return pa.table(
            {
                "code": codes.take(own),
                "peer_code": codes.take(other),
                "correlation": correlation,
            }
        )

    found = tiles.groupBy("cell", "tile_row", "tile_column").applyInArrow(
        best, "code string, peer_code string, correlation double"
    )
    return found.filter(col("code") != col("peer_code"))
