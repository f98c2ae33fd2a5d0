"""Detection and spatial clustering of areas with elevated fraud rates."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from tillwatch.functions.geo import CARTESIAN_EXPRS, great_circle_km
from tillwatch.functions.numbers import sql_double, total
from tillwatch.functions.verdicts import has_verdict
from tillwatch.network.components import connected_components
from tillwatch.operators.postcodes import COORDINATES
from tillwatch.operators.shaping import skew_join
from tillwatch.reports.measures import fraud_rows, txn_rows
from tillwatch.session import checkpoint


def find_pairs_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return all ordered pairs of `sites` within `radius_km`, including self-pairs, as structs `site` and `near`.

    Sites are bucketed into a 3D Cartesian grid, which has no discontinuity at the antimeridian or the poles.
    Each cell is two radii wide, so a site's neighbours lie in the eight cells nearest to it.
    """
    cell_size_km = sql_double(2 * radius_km * (1 + 1e-9))
    axes = list(CARTESIAN_EXPRS)
    grid_exprs = (
        f"{km_expr} / {cell_size_km} AS {axis}"
        for axis, km_expr in CARTESIAN_EXPRS.items()
    )
    grid_sites = sites.selectExpr("struct(*) AS site", *grid_exprs)
    indexed_sites = grid_sites.selectExpr(
        "site AS near", *(f"floor({axis}) AS {axis}" for axis in axes)
    )
    probe_sites = grid_sites
    for axis in axes:
        lower_cell = f"floor({axis} - 0.5D)"
        probe_sites = probe_sites.withColumn(
            axis, expr(f"explode(array({lower_cell}, {lower_cell} + 1))")
        )
    distance = great_circle_km(
        "site.latitude", "site.longitude", "near.latitude", "near.longitude"
    )
    return (
        probe_sites.join(indexed_sites, axes)
        .filter(distance <= radius_km)
        .select("site", "near")
    )


def fraud_hotspots(
    ledger: DataFrame,
    postcodes: DataFrame,
    radius_km: float = 10.0,
    min_frauds: int = 5,
    min_lift: float = 1.5,
) -> DataFrame:
    """Return fraud metrics within `radius_km` of each known postcode, with its coordinates and `own_fraud_rows`.

    An area is `hot` if it has at least `min_frauds` FRAUD rows and at least `min_lift` times the overall fraud rate.
    The ledger is pre-aggregated by postcode, and postcodes with the same coordinates are searched as one site.
    """
    counts = (
        ledger.filter(has_verdict()).groupBy("postcode").agg(txn_rows(), fraud_rows())
    )
    postcode_stats = checkpoint(
        postcodes.select("postcode", *COORDINATES)
        .join(counts, "postcode", "left")
        .fillna(0)
    )
    total_rows, total_frauds = postcode_stats.agg(
        total("txn_rows"), total("fraud_rows")
    ).first()

    measures = ("area_postcodes", "txn_rows", "fraud_rows")
    sites = (
        postcode_stats.withColumn("area_postcodes", lit(1))
        .groupBy(*COORDINATES)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    areas = (
        find_pairs_within_radius(sites, radius_km)
        .groupBy(*(col(f"site.{name}").alias(name) for name in COORDINATES))
        .agg(*(F.sum(f"near.{name}").alias(name) for name in measures))
    )
    # Cross-multiply as integers so that rounding cannot exclude a rate exactly on the threshold.
    lift_ratio = Fraction(str(min_lift))
    meets_min_lift = expr(
        f"fraud_rows * {total_rows * lift_ratio.denominator}BD >= txn_rows * {total_frauds * lift_ratio.numerator}BD"
    )
    is_hotspot = (col("fraud_rows") >= min_frauds) & meets_min_lift
    areas = areas.withColumns(
        {"fraud_rate": try_divide("fraud_rows", "txn_rows"), "hot": is_hotspot}
    )
    return postcode_stats.selectExpr(
        "postcode", *COORDINATES, "fraud_rows AS own_fraud_rows"
    ).join(areas, list(COORDINATES))


def hotspot_clusters(hotspots: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Group the `hot` postcodes from `fraud_hotspots` by single-linkage clustering within `radius_km`."""
    hot_postcodes = checkpoint(
        hotspots.filter("hot").select("postcode", *COORDINATES, "own_fraud_rows")
    )
    sites = hot_postcodes.groupBy(*COORDINATES).agg(F.min("postcode").alias("node"))
    components = connected_components(
        find_pairs_within_radius(sites, radius_km).select("site.node", "near.node")
    )
    members = hot_postcodes.join(sites, list(COORDINATES)).join(
        components.toDF("node", "cluster_id"), "node"
    )
    members = checkpoint(members.select("postcode", "cluster_id", "own_fraud_rows"))
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_postcodes"),
        F.sum("own_fraud_rows").alias("cluster_fraud_rows"),
    )
    return skew_join(members, clusters, "cluster_id").select(
        "postcode", *clusters.columns
    )
