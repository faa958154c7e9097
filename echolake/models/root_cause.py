"""Find the routers, links and destinations most likely to cause correlated ping failures.

Traceroutes give the network elements on each path, and pings show which paths are down in each
period. An element is a candidate cause if enough of the paths through it are down. Each down path
is then attributed to its highest-scoring candidate, so that an outage is reported at its root
cause rather than at every downstream element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.analytics import routes
from echolake.functions import epoch, ping
from echolake.functions.addresses import canonicalize, is_private
from echolake.layers import silver
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize
from echolake.operators.ranking import first_per_key
from echolake.schemas import PATH_KEY

PERIOD_SECONDS = 1_800

# Ping columns required by this model.
PING_COLUMNS = (*PATH_KEY, "event_timestamp", "rcvd")

# A cause must explain this many down paths, and this fraction of its paths must be down.
MIN_EXPLAINED_PATHS = 2
MIN_DOWN_SHARE = 0.5

# The score is the Wilson lower bound on that fraction, at this z-score.
_CONFIDENCE_Z_SCORE = 1.96

_ELEMENT = ("kind", "addr", "next_addr", "local_prb_id")


def find_root_causes(pings: DataFrame, traces: DataFrame) -> DataFrame:
    """Return each period's likely root causes: a ``router`` or ``destination`` at ``addr``, or a
    ``link`` from ``addr`` to ``next_addr``.

    ``paths`` counts the paths pinged through the element, ``down_paths`` those that failed, and
    ``explained_paths`` those attributed to it. ``score`` ranges from 0 to 1. Unrelated networks
    reuse private addresses, so an element with one is scoped to ``local_prb_id``.
    """
    path_elements = (
        materialize(_paths_with_routes(pings, traces))
        .select("period", *PATH_KEY, "is_down", F.inline("route"))
        .withColumn("local_prb_id", F.when(is_private(F.col("addr")), F.col("prb_id")))
    )
    down_paths = F.col("down_paths")
    total_paths = F.col("paths")
    candidates = (
        path_elements.groupBy("period", *_ELEMENT)
        .agg(F.count("*").alias("paths"), F.count_if("is_down").alias("down_paths"))
        .where(
            (down_paths >= MIN_EXPLAINED_PATHS)
            & (down_paths >= MIN_DOWN_SHARE * total_paths)
        )
        .withColumn("score", _wilson_lower_bound(down_paths, total_paths))
    )
    path_candidates = lookup_join(
        path_elements.where("is_down"), candidates, ["period", *_ELEMENT]
    )
    # Break ties in favour of a host, which is a simpler explanation than one of its links.
    sort_order = [F.desc("score"), F.col("kind") == "link", *_ELEMENT]
    return (
        first_per_key(path_candidates, ["period", *PATH_KEY], sort_order)
        .groupBy("period", *_ELEMENT, "paths", "down_paths", "score")
        .agg(
            F.count("*").alias("explained_paths"),
            F.count_distinct("prb_id").alias("probes"),
            F.count_distinct("dst_addr").alias("destinations"),
        )
        .where(F.col("explained_paths") >= MIN_EXPLAINED_PATHS)
        .select(
            epoch.to_timestamp(F.col("period") * PERIOD_SECONDS).alias("period_start"),
            *_ELEMENT,
            "paths",
            "down_paths",
            "explained_paths",
            "probes",
            "destinations",
            "score",
        )
    )


def _paths_with_routes(pings: DataFrame, traces: DataFrame) -> DataFrame:
    """Return each pinged path's status and route per period, including the destination.

    A traceroute during an outage stops short of the fault, so use the latest route that reached
    the destination. Fall back to the first later one that did, then to the longest known route.
    """
    period = epoch.period_number(F.col("event_timestamp"), PERIOD_SECONDS).alias(
        "period"
    )
    path_status = (
        silver.with_valid_event_time(silver.filter_complete_paths(pings))
        .where(F.col("rcvd") >= 0)
        .withColumn("dst_addr", canonicalize(F.col("dst_addr")))
        .groupBy(period, *PATH_KEY)
        .agg((F.avg(ping.flag(F.col("rcvd") == 0)) >= 0.5).alias("is_down"))
    )
    route = F.struct(F.size("elements").alias("size"), "elements")
    is_complete = F.array_contains("hops.hop_addr", F.col("dst_addr"))
    observed_routes = (
        routes.with_canonical_addresses(
            silver.with_valid_event_time(silver.filter_complete_paths(traces))
        )
        .withColumn("elements", _route_elements(F.col("hops")))
        .groupBy(period, *PATH_KEY)
        .agg(
            F.max(F.when(is_complete, route)).alias("complete"),
            F.max(route).alias("longest"),
        )
    )
    path_window = Window.partitionBy(*PATH_KEY).orderBy("period")
    unbounded_window = path_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best_route = F.coalesce(
        F.last("complete", ignorenulls=True).over(path_window),
        F.first("complete", ignorenulls=True).over(unbounded_window),
        F.max("longest").over(unbounded_window),
    )
    destination = F.array(_element_struct("destination", F.col("dst_addr")))
    elements = F.coalesce(F.concat(best_route["elements"], destination), destination)
    return (
        path_status.unionByName(observed_routes, allowMissingColumns=True)
        .select("period", *PATH_KEY, "is_down", elements.alias("route"))
        .where("is_down IS NOT NULL")
    )


def _element_struct(kind: str, addr: Column, next_addr: Column | None = None) -> Column:
    next_addr = F.lit(next_addr).cast("string")
    return F.struct(
        F.lit(kind).alias("kind"), addr.alias("addr"), next_addr.alias("next_addr")
    )


def _route_elements(hops: Column) -> Column:
    router_addrs = F.array_remove(F.array_compact(hops["hop_addr"]), F.col("dst_addr"))
    routers = F.transform(router_addrs, lambda addr: _element_struct("router", addr))
    links = F.transform(
        routes.extract_hop_links(hops),
        lambda link: _element_struct("link", link.from_addr, link.to_addr),
    )
    return F.array_union(routers, links)


def _wilson_lower_bound(positives: Column, trials: Column) -> Column:
    z_squared = _CONFIDENCE_Z_SCORE**2
    margin = _CONFIDENCE_Z_SCORE * F.sqrt(
        positives / trials * (trials - positives) + z_squared / 4
    )
    return (positives + z_squared / 2 - margin) / (trials + z_squared)
