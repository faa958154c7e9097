"""Route change detection and router graph analytics based on traceroutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.functions.addresses import canonicalize
from echolake.functions.expressions import let, map_adjacent_pairs, most_common
from echolake.layers import silver
from echolake.operators import graphs, timeline
from echolake.operators.lineage import materialize, with_computed
from echolake.operators.quantiles import exact_quantiles
from echolake.operators.ranking import first_per_key
from echolake.schemas import PATH_KEY

LINK_COLUMNS = ("from_addr", "to_addr")
PAGERANK_ITERATIONS = 20


def detect_ttl_changes(pings: DataFrame) -> DataFrame:
    """Return one row for each change in a path's reply TTL between consecutive timestamps."""
    observations = (
        silver.with_valid_event_time(silver.filter_complete_paths(pings))
        .where("ttl IS NOT NULL AND rcvd > 0")
        .groupBy(*PATH_KEY, "event_timestamp")
        .agg(F.max("ttl").alias("ttl"), F.min(silver.latency()).alias("latency_ms"))
    )
    ttl_changed = F.col("ttl") != F.col("previous.ttl")
    return timeline.with_previous(
        observations, PATH_KEY, "event_timestamp", keep=ttl_changed
    ).selectExpr(
        *PATH_KEY,
        "event_timestamp AS changed_at",
        "previous.event_timestamp AS previous_at",
        "previous.ttl AS old_ttl",
        "ttl AS new_ttl",
        "previous.latency_ms AS old_latency_ms",
        "latency_ms AS new_latency_ms",
    )


def detect_path_changes(traces: DataFrame) -> DataFrame:
    """Return traceroutes in which a hop address differs from the path's previous traceroute.

    Only hops that responded in both are compared, so an unresponsive router is not a change.
    """
    routes = with_computed(
        silver.with_valid_event_time(silver.filter_complete_paths(traces)),
        "route",
        _hop_address_map(F.col("hops")),
    )
    observation_key = (*PATH_KEY, "event_timestamp")
    observations = first_per_key(
        routes.where(F.size("route") > 0),
        observation_key,
        ["log_partition", "log_offset"],
    ).select(*observation_key, "route")

    old_route = F.col("previous.route")
    new_route = F.col("route")
    common_hops = F.array_intersect(F.map_keys(old_route), F.map_keys(new_route))
    changed_hops = F.filter(common_hops, lambda hop: old_route[hop] != new_route[hop])
    first_changed_hop = F.col("first_changed_hop")
    return (
        timeline.with_previous(
            observations, PATH_KEY, "event_timestamp", keep=F.size(changed_hops) > 0
        )
        .withColumn("first_changed_hop", F.array_min(changed_hops))
        .select(
            *PATH_KEY,
            F.col("event_timestamp").alias("changed_at"),
            F.col("previous.event_timestamp").alias("previous_at"),
            F.size(common_hops).alias("compared_hops"),
            F.size(changed_hops).alias("changed_hops"),
            first_changed_hop,
            old_route[first_changed_hop].alias("old_addr"),
            new_route[first_changed_hop].alias("new_addr"),
        )
    )


def with_canonical_addresses(traces: DataFrame) -> DataFrame:
    """Canonicalize the destination and hop addresses of each traceroute."""
    hops = F.transform(
        "hops", lambda hop: hop.withField("hop_addr", canonicalize(hop["hop_addr"]))
    )
    normalized = with_computed(traces, "hops", hops)
    return with_computed(normalized, "dst_addr", canonicalize(F.col("dst_addr")))


def aggregate_daily_outcomes(traces: DataFrame) -> DataFrame:
    """Aggregate traceroute arrivals, routing loops and dead ends per day and destination.

    A trace has a loop if it revisits an address after passing through a different one. The dead end
    is the most common last responding address among traces that did not reach the destination.
    IPv6 addresses are canonicalized before comparison.
    """
    route = F.col("route")
    count = F.col("count")
    is_dead_end = F.col("dead_end").isNotNull()
    collapsed_route = F.filter(
        route, lambda addr, index: ~addr.eqNullSafe(F.get(route, index - 1))
    )
    arrival_hop = F.array_min(
        F.filter("hops", lambda hop: hop["hop_addr"] == F.col("dst_addr"))["hop"]
    )
    dead_end = F.when(F.col("arrival").isNull(), F.try_element_at(route, F.lit(-1)))
    return (
        with_canonical_addresses(silver.with_valid_event_time(traces))
        .where(F.col("dst_addr").isNotNull())
        .withColumns(
            {"route": F.array_compact("hops.hop_addr"), "arrival": arrival_hop}
        )
        .groupBy("day", "dst_addr", dead_end.alias("dead_end"))
        .agg(
            F.count("*").alias("count"),
            F.count("arrival").alias("arrived"),
            F.count_if(F.size(collapsed_route) > F.size(F.array_distinct(route))).alias(
                "looped"
            ),
            F.min("arrival").alias("least_hops"),
        )
        .groupBy(epoch.format_epoch_day(F.col("day")).alias("event_date"), "dst_addr")
        .agg(
            F.sum(count).alias("traces"),
            F.sum("arrived").alias("arrived"),
            F.sum("looped").alias("looped"),
            F.min("least_hops").alias("least_hops"),
            most_common(F.col("dead_end"), count).alias("dead_end_addr"),
            F.max(F.when(is_dead_end, count).otherwise(0)).alias("dead_end_traces"),
        )
    )


def extract_hop_links(hops: Column) -> Column:
    """Return the links between consecutive hops with different addresses, with their RTT deltas."""

    def build_link(from_hop: Column, to_hop: Column) -> Column:
        is_adjacent = (to_hop["position"] == from_hop["position"] + 1) & (
            to_hop["hop"] == from_hop["hop"] + 1
        )
        return F.when(
            is_adjacent & (from_hop["hop_addr"] != to_hop["hop_addr"]),
            F.struct(
                from_hop["hop_addr"].alias("from_addr"),
                to_hop["hop_addr"].alias("to_addr"),
                (to_hop["min_rtt_ms"] - from_hop["min_rtt_ms"]).alias("delay_ms"),
            ),
        )

    return F.array_compact(map_adjacent_pairs(hops, build_link))


def crossings(traces: DataFrame) -> DataFrame:
    """Explode :func:`extract_hop_links` into one row per link traversal, with the path key."""
    return traces.select(*PATH_KEY, F.inline(extract_hop_links(F.col("hops"))))


def compute_link_delays(traces: DataFrame) -> DataFrame:
    """Compute usage counts and the median added delay for each directed link."""
    traversals = materialize(crossings(traces))
    link_usage = (
        traversals.groupBy(*LINK_COLUMNS, *PATH_KEY)
        .count()
        .groupBy(*LINK_COLUMNS)
        .agg(
            F.sum("count").alias("crossings"),
            F.count_distinct("prb_id").alias("probes"),
            F.count_distinct("dst_addr").alias("destinations"),
        )
    )
    medians = exact_quantiles(
        traversals, LINK_COLUMNS, "delay_ms", {"median_delay_ms": 50}
    )
    return link_usage.join(medians.drop("samples"), list(LINK_COLUMNS))


def compute_router_pagerank(traces: DataFrame) -> DataFrame:
    """Compute each address's PageRank. Routers where measured paths converge rank highest."""
    return graphs.page_rank(
        _build_edges(traces), PAGERANK_ITERATIONS
    ).withColumnRenamed("node", "addr")


def find_shortest_paths_to_top_destination(traces: DataFrame) -> DataFrame:
    """Find the shortest observed path from each address to the most traced destination."""
    # Collect links and count traces in one pass by setting dst_addr only on each trace's first row.
    first_row_dst = F.when(F.coalesce("index", F.lit(0)) == 0, F.col("dst_addr")).alias(
        "dst_addr"
    )
    link_counts = materialize(
        traces.select(
            "dst_addr",
            F.posexplode_outer(extract_hop_links(F.col("hops"))).alias("index", "step"),
        )
        .groupBy(first_row_dst, *(f"step.{column}" for column in LINK_COLUMNS))
        .count()
    )
    edges = (
        link_counts.select(*LINK_COLUMNS).dropna().distinct().toDF("source", "target")
    )
    trace_counts = (
        link_counts.dropna(subset="dst_addr")
        .groupBy("dst_addr")
        .agg(F.sum("count").alias("count"))
    )
    top_rows = trace_counts.orderBy(F.desc("count"), "dst_addr").take(1)
    target = F.lit(top_rows[0].dst_addr if top_rows else None).cast("string")
    target_nodes = traces.sparkSession.range(len(top_rows)).select(target.alias("node"))
    return graphs.shortest_paths(edges, target_nodes).select(
        F.col("node").alias("addr"),
        target.alias("target_addr"),
        "hops",
        F.col("next_node").alias("next_addr"),
    )


def _build_edges(traces: DataFrame) -> DataFrame:
    return crossings(traces).select(*LINK_COLUMNS).distinct().toDF("source", "target")


def _hop_address_map(hops: Column) -> Column:
    """Map hop numbers to addresses, keeping the first response for a duplicate hop number."""
    responding_hops = F.filter(hops, lambda hop: hop["hop_addr"].isNotNull())

    def build_map(entries: Column) -> Column:
        hop_numbers = F.array_distinct(entries["hop"])
        addresses = F.transform(
            hop_numbers,
            lambda hop_number: F.element_at(
                entries, F.array_position(entries["hop"], hop_number).cast("int")
            )["hop_addr"],
        )
        return F.map_from_arrays(hop_numbers, addresses)

    return let(responding_hops, build_map)
