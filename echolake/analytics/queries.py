"""Report entry points that read the bronze table or the message log from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echolake.analytics import (
    estimates,
    latency,
    outages,
    probes,
    quality,
    routes,
    services,
)
from echolake.layers import details, gold, silver
from echolake.layers.queries import silver_ping
from echolake.layers.services import decode_service_results
from echolake.sources.datasets import COMMITS, MEASUREMENTS, MESSAGES
from echolake.sources.warehouse import Warehouse


def quality_by_day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for quality by period of the day and IP version."""
    pings = silver_ping(spark, data_dir)
    fact = gold.network_quality(pings)
    dim_datetime = gold.dim_datetime(pings)
    return quality.aggregate_by_day_period(
        fact, dim_datetime, gold.dim_destination(pings)
    )


def destination_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quality per destination, with subtotals and a grand total."""
    return quality.compute_daily_rollup(silver_ping(spark, data_dir))


def worst_destinations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten least available destinations."""
    return quality.rank_worst_destinations(silver_ping(spark, data_dir))


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each destination's rolling 24-hour availability against a target of 99 percent."""
    return quality.compute_rolling_availability(silver_ping(spark, data_dir))


def firmware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare probe firmware versions on the same destinations."""
    return quality.aggregate_by_firmware(silver_ping(spark, data_dir))


def subnet_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ping quality by the probes' public /24 or /48 subnet."""
    return quality.aggregate_by_subnet(MEASUREMENTS.read(spark, data_dir))


def service_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly quality of the dns, http, sslcert and ntp measurements."""
    return services.hourly_quality(
        decode_service_results(MESSAGES.read(spark, data_dir))
    )


def http_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served, refused, failed and unanswered HTTP requests per URI and hour."""
    return services.count_hourly_statuses(
        details.decode_http_results(MESSAGES.read(spark, data_dir))
    )


def certificate_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the certificates that destinations present, and flag those that need renewing."""
    return services.compute_certificate_expiry(
        details.decode_certificates(MESSAGES.read(spark, data_dir))
    )


def name_resolution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily DNS resolution failures per target name, which the fact table excludes."""
    return services.aggregate_daily_resolution(MEASUREMENTS.read(spark, data_dir))


def latency_percentiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail latency per day and destination."""
    return latency.compute_daily_percentiles(silver_ping(spark, data_dir))


def latency_histogram_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count latency samples per hour, IP version and power-of-two bucket, for a heat map."""
    return latency.compute_hourly_histogram(silver_ping(spark, data_dir))


def dual_stack_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare IPv4 with IPv6 from the same probe to the same host on the same day."""
    return latency.compare_dual_stack(MEASUREMENTS.read(spark, data_dir))


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a path's latency spikes above its recent baseline."""
    return latency.detect_anomalies(silver_ping(spark, data_dir))


def latency_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour at which a sustained shift in a path's latency began."""
    return latency.detect_level_shifts(silver_ping(spark, data_dir))


def latency_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each probe's latency penalty, controlling for destination."""
    return latency.estimate_probe_effects(silver_ping(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of failed pings on each path, with their start and recovery times."""
    return outages.detect_episodes(silver_ping(spark, data_dir))


def destination_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a destination is down for most of its probes."""
    return outages.detect_incidents(silver_ping(spark, data_dir))


def failure_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each hour of total failure to the probe, the destination or the path."""
    return outages.attribute_failures(silver_ping(spark, data_dir))


def outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related failures into single events, so that each outage raises one ticket."""
    return outages.cluster_outages(silver_ping(spark, data_dir))


def schedule_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing scheduled pings per measurement and probe."""
    return probes.count_missing_results(MEASUREMENTS.read(spark, data_dir))


def probe_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the probes that are linked through shared public addresses into sites."""
    return probes.group_probes_by_site(MEASUREMENTS.read(spark, data_dir))


def ttl_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect route changes from jumps in the TTL of ping replies."""
    return routes.detect_ttl_changes(silver_ping(spark, data_dir))


def traceroute_path_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a path's route differs from its previous traceroute."""
    return routes.detect_path_changes(_read_traces(spark, data_dir))


def traceroute_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed and looping traceroutes, and report the most common last hop of the rest."""
    return routes.aggregate_daily_outcomes(_read_traces(spark, data_dir))


def router_link_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the router link graph, with the usage and added delay of each link."""
    return routes.compute_link_delays(_read_traces(spark, data_dir))


def router_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score routers by PageRank to show where measured traffic converges."""
    return routes.compute_router_pagerank(_read_traces(spark, data_dir))


def router_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest observed path from every router to the most traced destination."""
    return routes.find_shortest_paths_to_top_destination(_read_traces(spark, data_dir))


def approx_active_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many probes, destinations and paths were active in each hour."""
    return estimates.estimate_hourly_activity(MEASUREMENTS.read(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each destination's median and tail latency over the whole history."""
    return estimates.estimate_latency_percentiles(silver_ping(spark, data_dir))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter destinations by approximate measurement count."""
    return estimates.find_heavy_hitter_destinations(MEASUREMENTS.read(spark, data_dir))


def approx_destination_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many probes reached each destination, using sketches updated from commits."""
    warehouse = Warehouse.scratch(spark)
    estimates.build_reach_sketches(warehouse, silver_ping(spark, data_dir))
    estimates.update_reach_sketches(
        warehouse, silver.to_silver(COMMITS.read(spark, data_dir))
    )
    return estimates.read_reach_estimates(warehouse)


def _read_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.traces(MESSAGES.read(spark, data_dir))
