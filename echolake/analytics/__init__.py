"""Reports on network quality, latency, outages and routes."""
