"""Data sources and sinks: input datasets, the message log and warehouse tables."""
