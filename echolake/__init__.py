"""A lakehouse for network measurements, built on Spark DataFrames and Structured Streaming."""
