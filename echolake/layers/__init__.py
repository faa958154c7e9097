"""Lakehouse layers as DataFrame transforms shared by batch and streaming jobs."""
