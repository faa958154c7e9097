"""Pipelines that chain several layers, from the feed to the star schema."""
