"""Audits that reconcile every message from the feed through to the star schema."""
