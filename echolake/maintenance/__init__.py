"""Table maintenance: merges, backfills, bulk loads, compaction and retention."""
