"""Table profiling: previews, type counts, missing values and distributions."""
