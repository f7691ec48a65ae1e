"""DataFrame-to-DataFrame steps of extraction, merging and reporting."""
