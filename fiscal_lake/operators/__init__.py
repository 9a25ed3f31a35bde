"""DataFrame-to-DataFrame steps: cleaning, snapshot selection, marts, reports, checks, pages, merges."""
