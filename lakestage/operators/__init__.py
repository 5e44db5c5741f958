"""DataFrame-to-DataFrame transforms: cleaning, summaries, rankings, trends, distributions, sketches, profiling, reconciliations, extract checks and stage-log analysis."""
