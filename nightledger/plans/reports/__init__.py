"""Jobs that produce retail baselines and chart datasets."""
