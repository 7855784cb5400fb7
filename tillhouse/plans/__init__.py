"""Multi-table pipelines: the daily build, repairs, quarantines, merges and reruns."""
