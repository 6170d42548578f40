"""Multi-step jobs that write data: setup, loads, merges, repairs, backfills and exports."""
