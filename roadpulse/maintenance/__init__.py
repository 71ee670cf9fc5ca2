"""Table maintenance jobs: incremental updates, compaction, retention and erasure."""
