"""Table layout: scan benchmarks for unpartitioned, partitioned and clustered tables, and file compaction."""
