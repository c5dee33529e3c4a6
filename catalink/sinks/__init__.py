"""Writing tables: layered lake tables, versioned publishing, snapshots and compaction."""
