"""Writers: the partitioned listings table, CSV export, dead letters and versioned tables."""
