"""Load staged extracts into typed tables: cleaning, full refreshes and incremental loads."""
