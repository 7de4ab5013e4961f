"""Jobs that wire operators to storage: full refreshes and incremental updates."""
