"""Jobs that write to a store: loading, backfill and maintenance."""
