"""Data quality checks on deliveries, the feed and the store, for issues a permissive load hides."""
