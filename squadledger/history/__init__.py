"""Change history for players, the store and the mapping, which append-only storage doesn't expose."""
