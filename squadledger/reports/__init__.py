"""Reports on the current roster and on transfers between clubs."""
