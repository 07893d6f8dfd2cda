"""Load jobs over a versioned table store."""
