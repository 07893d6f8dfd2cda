"""Feed documents: validation, landing, extraction and fetching."""
