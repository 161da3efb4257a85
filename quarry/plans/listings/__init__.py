"""Product listings scraped as text: cleaning into typed columns, then per-brand summaries."""
