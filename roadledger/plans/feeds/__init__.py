"""Download, ingest and validate the paginated JSON feed."""
