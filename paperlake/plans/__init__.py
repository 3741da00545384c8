"""End-to-end plans: ingestion, curation of the lake, the warehouse and the weekly refresh."""
