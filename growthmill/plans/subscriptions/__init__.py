"""App store billing events: payment funnel, subscription state and ingestion."""
