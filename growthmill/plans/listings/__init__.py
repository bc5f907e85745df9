"""Scraped holiday rental listings: cleaning, anomaly detection, price statistics and the latest snapshot per room."""
