"""Mobile marketing analytics for a credit card app: install-to-card attribution and acquisition cost."""
