"""Pay-per-click billing for a job board: point-in-time prices and revenue by category."""
