"""The star schema: staging views, supplier history, dimensions, facts and the daily summary."""
