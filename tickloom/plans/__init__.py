"""Batch jobs: publishing, hourly catch-up, table loads and landing zone maintenance."""
