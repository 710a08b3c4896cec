"""End-to-end plans: the daily run, the change-set refresh, resume and backfill."""
