"""ETL jobs: interval sync, account backfill, lookups and target maintenance."""
