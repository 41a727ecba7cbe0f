"""Multi-step jobs: snapshot writing, the nightly ingest and the daily change batch."""
