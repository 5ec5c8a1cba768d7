"""Structured Streaming jobs that keep reports, agent KPIs and first comments
current as export files arrive, with exactly-once sinks."""
