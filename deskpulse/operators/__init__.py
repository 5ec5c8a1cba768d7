"""DataFrame-to-DataFrame building blocks: staging, lifecycle rules, marts,
reports, data checks, statistics, model features, models and evaluation."""
