"""The academic warehouse and its jobs: loads, KPIs, reports, analytics, quality, history and models."""
