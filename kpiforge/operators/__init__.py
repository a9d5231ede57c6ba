"""DataFrame operators: cube, KPI rollups, reports, series, audits, requests."""
