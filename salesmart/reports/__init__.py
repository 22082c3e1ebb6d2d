"""Business reports: KPIs, rankings, time series and exports."""
