"""Job market reports: dashboard views, chart data and detailed analyses."""
