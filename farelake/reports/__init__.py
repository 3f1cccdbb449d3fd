"""Reports that compute the dashboard metrics."""
