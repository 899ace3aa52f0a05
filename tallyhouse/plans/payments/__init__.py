"""Payment analytics: balances and receivables, attempt metrics, and anomaly detection."""
