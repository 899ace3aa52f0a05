"""Customer analytics: purchase activity, retention, customer value and identity resolution."""
