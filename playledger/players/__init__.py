"""Player analytics: activity, retention and experiments."""
