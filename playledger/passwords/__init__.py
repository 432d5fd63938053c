"""Password setup outcomes, policy audits and exposure checks. No output contains a password."""
