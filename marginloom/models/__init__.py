"""Statistical and predictive models for customers, subscriptions, demand and advertising."""
