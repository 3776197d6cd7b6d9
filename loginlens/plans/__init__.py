"""The analytics: staging, experiment assignment, funnel, outcomes, facts, history,
reports, monitoring, identity and models."""
