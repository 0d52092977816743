"""DataFrame -> DataFrame jobs: cleaning, audits and funnel analytics."""
