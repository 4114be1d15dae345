"""DataFrame jobs: document layouts, reports, analysis, links, estimates, labels, live feed."""
