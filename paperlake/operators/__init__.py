"""DataFrame operators: cleaners, marts, analyses, reports and graph jobs."""
