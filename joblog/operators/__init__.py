"""DataFrame operators: job records, log lines, attribution, intervals, encoding, repair, timings."""
