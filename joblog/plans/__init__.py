"""End-to-end jobs: feature build, training and evaluation, repair, timing report."""
