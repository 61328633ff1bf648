"""DataFrame-to-DataFrame operators for scoring, auditing and analysing payments."""
