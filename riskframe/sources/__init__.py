"""Readers and writers for the applicant, bureau, score and run tables."""
